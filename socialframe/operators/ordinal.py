"""Distributed 0-based positions of rows in a global sort order.

``row_number()`` over an unpartitioned window would pull every row into one
task. Instead the rows are range-partitioned and sorted, each partition
counts its rows, and the running total of those counts (one row per
partition) gives every partition its starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from socialframe.operators.graph import checkpointed


def with_ordinal(df: DataFrame, order: list[Column], name: str = "ordinal") -> DataFrame:
    """``df`` plus a column ``name`` holding each row's 0-based position under ``order``.

    ``order`` must be a total order (break ties explicitly) for the positions
    to be reproducible.
    """
    sorted_rows = checkpointed(
        df.orderBy(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id()))
    # monotonically_increasing_id = (partition index << 33) + row index in the partition
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    sizes = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_off"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    return (sorted_rows.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_off") + local).cast("bigint"))
            .drop("_part", "_mono", "_off"))
