"""Writers: text reports, comma-separated tables and typed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialframe.functions.text import csv_line

WRITE_MODES = ("errorifexists", "overwrite", "append", "ignore")


def _check_mode(mode: str) -> str:
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    return mode


def write_report(lines: DataFrame, path: str, mode: str = "errorifexists",
                 banner: str | DataFrame | None = None) -> None:
    """Write ``(line_no, line)`` rows as a text folder, in line order.

    The sort is a range-partitioned distributed sort, so the part files
    concatenated in name order give the report. ``banner`` (text or a
    one-row ``line`` DataFrame) is written first. The default mode fails
    when the folder exists; ``overwrite`` replaces earlier output.
    """
    body = lines.select(F.lit(1).alias("_part"), "line_no", "line")
    if banner is not None:
        spark = lines.sparkSession
        head = banner if isinstance(banner, DataFrame) else spark.range(1).select(F.lit(banner).alias("line"))
        body = head.select(F.lit(0).alias("_part"), F.lit(0).cast("bigint").alias("line_no"), "line") \
            .unionByName(body)
    (body.orderBy("_part", "line_no").select("line")
     .write.mode(_check_mode(mode)).text(path))


def csv_lines(df: DataFrame, header: bool = False) -> DataFrame:
    """Each row as one comma-separated line (column ``line``), optionally after a header line.

    Null is an empty field, integers are decimal, timestamps ``yyyy-MM-dd
    HH:mm:ss``; fields with a comma, quote or line break are quoted with
    inner quotes doubled. The column ``_header`` orders the header first.
    """
    cols = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    body = df.select(F.lit(1).alias("_header"), csv_line(cols).alias("line"))
    if header:
        names = ",".join(f.name for f in df.schema.fields)
        body = df.sparkSession.range(1).select(F.lit(0).alias("_header"), F.lit(names).alias("line")) \
            .unionByName(body)
    return body


def write_table_csv(df: DataFrame, path: str, header: bool = False, mode: str = "overwrite") -> None:
    """Write a table as comma-separated text (headerless by default, as generated data sets are)."""
    lines = csv_lines(df, header)
    if header:
        lines = lines.orderBy("_header")
    lines.select("line").write.mode(_check_mode(mode)).text(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    df.write.mode(_check_mode(mode)).parquet(path)
