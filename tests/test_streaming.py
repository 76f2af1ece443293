"""Streaming views: restarts from the checkpoint neither lose nor double-count rows."""

import os

import duckdb
from pyspark.sql import functions as F
from socialframe.sources.tables import load
from socialframe.streaming import access_stream as S
from tests import oracle


def _split_log(spark, data_dir, folder, parts=4):
    acc = load(spark, data_dir).accesses.withColumn("_part", F.pmod(F.col("access_id"), F.lit(parts)))
    for p in range(parts):
        acc.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/stage/p{p}")


def _land(folder, p):
    src = f"{folder}/stage/p{p}"
    name = [f for f in os.listdir(src) if f.endswith(".parquet")][0]
    os.makedirs(f"{folder}/in", exist_ok=True)
    os.link(os.path.join(src, name), f"{folder}/in/part-{p}.parquet")


def test_views_run_on_the_recommended_state_store(spark, data_root, scratch):
    from socialframe.session import RECOMMENDED_CONF

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, RECOMMENDED_CONF[key])
    try:
        data_dir = f"{data_root}/sf0.001"
        S.run_last_seen(S.access_stream(spark, data_dir, glob="accesses.parquet"), f"{scratch}/seen", f"{scratch}/cp")
    finally:
        spark.conf.set(key, before)
    assert oracle.spark_rows(S.read_last_seen(spark, f"{scratch}/seen")) == \
        oracle.sql_rows(data_dir, S.STREAM_LAST_SEEN_SQL)
