"""Session settings the analyses rely on, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job here is tuned for: adaptive execution re-plans joins
# from runtime sizes (turning a shuffle join into a broadcast only once the
# small side is measured) and splits skewed join partitions, such as the
# handful of very popular pages.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Streaming views keep a state row per key with no watermark (late rows
    # must still count); RocksDB keeps that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "socialframe", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings.

    On a cluster, leave ``master`` unset so spark-submit decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Iterative graph jobs cut their lineage there. The folder is read from the
    session (``spark.checkpoint.dir`` or ``SparkContext.setCheckpointDir``);
    it must be on storage every executor can reach. Only in local mode, where
    every task runs on one machine, is a fresh temporary folder used when
    none is named.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
        if found:
            spark.sparkContext.setCheckpointDir(found)
    if not found and spark.sparkContext.master.startswith("local"):
        # Local mode runs on one machine, so a fresh local folder is shared by all tasks.
        import tempfile

        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="socialframe-checkpoints-"))
        found = spark.sparkContext.getCheckpointDir()
    if not found:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a shared path "
            "(for example on HDFS or object storage) before running iterative jobs")
    return found.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint folder for one run's tables."""
    import uuid

    return f"{checkpoint_dir(spark)}/socialframe-{name}-{uuid.uuid4().hex}"


def _storage(spark: SparkSession, path: str):
    """Spark's file system for ``path``, and the path as it wants it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder is at ``path``, in any storage that Spark reads."""
    storage, found = _storage(spark, path)
    return storage.exists(found)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a folder is at ``path``."""
    storage, found = _storage(spark, path)
    return storage.exists(found) and storage.getFileStatus(found).isDirectory()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a glob ``pattern``, in any storage that Spark reads."""
    storage, found = _storage(spark, pattern)
    return [s.getPath().toString() for s in storage.globStatus(found) or []]
