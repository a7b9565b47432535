"""Spark session settings the jobs expect, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock for timestamps, adaptive query
# execution so join strategies, partition counts and skewed partitions are
# re-planned from runtime sizes, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "botsift",
                  shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Create or fetch a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting wins. A
    fallback is applied only when the session has none, as in tests.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if fallback is None:
            raise RuntimeError("spark.checkpoint.dir is not set and no fallback folder was given")
        spark.conf.set("spark.checkpoint.dir", fallback)
        root = fallback
    spark.sparkContext.setCheckpointDir(root)
    return root


def has_checkpoint_dir(spark: SparkSession) -> bool:
    if spark.conf.get("spark.checkpoint.dir", None):
        return True
    try:
        return bool(spark.sparkContext._jsc.sc().getCheckpointDir().isDefined())
    except Exception:
        return False


def materialize(df):
    """Compute an intermediate table once for several consumers.

    With a shared checkpoint folder the table is checkpointed there, which
    also cuts its lineage so a lost executor does not force a rescan of the
    source; otherwise it is persisted in memory and on disk, where lost
    blocks are recomputed from lineage.
    """
    from pyspark import StorageLevel

    if has_checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    return df.persist(StorageLevel.MEMORY_AND_DISK)
