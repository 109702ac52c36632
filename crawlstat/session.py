"""Spark session settings the jobs are written for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution (partition
# coalescing and skew-join splitting at run time), and ANSI SQL semantics.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "crawlstat", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()


def materialize(df):
    """Cut the lineage of ``df`` so later stages reuse it instead of recomputing it.

    Checkpoints into the session's shared checkpoint folder: the SparkContext's
    checkpoint directory, or the ``spark.checkpoint.dir`` setting when the
    context has none yet. Without either, the frame is persisted to memory and
    disk instead (reused, but recomputed from its lineage if an executor is lost).
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        shared = spark.conf.get("spark.checkpoint.dir", None)
        if shared:
            sc.setCheckpointDir(shared)
    if sc.getCheckpointDir():
        return df.checkpoint(eager=True)
    from pyspark import StorageLevel

    return df.persist(StorageLevel.MEMORY_AND_DISK)
