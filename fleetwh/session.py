"""Spark session helpers."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: wall-clock timestamps without zone arithmetic,
# adaptive execution for runtime re-planning and skew splitting.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "fleetwh", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Lineage is cut with reliable checkpoints and intermediate tables are written
    below this folder, so it must be on storage every executor can reach.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if current is None:
        if not configured:
            raise RuntimeError(
                "spark.checkpoint.dir is not set; configure a shared folder for checkpoints"
            )
        sc.setCheckpointDir(configured)
    return configured or sc.getCheckpointDir()
