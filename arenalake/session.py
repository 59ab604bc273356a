"""Session settings the jobs are designed for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings for large runs: adaptive execution re-plans joins from measured sizes,
# coalesces small shuffle partitions and splits skewed ones; the session clock
# is UTC so that timestamp columns with a zone read the same everywhere.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.filterPushdown": "true",
}


def session(app: str = "arenalake", **extra: str) -> SparkSession:
    """A SparkSession with the recommended settings (cluster settings from
    spark-submit, such as the master and spark.checkpoint.dir, still apply)."""
    builder = SparkSession.builder.appName(app)
    for key, value in {**RECOMMENDED, **extra}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
