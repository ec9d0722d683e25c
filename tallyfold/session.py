"""A Spark session tuned for these jobs. No setting here affects results, so the jobs can run in any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    # One micro-batch of the service generates more classes than the default codegen cache of 100 entries
    # holds, so every micro-batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With artifact isolation, each streaming query gets its own class loader and cannot reuse the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the call site of each column expression dominates the time spent building a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Rollups compress well, so a 1 MB partition is a lot of work, and often many files, for a single task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.ui.enabled": "false",
}


def start_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with ``SETTINGS`` and any ``overrides``. The cluster is chosen by ``spark-submit``."""
    return SparkSession.builder.config(
        map={**SETTINGS, **(overrides or {})}
    ).getOrCreate()
