"""Build a SparkSession tuned for these jobs. None of the settings affect results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Let each task keep one file open per school year partition, avoiding a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # A load runs a few hundred small stages, far more than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """The session. Master, memory and `spark.checkpoint.dir` are left to the cluster."""
    settings = {**SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("chalkmart").config(map=settings).getOrCreate()
