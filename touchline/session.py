"""SparkSession builder with the recommended configuration for the jobs."""

from pyspark.sql import SparkSession

# These do not affect results. Master, memory and partition counts are left to spark-submit.
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Statistics compress to a few bytes per row, so even small files benefit from several tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # The jobs share most of their stages, so cache all generated code under one class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def session_builder(app_name: str = "touchline") -> SparkSession.Builder:
    """Return a builder preconfigured with ``SETTINGS``, for the caller to extend and start."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
