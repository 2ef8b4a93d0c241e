"""SparkSession factory for the CLI and tests. The library also works with any other session."""

from pyspark.sql import SparkSession


def get_session(app_name: str = "ebbline", **overrides: str) -> SparkSession:
    """Return the active session, or create one in UTC with the Spark UI disabled.

    Configure resources through `spark-submit` or `overrides`, e.g. `**{"spark.master": "local[8]"}`.
    """
    default_conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        # Recording the Python call site of every column makes building a plan several times slower.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        # Bars are small but compute-heavy, so even small shuffles benefit from more partitions.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        # One indicator pipeline nearly fills the default codegen cache of 100 compiled classes.
        "spark.sql.codegen.cache.maxEntries": "4000",
        # Stores have one directory per year, so listing on the driver is faster than starting a job.
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    }
    return (
        SparkSession.builder.appName(app_name)
        .config(map=default_conf | overrides)
        .getOrCreate()
    )
