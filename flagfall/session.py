"""SparkSession factory with project defaults. The jobs also run unchanged in any other session."""

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_spark(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Memory, cores and shuffle partitions are left to the deployment."""
    builder = SparkSession.builder.appName("flagfall").config(
        map=DEFAULT_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
