"""SparkSession builder with default configuration tuned for the jobs."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Hash join shuffled dimension partitions up to this size to avoid sorting the fact table.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Sketches for thousands of report groups fit in memory. By default, Spark falls back to
    # sort-based aggregation beyond 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "16384",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Reports share scans and joins, so their generated classes are worth caching.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression slows down building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(overrides: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session. Set master, memory and shuffle partitions via ``spark-submit``."""
    conf = DEFAULT_SPARK_CONF | (overrides or {})
    return SparkSession.builder.appName("starloom").config(map=conf).getOrCreate()
