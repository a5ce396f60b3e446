"""SparkSession setup and default configuration for lakemetrics jobs."""

from pyspark.sql import SparkSession

PREFERRED_SETTINGS = {
    # Jobs rely on adaptive query execution (AQE) to handle skewed joins and size output files.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # A task keeps this many sketches in a hash map before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Copy tasks write only one or two date partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
}


def build_session(app_name: str = "lakemetrics") -> SparkSession:
    """Get or create a session. Cluster and spark-submit settings override the defaults."""
    spark = SparkSession.builder.appName(app_name).getOrCreate()
    for key, value in PREFERRED_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
