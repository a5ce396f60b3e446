"""Revenue and behaviour metrics, updated incrementally from purchase and review streams."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, TimestampNTZType

from lakemetrics.functions.dates import hour_start
from lakemetrics.functions.money import SPEND_TYPE, as_spend, line_value
from lakemetrics.functions.rows import not_null
from lakemetrics.operators.behavior import (
    ACTIVITY_SCHEMA,
    CUSTOMER_DAY_KEYS,
    build_activity,
    as_behavior_metric,
    sum_activity,
)
from lakemetrics.schemas import BEHAVIOR_METRIC, build_schema
from lakemetrics.sources.files import Folder
from lakemetrics.sources.readers import scan_parquet_history
from lakemetrics.sources.versioned import VersionedTable
from lakemetrics.sources.writers import overwrite_date_partitions
from lakemetrics.streaming.runner import maintain_aggregates

HOURLY_REVENUE_SCHEMA = build_schema(
    hour_start=TimestampNTZType(),
    country=StringType(),
    line_count=LongType(),
    spend=SPEND_TYPE,
)


class LiveHourlyRevenue:
    """Line count and spend per country and sale hour. Late rows update their event-time hour."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = VersionedTable(
            spark, root, HOURLY_REVENUE_SCHEMA, "hour_start", grain="month"
        )

    def follow(
        self, purchases_df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start merging purchases into the hourly totals, skipping null invoice dates."""

        def sum_revenue(df: DataFrame) -> DataFrame:
            return df.groupBy("hour_start", "country").agg(
                F.sum("line_count").alias("line_count"),
                as_spend(F.sum("spend")).alias("spend"),
            )

        lines_df = purchases_df.filter(F.isnotnull("invoicedate")).select(
            hour_start(F.col("invoicedate")).alias("hour_start"),
            "country",
            F.lit(1).alias("line_count"),
            line_value().alias("spend"),
        )
        return maintain_aggregates(
            lines_df, self.table, sum_revenue, sum_revenue, checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Read the current hourly totals."""
        return self.table.read()


class LiveBehaviorMetric:
    """The behaviour metric, computed from a purchase stream and a review stream.

    A versioned table retains both streams' partial aggregates per customer and date, so either side
    can arrive arbitrarily late. The ``metric`` directory holds the output as plain date-partitioned
    Parquet, readable by any SQL engine. Each batch overwrites the affected dates in both tables.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.sums = VersionedTable(spark, root, ACTIVITY_SCHEMA, "insert_date")
        self.metric = Folder(spark, f"{root}/metric")

    def follow(
        self,
        purchases_df: DataFrame,
        reviews_df: DataFrame,
        checkpoint: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query that upserts the metric by customer and date from both streams."""

        def upsert(dates: list[str]) -> None:
            overwrite_date_partitions(
                as_behavior_metric(self.sums.read(dates)), self.metric.path
            )

        self.metric.create()
        df = build_activity(purchases_df, reviews_df).filter(
            not_null(*CUSTOMER_DAY_KEYS)
        )
        return maintain_aggregates(
            df, self.sums, sum_activity, sum_activity, checkpoint, interval, upsert
        )

    def read(self) -> DataFrame:
        """Read the stored metric table."""
        return scan_parquet_history(self.sums.spark, self.metric.path, BEHAVIOR_METRIC)

    def read_all_buyers(self) -> DataFrame:
        """Return the current metric, including buyers with no reviews yet."""
        return as_behavior_metric(self.sums.read(), "left")
