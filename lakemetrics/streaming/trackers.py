"""Streaming loan category counts, updated as data arrives instead of in a nightly batch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, TimestampNTZType

from lakemetrics.operators.tracker import compute_daily_counts
from lakemetrics.operators.uploads import UPLOAD_KEYS, read_records
from lakemetrics.schemas import LOAN_TRACKER, build_schema
from lakemetrics.sources.versioned import VersionedTable
from lakemetrics.streaming.runner import maintain_aggregates

UPLOAD_COUNTS_SCHEMA = build_schema(
    loan_category=StringType(),
    count=LongType(),
    insert_date=DateType(),
    uploaded_at=TimestampNTZType(),
)


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.drop("count").columns).agg(
        F.sum("count").alias("count")
    )


class LiveTracker:
    """Loan counts per category and date, from snapshot rows that may arrive out of order."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = VersionedTable(
            spark, root, LOAN_TRACKER, "insert_date", grain="month"
        )

    def follow(
        self, snapshots_df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start merging each batch of snapshot rows into the stored counts."""

        def count_loans(batch_df: DataFrame) -> DataFrame:
            counts = compute_daily_counts(batch_df)
            return counts.withColumn("insert_date", F.col("insert_date").cast("string"))

        df = snapshots_df.select("loan_category", "insert_date")
        return maintain_aggregates(
            df, self.table, count_loans, _sum_counts, checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Read the current counts."""
        return self.table.read()


class LiveUploadTracker:
    """Loan counts per category for each date's latest upload, regardless of file arrival order."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = VersionedTable(
            spark, root, UPLOAD_COUNTS_SCHEMA, "insert_date", grain="month"
        )

    def follow(
        self, lines_df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start counting loans from streamed file lines. Uploads may span batches; files must not.

        Additional files from the stored upload increment its counts, a newer upload replaces it,
        and files from older uploads are ignored.
        """

        def count_loans(batch_df: DataFrame) -> DataFrame:
            records_df = read_records(batch_df, ["loan_category"]).withColumn(
                "count", F.lit(1)
            )
            # Add zero-count placeholders so that an empty upload still supersedes older ones.
            uploads_df = batch_df.select(*UPLOAD_KEYS, F.lit(0).alias("count"))
            return _sum_counts(
                records_df.unionByName(uploads_df, allowMissingColumns=True)
            )

        def merge_counts(counts: DataFrame) -> DataFrame:
            latest_upload_time = F.max("uploaded_at").over(
                Window.partitionBy("insert_date")
            )
            flagged_df = counts.withColumn(
                "is_newest", F.col("uploaded_at") == latest_upload_time
            )
            return _sum_counts(flagged_df.filter("is_newest"))

        return maintain_aggregates(
            lines_df, self.table, count_loans, merge_counts, checkpoint, interval
        )

    def read(self) -> DataFrame:
        """Read the current counts for each date's latest upload, with its upload timestamp."""
        return self.table.read().filter(F.col("count") > 0)
