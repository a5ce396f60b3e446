"""Downstream loan tables: the change feed, the category history and the sorted export."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemetrics.functions.dates import DateLike, as_date, in_date_range
from lakemetrics.lake import Lake
from lakemetrics.operators.loans import (
    CATEGORY_KEYS,
    RECORD_COLUMNS,
    detect_loan_changes,
)
from lakemetrics.operators.positions import with_row_number
from lakemetrics.plans.raw import list_landed_dates, read_loans
from lakemetrics.schemas import CHANGE_FEED
from lakemetrics.sources import datasets
from lakemetrics.sources.readers import scan_parquet_history
from lakemetrics.sources.scratch import new_scratch_folder
from lakemetrics.sources.writers import (
    cluster_by_date,
    overwrite_date_partitions,
    write_parquet,
)

EXPORT_ORDER = ("loan_category", "loan_id", "amount")


def loan_change_feed(
    snapshots: DataFrame, dates: Sequence[date] | None = None
) -> DataFrame:
    """Build a change feed of the loans added, changed or removed in each snapshot.

    All loans in the first snapshot count as added. Each row holds the loan's new record, or its
    previous record if it was removed. Replaying the feed in date order reconstructs every
    snapshot's records. ``dates`` may include the dates of empty snapshots.
    """
    change_kind = F.when(F.isnull("before"), "added").when(F.isnull("after"), "removed")
    return (
        detect_loan_changes(snapshots, RECORD_COLUMNS, dates)
        .withColumn("change_kind", change_kind.otherwise("changed"))
        .withColumn("record", F.coalesce("after", "before"))
        .select("insert_date", "loan_id", "change_kind", "record.*")
    )


def get_loans_as_of(change_feed: DataFrame, day: DateLike) -> DataFrame:
    """Reconstruct the open loan records as of ``day`` using only the change feed."""
    latest_change = F.max_by(F.struct("change_kind", *RECORD_COLUMNS), "insert_date")
    return (
        change_feed.filter(in_date_range(F.col("insert_date"), end=day))
        .groupBy("loan_id")
        .agg(latest_change.alias("last"))
        .filter(F.col("last.change_kind") != "removed")
        .select("loan_id", *(f"last.{name}" for name in RECORD_COLUMNS))
    )


def build_category_history(snapshots: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per loan and continuous period in a category.

    ``valid_to`` is the first snapshot date after the period, or null for the current version.
    """
    loan_window = Window.partitionBy("loan_id").orderBy("insert_date")
    return (
        detect_loan_changes(snapshots, CATEGORY_KEYS)
        .withColumn("valid_to", F.lead("insert_date").over(loan_window))
        .filter(F.isnotnull("after"))
        .select(
            "loan_id",
            F.row_number().over(loan_window).alias("version_no"),
            "after.loan_category",
            F.col("insert_date").alias("valid_from"),
            "valid_to",
        )
    )


def write_change_feed(snapshots: DataFrame, root: str) -> DataFrame:
    """Overwrite the date-partitioned change feed at ``root`` and read it back."""
    return _write_and_read_back(
        cluster_by_date(loan_change_feed(snapshots)), root, "insert_date"
    )


def rebuild_change_feed(spark: SparkSession, lake: Lake) -> None:
    """Rebuild the lake's change feed for all landed dates."""
    dates = list_landed_dates(spark, lake)
    _replace_feed(spark, lake, dates, dates)


def refresh_change_feed(
    spark: SparkSession, lake: Lake, run_date: DateLike
) -> list[date]:
    """Incrementally refresh the change feed after a late or corrected snapshot.

    Overwrites only the partitions for ``run_date`` and the next landed date, and returns those
    dates. At most three snapshots are read. The feed itself is never read, so an interrupted
    refresh is safe to retry.
    """
    day = as_date(run_date)
    landed_dates = list_landed_dates(spark, lake)
    if day not in landed_dates:
        raise ValueError(f"there is no snapshot for {day}")
    index = landed_dates.index(day)
    affected_dates = landed_dates[index : index + 2]
    _replace_feed(
        spark, lake, landed_dates[max(index - 1, 0) : index + 2], affected_dates
    )
    return affected_dates


def read_change_feed(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the lake's stored change feed."""
    return scan_parquet_history(spark, lake.change_feed, CHANGE_FEED).select(
        CHANGE_FEED.names
    )


def _replace_feed(
    spark: SparkSession, lake: Lake, read_dates: list[date], write_dates: list[date]
) -> None:
    change_feed = loan_change_feed(read_loans(spark, lake, read_dates), read_dates)
    changes = change_feed.filter(F.col("insert_date").isin(write_dates))
    overwrite_date_partitions(cluster_by_date(changes), lake.change_feed, write_dates)


def write_category_history(snapshots: DataFrame, root: str) -> DataFrame:
    """Overwrite the category history table at ``root`` and read it back."""
    return _write_and_read_back(build_category_history(snapshots), root)


def export_sorted(extract: DataFrame, root: str) -> DataFrame:
    """Overwrite the export with all loans, sorted by category and numbered in ``sort_position``.

    Files hold consecutive positions in file name order, so a filter on a range of positions reads
    only the matching row groups.
    """
    return _write_and_read_back(
        with_row_number(extract.select(*EXPORT_ORDER), EXPORT_ORDER, "sort_position"),
        root,
    )


def _write_and_read_back(df: DataFrame, root: str, *partition_by: str) -> DataFrame:
    write_parquet(df, root, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(root).select(df.columns)


def loan_change_feed_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feed of added, changed and removed loans."""
    snapshots = datasets.loan_snapshots(spark, data_dir)
    return write_change_feed(snapshots, new_scratch_folder(spark, "change_feed"))


def loans_as_of_query(
    spark: SparkSession, data_dir: str, day: DateLike = "2021-06-15"
) -> DataFrame:
    """Return the open loans as of ``day``, reconstructed from the stored change feed."""
    snapshots = datasets.loan_snapshots(spark, data_dir).filter(
        in_date_range(F.col("insert_date"), end=day)
    )
    return get_loans_as_of(
        write_change_feed(snapshots, new_scratch_folder(spark, "change_feed")), day
    )


def loan_category_history_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the category history of each loan."""
    snapshots = datasets.loan_snapshots(spark, data_dir)
    return write_category_history(
        snapshots, new_scratch_folder(spark, "category_history")
    )


def loans_sorted_export_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export and return the loan extract, with rows numbered in category order."""
    return export_sorted(
        datasets.loan_extract(spark, data_dir), new_scratch_folder(spark, "export")
    )
