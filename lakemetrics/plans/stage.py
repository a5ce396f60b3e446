"""Manage the stage zone, which holds the published category counts, and its serving table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.lake import Lake
from lakemetrics.operators.calendar import build_date_lookup
from lakemetrics.operators.conform import fits_widths
from lakemetrics.operators.tracker import compute_daily_counts, merge_daily_counts
from lakemetrics.plans.layouts import open_stage, publish_counts
from lakemetrics.plans.ledger import Ledger
from lakemetrics.schemas import LOAN_TRACKER
from lakemetrics.sources import datasets
from lakemetrics.sources.catalog import ensure_namespace
from lakemetrics.sources.files import Folder
from lakemetrics.sources.folders import Layout, list_stored_dates
from lakemetrics.sources.readers import scan_parquet_history
from lakemetrics.sources.scratch import create_scratch_lake, make_unique_name
from lakemetrics.sources.writers import overwrite_date_partitions

SERVING_TABLE = "loan_tracker"


def publish_dates(
    counts: DataFrame,
    lake: Lake,
    dates: Sequence[date],
    set_aside: DataFrame | None = None,
) -> None:
    """Overwrite the counts for ``dates`` and update the serving table. Empty dates are cleared.

    ``set_aside`` holds counts to quarantine instead of publishing. Previously quarantined counts
    for these dates are removed to avoid duplicates.
    """
    if not dates:
        return
    spark = counts.sparkSession
    stage = open_stage(spark, lake)
    quarantine = Folder(spark, lake.tracker_misfits)
    quarantined_dates = set(dates).intersection(
        list_stored_dates(spark, quarantine.path)
    )
    if set_aside is not None:
        overwrite_date_partitions(set_aside, quarantine.path, quarantined_dates)
    stage.replace(counts, dates)
    if set_aside is None:
        retired_folder = Folder(
            spark, f"{lake.retired}/{make_unique_name('set_aside')}"
        )
        for partition in map(Layout.KEYED.folder_name, quarantined_dates):
            quarantine.move(partition, partition, into=retired_folder)
    serve_dates(spark, lake, dates)


def read_stage(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the published counts in the serving table's schema, with ``insert_date`` as a string."""
    return open_stage(spark, lake).read()


def read_history(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the published counts for dashboard reports, with ``insert_date`` cast to a date."""
    return _cast_insert_date(read_stage(spark, lake))


def read_quarantined_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the counts quarantined by daily runs, with the same columns as ``read_history``."""
    dates = None if Folder(spark, lake.tracker_misfits).exists() else []
    return _cast_insert_date(
        scan_parquet_history(spark, lake.tracker_misfits, LOAN_TRACKER, dates=dates)
    )


def read_stored_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return ``published_count`` and ``set_aside_count`` for each stored date and category."""
    return merge_daily_counts(
        published_count=read_history(spark, lake),
        set_aside_count=read_quarantined_counts(spark, lake),
    )


def with_run_metadata(counts: DataFrame, lake: Lake) -> DataFrame:
    """Filter to completed dates and add each date's latest ``run_no`` and job (``written_by``)."""
    spark = counts.sparkSession
    runs_by_date = {
        day: vars(run) for day, run in Ledger(spark, lake).finished().items()
    }
    lookup_df = build_date_lookup(
        spark, runs_by_date, "run", "struct<number: int, job: string>"
    )
    joined_df = counts.join(
        lookup_df.toDF("day", "run"), F.col("insert_date") == F.col("day")
    )
    return joined_df.select(*counts.columns, "run.*").toDF(
        *counts.columns, "run_no", "written_by"
    )


def define_serving_table(spark: SparkSession, lake: Lake) -> str:
    """Register the dashboard's external table over the whole stage and return its name.

    The table can be re-registered without data loss.
    """
    table_name = lake.table(SERVING_TABLE)
    stage = open_stage(spark, lake)
    ensure_namespace(spark, lake.namespace, lake.warehouse)
    stage.define_table(table_name)
    return table_name


def serve_dates(spark: SparkSession, lake: Lake, dates: Sequence[date]) -> None:
    """Make newly published dates visible in the serving table, creating it if needed."""
    table_name = lake.table(SERVING_TABLE)
    if spark.catalog.tableExists(table_name):
        open_stage(spark, lake).show_dates(table_name, dates)
    else:
        define_serving_table(spark, lake)


def migrate_stage(spark: SparkSession, source_root: str, target_root: str) -> DataFrame:
    """Migrate a mixed-layout stage to the keyed layout, removing duplicates left by reruns.

    Keeps the most recently written row per category and date, and adds ``source_layout`` and
    ``copies_found`` as audit columns. Returns the new stage and leaves the source unmodified.
    """
    source = Folder(spark, source_root)
    target = Folder(spark, target_root)
    if source.holds(target) or target.holds(source):
        raise ValueError("the old and the new stage must not overlap")
    if not source.exists():
        raise FileNotFoundError(source_root)

    def scan_layout(layout: Layout) -> DataFrame:
        dates = list_stored_dates(spark, source_root, layout)
        return scan_parquet_history(
            spark, source_root, LOAN_TRACKER, layout, dates
        ).select(
            *LOAN_TRACKER.names,
            F.col("_metadata.file_modification_time").alias("written_at"),
            F.lit(layout.value).alias("source_layout"),
        )

    deduplicated_df = (
        scan_layout(Layout.BARE)
        .union(scan_layout(Layout.KEYED))
        .groupBy("loan_category", "insert_date")
        .agg(
            F.max(F.struct("written_at", "source_layout", "count")).alias("last"),
            F.count("*").cast("int").alias("copies_found"),
        )
        .select(
            "loan_category",
            "last.count",
            "insert_date",
            "last.source_layout",
            "copies_found",
        )
    )
    publish_counts(deduplicated_df, target_root)
    return scan_parquet_history(spark, target_root, deduplicated_df.schema).select(
        deduplicated_df.columns
    )


def serving_table_setup_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the serving table twice over a new bare-layout stage and return its contents."""
    lake = create_scratch_lake(spark, stage_layout="bare")
    counts = compute_daily_counts(datasets.loan_snapshots(spark, data_dir))
    open_stage(spark, lake).replace(counts.filter(fits_widths(LOAN_TRACKER)), [])
    define_serving_table(spark, lake)
    return spark.table(define_serving_table(spark, lake))


def _cast_insert_date(counts: DataFrame) -> DataFrame:
    return counts.withColumn("insert_date", F.col("insert_date").cast("date"))
