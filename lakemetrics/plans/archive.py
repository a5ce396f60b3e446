"""Compact old CSV snapshots from the raw zone into a Parquet archive.

The archive stores every field as its original string, so all jobs can still use it as a source.
"""

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions.dates import DateLike, as_date, as_date_range
from lakemetrics.functions.text import quote_identifier
from lakemetrics.lake import Lake
from lakemetrics.plans.raw import (
    list_landed_dates,
    read_archive,
    read_loans,
    list_snapshot_dates,
)
from lakemetrics.sources.files import Folder
from lakemetrics.sources.folders import Layout, list_stored_dates
from lakemetrics.sources.scratch import make_unique_name
from lakemetrics.sources.snapshots import CsvSnapshots
from lakemetrics.sources.writers import cluster_by_date, overwrite_date_partitions

log = logging.getLogger(__name__)


def archive_raw_zone(spark: SparkSession, lake: Lake, cutoff: DateLike) -> list[date]:
    """Move every CSV snapshot before ``cutoff`` into the archive, and return the dates moved.

    Raw files move to ``lake.retired`` only after the archive is verified against them by checksum.
    The raw copy takes precedence while both exist, so an interrupted run neither loses nor
    duplicates data. A date with a file missing ``loan_category`` stays in place for correction.
    """
    if lake.raw_format != "csv":
        raise ValueError("only a raw zone of CSV needs archiving")
    old_dates = sorted(
        day for day in list_snapshot_dates(spark, lake) if day < as_date(cutoff)
    )
    if not old_dates:
        return []
    snapshots = CsvSnapshots(spark, lake.raw_loans, old_dates)
    invalid_dates = snapshots.dates_without("loan_category")
    columns = snapshots.columns() or ["loan_category"]
    dates = [day for day in old_dates if day not in invalid_dates]
    records = snapshots.records(columns).filter(F.col("insert_date").isin(dates))
    overwrite_date_partitions(
        cluster_by_date(records), lake.archived_loans, dates, compression="zstd"
    )

    archived = read_archive(spark, lake, dates, columns)
    if _compute_checksums(archived, columns) != _compute_checksums(records, columns):
        raise RuntimeError(
            "the archive differs from the raw files, which therefore stay in place"
        )
    raw_folder = Folder(spark, lake.raw_loans)
    retired_path = f"{lake.retired}/{make_unique_name('archived')}"
    # Move the bare folder first. If left behind, it would be read as the date's current snapshot.
    names = (
        layout.folder_name(day)
        for day in dates
        for layout in (Layout.BARE, Layout.KEYED)
    )
    for name in filter(raw_folder.has, names):
        raw_folder.move(name, name, into=Folder(spark, retired_path))
    log.info(
        "archived %d dates and left %d faulty ones", len(dates), len(invalid_dates)
    )
    return dates


def read_loan_history(
    spark: SparkSession,
    lake: Lake,
    start: DateLike = date.min,
    end: DateLike = date.max,
) -> DataFrame:
    """Read typed loans for a date range, tagged with their source ``zone``: raw or archive."""
    first, last = as_date_range(start, end)
    dates = {day for day in list_landed_dates(spark, lake) if first <= day <= last}
    archived = dates.intersection(list_stored_dates(spark, lake.archived_loans))
    archived -= list_snapshot_dates(spark, lake)
    raw, archive = (
        read_loans(spark, lake, sorted(days)) for days in (dates - archived, archived)
    )
    return raw.withColumn("zone", F.lit("raw")).union(
        archive.withColumn("zone", F.lit("archive"))
    )


def _compute_checksums(df: DataFrame, columns: Sequence[str]) -> set[tuple]:
    """Compute the row count and an order-independent checksum for each date."""
    # xxhash64 skips nulls, so use an empty string as a sentinel. Parsed CSV fields are never empty.
    values = (F.coalesce(quote_identifier(name), F.lit("")) for name in columns)
    checksum = F.sum(F.xxhash64(*values).cast("decimal(20, 0)"))
    return set(
        map(tuple, df.groupBy("insert_date").agg(F.count("*"), checksum).collect())
    )
