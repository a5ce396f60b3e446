"""Daily loan pipeline, from a CSV extract to the dashboard counts."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions.dates import DateLike, as_date
from lakemetrics.lake import Lake
from lakemetrics.operators.conform import fits_widths, require_columns
from lakemetrics.operators.tracker import (
    category_tracker,
    count_by_category,
    with_run_date,
)
from lakemetrics.plans.ledger import FINISHED, Ledger, Run
from lakemetrics.plans.raw import land_extract
from lakemetrics.plans.stage import publish_dates
from lakemetrics.schemas import LOAN_TRACKER
from lakemetrics.sources import datasets
from lakemetrics.sources.files import Folder
from lakemetrics.sources.readers import scan_csv, scan_snapshot
from lakemetrics.sources.scratch import create_scratch_lake, make_unique_name
from lakemetrics.sources.writers import land_snapshot, land_snapshots, write_parquet

log = logging.getLogger(__name__)


def track_loans(
    spark: SparkSession, source: str, output: str, run_date: DateLike
) -> None:
    """Count a CSV extract's rows by category, and overwrite ``output`` with the dated counts.

    The extract must have a header row. An invalid run date, a missing ``loan_category`` column or
    mismatched file headers fail the job and leave the existing output unchanged.
    """
    day = as_date(run_date)
    if Folder(spark, output).holds(Folder(spark, source)):
        raise ValueError(f"replacing {output} would destroy the input {source}")
    write_parquet(category_tracker(scan_csv(spark, source), day), output)


def run_daily_pipeline(
    spark: SparkSession,
    source: str,
    lake: Lake,
    run_date: DateLike,
    archive_dir: str | None = None,
    run: Run | None = None,
) -> None:
    """Land the extract at ``source``, then compute, publish and serve its counts for one date.

    Counts whose category exceeds the serving table's column width are quarantined. Every step
    overwrites only the run date, so the run can be retried. A failed step aborts the rest.
    On success, the ledger records the date under ``run``, which defaults to a new run. If
    ``archive_dir`` is set, the source is then moved from its inbox into that folder.
    """
    day = as_date(run_date)
    ledger = Ledger(spark, lake)
    extract = scan_csv(spark, source)
    require_columns(extract, ["loan_category"])
    run = run or ledger.new_run("daily")
    land_extract(extract, lake, day)

    landed = scan_snapshot(spark, lake.raw_loans, day, lake.raw_format)
    counts = with_run_date(count_by_category(landed), day)
    is_valid = fits_widths(LOAN_TRACKER)
    counts.persist()
    try:
        publish_dates(
            counts.filter(is_valid), lake, [day], set_aside=counts.filter(~is_valid)
        )
    finally:
        counts.unpersist()
    ledger.record(run, FINISHED, [day])
    log.info("published %s", day)
    if archive_dir is not None:
        Folder(spark, source).move(
            ".", make_unique_name(str(day)), into=Folder(spark, archive_dir)
        )


def category_tracker_query(
    spark: SparkSession, data_dir: str, run_date: DateLike = "2021-05-23"
) -> DataFrame:
    """Compute the loan extract's counts for a run date as a dry run, without writing output."""
    # Convert empty categories to null to match the CSV reader.
    category = F.nullif("loan_category", F.lit("")).alias("loan_category")
    return category_tracker(
        datasets.loan_extract(spark, data_dir).select(category), run_date
    )


def loan_extract_landing_query(
    spark: SparkSession, data_dir: str, run_date: DateLike = "2021-05-23"
) -> DataFrame:
    """Land the loan extract twice in a scratch raw zone to simulate a retry, and read it back."""
    root = create_scratch_lake(spark).raw_loans
    extract = datasets.loan_extract(spark, data_dir)
    land_snapshot(extract, root, run_date)
    land_snapshot(extract, root, run_date)
    return with_run_date(scan_snapshot(spark, root, run_date), run_date)


def loan_snapshot_scan_query(
    spark: SparkSession, data_dir: str, run_date: DateLike = "2021-05-23"
) -> DataFrame:
    """Land all snapshots in a scratch raw zone, and read one run date's records as strings."""
    root = create_scratch_lake(spark).raw_loans
    day = as_date(run_date)
    land_snapshots(datasets.loan_snapshots(spark, data_dir), root, [day])
    return scan_snapshot(spark, root, day)
