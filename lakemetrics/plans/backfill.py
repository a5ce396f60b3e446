"""Backfill the published counts and reconcile them with the raw zone across multiple dates."""

import logging
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import date

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.errors import DataQualityError
from lakemetrics.functions.dates import DateLike, as_date, as_date_range
from lakemetrics.lake import Lake
from lakemetrics.operators.calendar import distinct_dates
from lakemetrics.operators.tracker import compute_daily_counts, merge_daily_counts
from lakemetrics.plans.layouts import VersionedStage, open_stage
from lakemetrics.plans.ledger import FINISHED, Ledger, Run
from lakemetrics.plans.raw import list_landed_dates, read_raw_records
from lakemetrics.plans.stage import (
    publish_dates,
    read_history,
    read_quarantined_counts,
    serve_dates,
)

log = logging.getLogger(__name__)


def republish(
    spark: SparkSession, lake: Lake, dates: Sequence[date], run: Run | None = None
) -> list[date]:
    """Recompute, publish and serve landed dates' counts in one pass. Return the dates published.

    Categories of any length are published, so no counts stay quarantined for these dates. A date
    without records is cleared. A date with a CSV file missing ``loan_category`` is logged and
    skipped. The ledger records the dates under ``run``, which defaults to a new backfill run.
    """
    if not dates:
        return []
    ledger = Ledger(spark, lake)
    run = run or ledger.new_run("backfill")
    records = read_raw_records(spark, lake, dates, ["loan_category"])
    published = [day for day in dates if day not in records.skipped]
    publish_dates(compute_daily_counts(records.rows), lake, published)
    ledger.record(run, FINISHED, published)
    log.info("published %d dates", len(published))
    return published


def backfill(
    spark: SparkSession,
    lake: Lake,
    start: DateLike,
    end: DateLike,
    only_missing: bool = False,
    parallel_runs: int = 1,
    strict: bool = False,
) -> list[date]:
    """Republish every landed date from ``start`` through ``end``, and return those published.

    Dates that were never landed are ignored. With ``only_missing``, so are dates already in the
    stage. Dates are selected from folder names, without reading data. With ``strict``, a date
    skipped for an invalid header fails the job after the others are published.

    On a versioned stage the dates can be split across ``parallel_runs``. Each run commits
    independently, so a failure does not block the others; its error is raised after all finish.
    """
    first, last = as_date_range(start, end)
    existing = set(open_stage(spark, lake).dates()) if only_missing else set()
    dates = [
        day
        for day in list_landed_dates(spark, lake)
        if first <= day <= last and day not in existing
    ]
    if parallel_runs > 1:
        published = _republish_in_parallel(spark, lake, dates, parallel_runs)
    else:
        published = republish(spark, lake, dates)
    if strict and (skipped := sorted(set(dates).difference(published))):
        raise DataQualityError(
            f"a header lacks loan_category on {', '.join(map(str, skipped))}"
        )
    return published


def reconcile_stage(
    spark: SparkSession, lake: Lake, dates: Sequence[date] | None = None
) -> DataFrame:
    """Return the dates and categories whose stored count differs from the raw zone's.

    Counts quarantined by a daily run are treated as published, and a category missing from one
    side counts as 0 there. Compares all dates unless ``dates`` is given. No zone is modified.
    """
    landed = [
        day for day in list_landed_dates(spark, lake) if dates is None or day in dates
    ]
    records = read_raw_records(spark, lake, landed, ["loan_category"])
    stored = read_history(spark, lake).unionByName(read_quarantined_counts(spark, lake))
    stored = stored.filter(~F.col("insert_date").isin(records.skipped))
    if dates is not None:
        stored = stored.filter(F.col("insert_date").isin(list(dates)))
    merged = merge_daily_counts(
        published_count=stored, raw_count=compute_daily_counts(records.rows)
    )
    difference = F.col("raw_count") - F.col("published_count")
    return merged.withColumn("difference", difference).filter(difference != 0)


def repair_lake(
    spark: SparkSession, lake: Lake, extra_dates: Iterable[DateLike] = ()
) -> list[date]:
    """Republish dates whose counts differ from their latest landed data, plus ``extra_dates``.

    The dates are then reconciled again, and the job fails if a mismatch remains, for example on a
    date that was published but never landed. Returns the dates republished.
    """
    mismatched = distinct_dates(reconcile_stage(spark, lake))
    for day in mismatched:
        log.warning("the counts of %s differ from its last landing", day)
    to_repair = sorted({*mismatched, *map(as_date, extra_dates)})
    repaired = republish(
        spark, lake, sorted(set(list_landed_dates(spark, lake)).intersection(to_repair))
    )
    if to_repair and (
        remaining := distinct_dates(reconcile_stage(spark, lake, to_repair))
    ):
        raise DataQualityError(
            f"the counts of {', '.join(map(str, remaining))} still differ"
        )
    return repaired


def _republish_in_parallel(
    spark: SparkSession, lake: Lake, dates: list[date], n_runs: int
) -> list[date]:
    if not isinstance(open_stage(spark, lake), VersionedStage):
        raise ValueError("parallel runs need a versioned stage")
    run = Ledger(spark, lake).new_run("backfill")
    serve_dates(spark, lake, [])
    with ThreadPoolExecutor(n_runs) as pool:
        # Each thread gets its own copy of the caller's job group, scheduler pool and scratch scope.
        jobs = [inheritable_thread_target(spark)(republish) for _ in range(n_runs)]
        futures = [
            pool.submit(
                copy_context().run, job, spark, lake, dates[offset::n_runs], run
            )
            for offset, job in enumerate(jobs)
        ]
    return sorted(day for future in futures for day in future.result())
