"""Publish dates in order from a start date, halting at an invalid upload and resuming from it.

A date may be published only once the previous date is. This does not require one job per day:
all pending headers are validated in one pass, and the consecutive valid dates are then aggregated
and published as one batch.
"""

import logging
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions.dates import DateLike, as_date, in_date_range
from lakemetrics.lake import Lake
from lakemetrics.operators.uploads import (
    UPLOAD_KEYS,
    has_category_column,
    get_upload_headers,
)
from lakemetrics.plans.backfill import republish
from lakemetrics.plans.ledger import BEGUN, FINISHED, Ledger
from lakemetrics.plans.raw import land_uploads
from lakemetrics.plans.stage import publish_dates, read_stage, with_run_metadata

log = logging.getLogger(__name__)

NO_UPLOAD = "no upload"
MISSING_CATEGORY_COLUMN = "a header lacks loan_category"
HEADER_MISMATCH = "the files have unequal headers"


@dataclass(frozen=True)
class CatchUpResult:
    """A run's published dates, halt date and halt reason (``NO_UPLOAD`` when up to date)."""

    run: int
    published: list[date]
    halted_on: date
    reason: str


def catch_up(lines: DataFrame, lake: Lake, start: DateLike) -> CatchUpResult:
    """Publish each pending date's latest upload, halting at the first missing or invalid one.

    Finished dates are not reprocessed even if re-uploaded; an upload without records also marks
    its date finished. Partial output from an interrupted run is overwritten or cleared.
    """
    spark = lines.sparkSession
    ledger = Ledger(spark, lake)
    run = ledger.new_run("catch-up")
    pending = ledger.pending(as_date(start))

    day, ready = next(pending), []
    valid_uploads, errors = _validate_latest_uploads(
        lines.filter(in_date_range(F.col("insert_date"), day))
    )
    while day in valid_uploads:
        ready.append(day)
        day = next(pending)
    reason = errors.get(day, NO_UPLOAD)

    to_clear = sorted(set(ledger.interrupted()).difference(ready))
    ledger.record(run, BEGUN, ready + to_clear)
    publish_dates(read_stage(spark, lake).limit(0), lake, to_clear)
    land_uploads(
        lines, lake, {ready_day: valid_uploads[ready_day] for ready_day in ready}
    )
    if not republish(spark, lake, ready, run):
        ledger.record(run, FINISHED, [])

    level = logging.INFO if reason == NO_UPLOAD else logging.WARNING
    log.log(level, "halted on %s: %s", day, reason)
    return CatchUpResult(run.number, ready, day, reason)


def read_completed_counts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the published counts for finished dates. ``run_pass`` is the run that finished each."""
    counts = with_run_metadata(read_stage(spark, lake), lake)
    return counts.drop("written_by").withColumnRenamed("run_no", "run_pass")


def _validate_latest_uploads(
    lines: DataFrame,
) -> tuple[dict[date, datetime], dict[date, str]]:
    """Validate the headers of each date's latest upload. Return (valid upload times, errors)."""
    header = F.col("header")
    header_error = F.when(
        F.bool_or(~has_category_column(header)), MISSING_CATEGORY_COLUMN
    ).when(F.min(header) != F.max(header), HEADER_MISMATCH)
    latest = (
        get_upload_headers(lines)
        .groupBy(*UPLOAD_KEYS)
        .agg(header_error.alias("fault"))
        .groupBy("insert_date")
        .agg(F.max("uploaded_at"), F.max_by("fault", "uploaded_at"))
        .collect()
    )
    valid_uploads = {
        day: uploaded_at for day, uploaded_at, error in latest if error is None
    }
    return valid_uploads, {day: error for day, _, error in latest if error is not None}
