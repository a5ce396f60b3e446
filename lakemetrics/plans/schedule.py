"""Scheduled daily runs from an inbox, each dependent on the previous day's completion.

The inbox has one ``insert_date=YYYY-MM-DD`` folder per run date, containing CSV with headers.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import SparkSession

from lakemetrics.functions.dates import DateLike, as_date
from lakemetrics.lake import Lake
from lakemetrics.plans.daily import run_daily_pipeline
from lakemetrics.plans.ledger import REFUSED, Ledger, Run
from lakemetrics.sources.files import Folder
from lakemetrics.sources.folders import date_folder

log = logging.getLogger(__name__)

PREVIOUS_DAY_INCOMPLETE = "the day before is not finished"
NO_SOURCE = "the inbox has no source"

_ONE_DAY = timedelta(days=1)


@dataclass(frozen=True)
class RunResult:
    """The dates a run published and, if it halted early, the halt date and reason."""

    run: int
    published: list[date]
    halted_on: date | None = None
    reason: str | None = None


def run_scheduled_date(
    spark: SparkSession,
    inbox: str,
    lake: Lake,
    run_date: DateLike,
    archive_to: str | None = None,
) -> RunResult:
    """Run the pipeline for one date if the previous day is complete and source data exists.

    Otherwise the run is only logged and recorded in the ledger. A lake's first date must therefore
    come from ``run_daily_pipeline`` or be inherited. With ``archive_to``, the source is moved from
    the inbox to that folder after publishing.
    """
    day = as_date(run_date)
    ledger = Ledger(spark, lake)
    run = ledger.new_run("daily")
    if day - _ONE_DAY not in ledger.finished():
        return _halt_run(ledger, run, [], day, PREVIOUS_DAY_INCOMPLETE)
    return _run_days(spark, inbox, lake, run, day, day, archive_to)


def run_missed_days(
    spark: SparkSession,
    inbox: str,
    lake: Lake,
    end: DateLike,
    archive_to: str | None = None,
) -> RunResult:
    """Run each day after the latest completed date through ``end``, halting on a missing source."""
    ledger = Ledger(spark, lake)
    run = ledger.new_run("daily")
    if not (completed_dates := ledger.finished()):
        return _halt_run(ledger, run, [], as_date(end), PREVIOUS_DAY_INCOMPLETE)
    return _run_days(
        spark,
        inbox,
        lake,
        run,
        max(completed_dates) + _ONE_DAY,
        as_date(end),
        archive_to,
    )


def _run_days(
    spark: SparkSession,
    inbox: str,
    lake: Lake,
    run: Run,
    day: date,
    end: date,
    archive_to: str | None,
) -> RunResult:
    published_dates = []
    while day <= end:
        source_path = date_folder(inbox, day)
        if not Folder(spark, source_path).names():
            return _halt_run(Ledger(spark, lake), run, published_dates, day, NO_SOURCE)
        run_daily_pipeline(spark, source_path, lake, day, archive_to, run)
        published_dates.append(day)
        day += _ONE_DAY
    return RunResult(run.number, published_dates)


def _halt_run(
    ledger: Ledger, run: Run, published_dates: list[date], day: date, reason: str
) -> RunResult:
    log.warning("run %d did not publish %s: %s", run.number, day, reason)
    ledger.record(run, REFUSED, [day], reason)
    return RunResult(run.number, published_dates, day, reason)
