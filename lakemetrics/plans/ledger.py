"""Persistent run log that the loan jobs use to track finished dates."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from itertools import count

from pyspark.sql import SparkSession

from lakemetrics.functions.dates import as_date
from lakemetrics.lake import Lake
from lakemetrics.plans.layouts import open_stage
from lakemetrics.sources.files import Folder
from lakemetrics.sources.scratch import make_unique_name

BEGUN = "begun"
FINISHED = "finished"
REFUSED = "refused"


@dataclass(frozen=True)
class Run:
    """A run's number and job name. Run 0 represents stage data that predates the ledger."""

    number: int
    job: str


class Ledger:
    """An append-only log with one small JSON file per run event: begun, finished or refused."""

    def __init__(self, spark: SparkSession, lake: Lake) -> None:
        self._stage = open_stage(spark, lake)
        self._folder = Folder(spark, lake.ledger)

    def new_run(self, job: str) -> Run:
        """Create the next run, numbered from 1. On first use, mark existing dates as finished."""
        names = self._folder.names()
        if not names:
            self.record(Run(0, "inherited"), FINISHED, self._stage.dates())
        return Run(int(names[-1].partition("-")[0]) + 1 if names else 1, job)

    def record(
        self, run: Run, state: str, dates: Sequence[date], reason: str = ""
    ) -> None:
        """Record a run's state for the given dates. Concurrent runs may share a number."""
        days = [day.isoformat() for day in dates]
        entry = {
            "run": run.number,
            "job": run.job,
            "state": state,
            "dates": days,
            "reason": reason,
        }
        self._folder.write_json(
            f"{run.number:08d}-{make_unique_name(state)}.json", entry
        )

    def finished(self) -> dict[date, Run]:
        """Map each finished date to the last run that published it."""
        return {
            as_date(day): Run(entry["run"], entry.get("job", "catch-up"))
            for entry in self._entries()
            if entry["state"] == FINISHED
            for day in entry["dates"]
        }

    def pending(self, start: date) -> Iterator[date]:
        """Return an infinite iterator over the unfinished calendar dates from ``start`` onward."""
        finished = self.finished()
        calendar = (start + timedelta(days) for days in count())
        return (day for day in calendar if day not in finished)

    def interrupted(self) -> list[date]:
        """Return the dates left incomplete by an interrupted run and not handled by a later run."""
        run_by_date = {}
        for entry in self._entries():
            if entry["state"] != REFUSED:
                run_by_date |= dict.fromkeys(entry["dates"], entry["run"])
            if entry["state"] == FINISHED:
                run_by_date = {
                    day: run for day, run in run_by_date.items() if run != entry["run"]
                }
        return sorted(map(as_date, run_by_date))

    def _entries(self) -> Iterator[dict]:
        return map(self._folder.read_json, self._folder.names())
