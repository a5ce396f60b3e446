"""Path helpers for run date partitions, in Hive-style or bare date layout."""

from collections.abc import Iterable
from datetime import date
from enum import StrEnum

from pyspark.sql import SparkSession

from lakemetrics.functions.dates import DateLike, as_date
from lakemetrics.sources.files import Folder


class Layout(StrEnum):
    """Naming convention for date partition folders.

    ``KEYED`` is Hive-style (``insert_date=2021-05-23``) and supports partition discovery and
    pruning. ``BARE`` is just ``2021-05-23``, so the files must contain the date column.
    """

    KEYED = "keyed"
    BARE = "bare"

    @property
    def prefix(self) -> str:
        """The prefix before the date in a partition folder name."""
        return "insert_date=" if self is Layout.KEYED else ""

    def folder_name(self, run_date: DateLike) -> str:
        """Return the partition folder name for a run date."""
        return f"{self.prefix}{as_date(run_date)}"


def date_folder(root: str, run_date: DateLike, layout: Layout = Layout.KEYED) -> str:
    """Return the partition path for a run date."""
    return f"{root.rstrip('/')}/{Layout(layout).folder_name(run_date)}"


def list_stored_dates(
    spark: SparkSession, root: str, layout: Layout = Layout.KEYED
) -> list[date]:
    """Return a layout's partition dates in ascending order, using one listing and no data reads."""
    return parse_folder_dates(Folder(spark, root).names(), layout)


def parse_folder_dates(names: Iterable[str], layout: Layout) -> list[date]:
    """Parse dates from folder names, skipping names that do not match the layout."""
    prefix = Layout(layout).prefix
    dates = []
    for name in names:
        if name.startswith(prefix):
            try:
                dates.append(as_date(name.removeprefix(prefix)))
            except ValueError:
                continue
    return dates
