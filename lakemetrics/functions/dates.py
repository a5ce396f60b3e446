"""Run date validation and column expressions for calendar periods."""

import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = date | str

ISO_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def as_date(value: DateLike | None) -> date:
    """Convert a date or YYYY-MM-DD string to a date. Reject anything else to avoid ambiguity."""
    if isinstance(value, date) and not isinstance(value, datetime):
        return value
    error_message = f"expected a date written YYYY-MM-DD, got {value!r}"
    if not isinstance(value, str) or not re.fullmatch(ISO_DATE, value):
        raise ValueError(error_message)
    try:
        return date.fromisoformat(value)
    except ValueError as error:
        raise ValueError(error_message) from error


def as_date_range(start: DateLike, end: DateLike) -> tuple[date, date]:
    """Parse the bounds of an inclusive date range and validate that ``start <= end``."""
    start_date = as_date(start)
    end_date = as_date(end)
    if start_date > end_date:
        raise ValueError(f"the start {start_date} is after the end {end_date}")
    return start_date, end_date


def in_date_range(
    date_col: Column, start: DateLike | None = None, end: DateLike | None = None
) -> Column:
    """Build a predicate for an inclusive date range. A missing bound leaves that side unbounded.

    The bounds are passed as ISO strings, which Spark coerces to the column's type, so partition
    and row group pruning work for both date and string columns.
    """
    condition = F.lit(True)
    if start is not None:
        condition &= date_col >= as_date(start).isoformat()
    if end is not None:
        condition &= date_col <= as_date(end).isoformat()
    return condition


def hour_start(time: Column) -> Column:
    """Truncate a ``timestamp_ntz`` column to the hour.

    ``date_trunc`` would convert through the session time zone and shift times in a DST gap.
    """
    midnight = time.cast("date").cast("timestamp_ntz")
    return midnight + F.make_dt_interval(hours=F.hour(time))


def period_start(date_col: Column, granularity: str) -> Column:
    """Truncate a date to the start of its day, week (Monday) or month."""
    return date_col if granularity == "day" else F.trunc(date_col, granularity)


def week_label(date_col: Column) -> Column:
    """Return the week's Monday as a partition value, or "undated" for a null date or timestamp."""
    return F.coalesce(
        period_start(date_col.cast("date"), "week").cast("string"), F.lit("undated")
    )


def explode_periods(date_col: Column, *granularities: str) -> Column:
    """Explode a date into one (period_kind, period_start) row per granularity."""
    periods = [
        F.struct(
            F.lit(granularity).alias("period_kind"),
            period_start(date_col, granularity).alias("period_start"),
        )
        for granularity in granularities
    ]
    return F.inline(F.array(*periods))
