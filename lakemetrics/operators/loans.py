"""Track individual loans across a series of full snapshots.

Snapshots repeat the same loans every day, so the dates of identical rows are encoded as bitmasks
before any shuffle. A snapshot may also contain any number of rows per loan. These are deduplicated
before partitioning by loan, so a task's rows per loan are bounded by the number of snapshot dates.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakemetrics.operators.calendar import (
    snapshot_calendar,
    snapshot_dates,
    with_adjacent_dates,
)
from lakemetrics.operators.daysets import (
    distinct_by,
    encode_day_masks,
    explode_day_masks,
)

# The columns of a loan record, in the sort order used to resolve conflicting rows.
RECORD_COLUMNS = ("loan_category", "amount", "customerid")
CATEGORY_KEYS = ("loan_category",)

# Number of salt buckets per loan in the first stage of conflict resolution.
CONFLICT_BUCKETS = 1024


def get_category_transitions(snapshots: DataFrame) -> DataFrame:
    """Return each loan's category ``before`` and ``after`` each date it is present or removed.

    ``before`` comes from the ``previous_date`` snapshot, and is null if the loan was not in it.
    ``after`` is null on the first date the loan is absent. Rows are partitioned by loan.
    """
    deduplicated = distinct_by(
        snapshots.filter(F.isnotnull("loan_id")), "loan_id", CATEGORY_KEYS
    )
    min_category = F.struct(F.min("loan_category").alias("loan_category")).alias(
        "state"
    )
    states = deduplicated.groupBy("loan_id", "insert_date").agg(min_category)
    states = with_adjacent_dates(states, snapshot_calendar(snapshots))
    loan_window = Window.partitionBy("loan_id").orderBy("insert_date")
    in_previous = F.lag("insert_date").over(loan_window) == F.col("previous_date")
    in_next = F.lead("insert_date").over(loan_window).eqNullSafe(F.col("next_date"))
    states = states.withColumns(
        {
            "before": F.when(in_previous, F.lag("state").over(loan_window)),
            "stays": in_next,
        }
    )

    current = F.struct(
        "previous_date", "insert_date", "before", F.col("state").alias("after")
    )
    removal = F.struct(
        F.col("insert_date").alias("previous_date"),
        F.col("next_date").alias("insert_date"),
        F.col("state").alias("before"),
        F.lit(None).alias("after"),
    )
    transitions = F.when(F.col("stays"), F.array(current)).otherwise(
        F.array(current, removal)
    )
    return states.select("loan_id", F.inline(transitions))


def detect_loan_changes(
    snapshots: DataFrame, columns: Sequence[str], dates: Sequence[date] | None = None
) -> DataFrame:
    """Return a (loan_id, insert_date, before, after) row for each loan insert, update or delete.

    A loan's record on a date is its first row ordered by ``columns``, nulls last. ``dates`` lists
    the snapshot dates in ascending order and is needed only if a snapshot may be empty. Rows are
    partitioned by loan.
    """
    calendar = snapshot_dates(snapshots) if dates is None else F.lit(list(dates))
    # Assign consecutive surrogate dates so that adjacent snapshots map to adjacent bits.
    indexed = snapshots.sparkSession.range(1).select(
        F.posexplode(calendar.cast("array<date>"))
    )
    surrogate_dates = F.broadcast(indexed.select(F.date_from_unix_date("pos"), "col"))
    records = snapshots.filter(F.isnotnull("loan_id")).select(
        "loan_id", *columns, "insert_date"
    )
    records = records.join(
        surrogate_dates.toDF("stand_in", "insert_date"), "insert_date"
    )
    day_masks = encode_day_masks(
        records.withColumn("insert_date", F.col("stand_in")), ["loan_id", *columns]
    )

    salt = F.pmod(F.xxhash64(*columns), F.lit(CONFLICT_BUCKETS))
    partially_resolved = _resolve_record_conflicts(day_masks, columns, salt)
    resolved = _resolve_record_conflicts(
        partially_resolved.repartition("loan_id"), columns
    )
    changes = _pair_adjacent_records(resolved, columns).join(
        surrogate_dates.toDF("insert_date", "day"), "insert_date"
    )
    return changes.select(
        "loan_id", F.col("day").alias("insert_date"), "before", "after"
    )


def _resolve_record_conflicts(
    day_masks: DataFrame, columns: Sequence[str], *salt: Column
) -> DataFrame:
    """Keep each loan's first record in sort order per day, clearing that bit in later records."""
    loan_window = Window.partitionBy("loan_id", "block", *salt)
    ordered_window = loan_window.orderBy(*map(F.asc_nulls_last, columns))
    covered_days = F.bit_or("days").over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    remaining_days = F.col("days").bitwiseAND(
        F.bitwise_not(F.coalesce(covered_days, F.lit(0)))
    )
    return day_masks.withColumn("days", remaining_days).filter(F.col("days") != 0)


def _pair_adjacent_records(resolved: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pair the ``before`` and ``after`` records at each boundary of a run of consecutive days."""
    days, record = F.col("days"), F.struct(*columns)
    run_starts = days.bitwiseAND(F.bitwise_not(F.shiftleft(days, 1)))
    run_ends = days.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(days, 1)))
    boundary_masks = F.posexplode(F.array(run_starts, run_ends)).alias("ended", "days")
    boundaries = explode_day_masks(
        resolved.select("loan_id", *columns, "block", boundary_masks)
    )
    return (
        boundaries.groupBy(
            "loan_id", F.date_add("insert_date", "ended").alias("insert_date")
        ).agg(
            F.max(F.when(F.col("ended") == 1, record)).alias("before"),
            F.max(F.when(F.col("ended") == 0, record)).alias("after"),
        )
        # Drop the spurious changes produced when a run crosses from one bitmask into the next.
        .filter(~F.col("before").eqNullSafe(F.col("after")))
    )


def count_category_transitions(snapshots: DataFrame) -> DataFrame:
    """Count ``loans`` per category transition and date, including self-transitions."""
    transitions = get_category_transitions(snapshots).drop("loan_id")
    return transitions.groupBy(transitions.columns).agg(F.count("*").alias("loans"))
