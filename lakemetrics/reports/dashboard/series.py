"""Dashboard time series built from the published category count history.

``history`` has one (loan_category, insert_date, count) row per category and snapshot date. Each
date is a full snapshot, so counts are comparable but not additive across dates. The ``_query``
functions first compute the history from the loan snapshots in the data directory.
"""

from collections import defaultdict
from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemetrics.functions.dates import (
    DateLike,
    as_date,
    explode_periods,
    in_date_range,
)
from lakemetrics.operators.calendar import (
    build_date_lookup,
    dense_counts,
    distinct_dates,
    snapshot_calendar,
    with_adjacent_dates,
)
from lakemetrics.operators.tracker import (
    compute_daily_counts,
    merge_daily_counts,
    sort_by_category,
)
from lakemetrics.sources import datasets
from lakemetrics.sources.scratch import materialize


def category_trend(
    history: DataFrame, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Return the main chart's counts from ``start`` through ``end``, sorted by category and date."""
    category_window = Window.partitionBy("loan_category").orderBy("insert_date")
    points = history.filter(in_date_range(F.col("insert_date"), start, end)).select(
        "loan_category",
        "insert_date",
        "count",
        F.row_number().over(category_window).alias("point_no"),
    )
    return sort_by_category(points, ("loan_category", "insert_date"))


def get_snapshots_as_of(
    history: DataFrame,
    days: Sequence[DateLike | None],
    dates: Collection[date] | None = None,
) -> DataFrame:
    """Return the latest snapshot's counts on or before each of ``days``. None means no cutoff.

    Snapshot dates are resolved first, from ``dates`` if given or by scanning only the date column.
    The date filter is then pushed down to the scan, so no other dates are read or aggregated.
    """
    dates, cutoffs_by_snapshot = (
        distinct_dates(history) if dates is None else dates
    ), defaultdict(list)
    for cutoff in {None if day is None else as_date(day) for day in days}:
        if eligible_dates := [day for day in dates if cutoff is None or day <= cutoff]:
            cutoffs_by_snapshot[max(eligible_dates)].append(cutoff)
    cutoff_lookup = build_date_lookup(
        history.sparkSession, cutoffs_by_snapshot, "limits", "array<date>"
    )
    counts = history.filter(F.col("insert_date").isin(list(cutoffs_by_snapshot))).join(
        cutoff_lookup, "insert_date"
    )
    as_of = F.explode("limits").alias("as_of")
    return counts.select(as_of, "loan_category", "count", "insert_date")


def latest_snapshot(history: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    """Return loan counts per category from the latest snapshot, optionally as of a given date."""
    return get_snapshots_as_of(history, [as_of]).drop("as_of")


def category_daily_change(history: DataFrame) -> DataFrame:
    """Return count changes since the previous snapshot, including added and removed categories."""
    dated_counts = with_adjacent_dates(history, calendar := snapshot_calendar(history))
    previous_counts = dated_counts.select(
        "loan_category", F.col("next_date").alias("insert_date"), "count"
    )
    change = F.col("count") - F.col("previous_count")
    return (
        with_adjacent_dates(
            merge_daily_counts(count=history, previous_count=previous_counts), calendar
        )
        .filter(F.isnotnull("previous_date"))
        .select(
            "insert_date", "loan_category", "previous_date", "count", "previous_count"
        )
        .withColumn("count_change", change)
        .withColumn("change_ratio", F.try_divide(change, "previous_count"))
    )


def category_share_rank(history: DataFrame) -> DataFrame:
    """Return each category's daily share, rank and cumulative share (largest first, including ties)."""
    rank_window = Window.partitionBy("insert_date").orderBy(F.desc("count"))
    full_day_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    daily_total = F.sum("count").over(full_day_window)
    return history.select(
        "insert_date",
        "loan_category",
        "count",
        (F.col("count") / daily_total).alias("share"),
        F.rank().over(rank_window).alias("count_rank"),
        (F.sum("count").over(rank_window) / daily_total).alias("cumulative_share"),
    )


def category_calendar_series(history: DataFrame) -> DataFrame:
    """Return a count and 7-day moving average for every category and calendar day.

    Days without a snapshot are forward-filled from the previous one, identified by ``source_date``.
    A category missing from an existing snapshot gets a count of 0.
    """
    category_window = Window.partitionBy("loan_category")
    next_date = F.lead("insert_date").over(category_window.orderBy("insert_date"))
    rolling_window = category_window.orderBy("calendar_date").rowsBetween(
        -6, Window.currentRow
    )
    return (
        dense_counts(history)
        .withColumn("valid_until", F.coalesce(F.date_sub(next_date, 1), "insert_date"))
        .select(
            "loan_category",
            F.explode(F.sequence("insert_date", "valid_until")).alias("calendar_date"),
            F.col("insert_date").alias("source_date"),
            "count",
        )
        .withColumn("mean_7d", F.avg("count").over(rolling_window))
    )


def category_period_summary(history: DataFrame) -> DataFrame:
    """Return the closing, mean, minimum and maximum count per category for each week and month.

    Statistics cover the period's snapshot dates, using 0 where the category is absent.
    """
    period_keys = ["period_kind", "period_start"]
    counts = history.select("*", explode_periods(F.col("insert_date"), "week", "month"))
    periods = counts.groupBy(*period_keys).agg(
        F.size(F.collect_set("insert_date")).alias("snapshot_days"),
        F.max("insert_date").alias("closing_date"),
    )
    closing_count = F.when(
        F.col("insert_date") == F.col("closing_date"), F.col("count")
    )
    is_always_present = F.count("*") == F.col("snapshot_days")
    # ``periods`` is small enough to broadcast: one row per calendar week and month.
    return (
        counts.join(F.broadcast(periods), period_keys)
        .groupBy(*period_keys, "loan_category", "snapshot_days")
        .agg(
            F.sum(closing_count.otherwise(0)).alias("closing_count"),
            (F.sum("count") / F.col("snapshot_days")).alias("mean_count"),
            F.when(is_always_present, F.min("count")).otherwise(0).alias("min_count"),
            F.max("count").alias("max_count"),
        )
    )


def tracker_anomaly_flags(
    history: DataFrame, lookback: int = 7, min_change: int = 5, min_percent: int = 20
) -> DataFrame:
    """Return counts that deviate from ``baseline``, the median of the prior ``lookback`` snapshots.

    A count must differ by at least ``min_change`` loans and by more than ``min_percent`` percent.
    Dates with fewer than ``lookback`` earlier snapshots are not checked.
    """
    if lookback < 1 or lookback % 2 == 0:
        raise ValueError(
            "lookback must be odd and positive, so that the median is a count"
        )
    lookback_window = (
        Window.partitionBy("loan_category")
        .orderBy("insert_date")
        .rowsBetween(-lookback, -1)
    )
    deviation = F.col("count") - F.col("baseline")
    return (
        dense_counts(history)
        .withColumn("recent", F.collect_list("count").over(lookback_window))
        .filter(F.size("recent") == lookback)
        .withColumn("baseline", F.get(F.sort_array("recent"), lookback // 2))
        .filter(F.abs(deviation) >= min_change)
        .filter(F.abs(deviation) * 100 > F.col("baseline") * min_percent)
        .withColumn("direction", F.when(deviation > 0, "up").otherwise("down"))
        .select("insert_date", "loan_category", "count", "baseline", "direction")
    )


def materialize_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize daily category counts so that a report scans the snapshots only once."""
    return materialize(compute_daily_counts(datasets.loan_snapshots(spark, data_dir)))


def category_trend_query(
    spark: SparkSession,
    data_dir: str,
    start: DateLike = "2021-05-30",
    end: DateLike = "2021-06-30",
) -> DataFrame:
    """Return daily loan counts per category over a date range."""
    return category_trend(
        compute_daily_counts(datasets.loan_snapshots(spark, data_dir)), start, end
    )


def latest_snapshot_query(
    spark: SparkSession,
    data_dir: str,
    days: Sequence[DateLike | None] = (None, "2021-06-21", "2021-05-31", "2021-05-22"),
) -> DataFrame:
    """Return loan counts per category as of each of ``days``. None selects the latest snapshot."""
    snapshots = datasets.loan_snapshots(spark, data_dir)
    return get_snapshots_as_of(
        compute_daily_counts(snapshots), days, distinct_dates(snapshots)
    )


def category_daily_change_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's count change since the previous snapshot."""
    return category_daily_change(materialize_daily_counts(spark, data_dir))


def category_share_rank_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's daily portfolio share and rank."""
    return category_share_rank(
        compute_daily_counts(datasets.loan_snapshots(spark, data_dir))
    )


def category_calendar_series_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled daily series per category, with a moving average."""
    return category_calendar_series(materialize_daily_counts(spark, data_dir))


def category_period_summary_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize loan counts per category by week and month."""
    return category_period_summary(materialize_daily_counts(spark, data_dir))


def tracker_anomaly_flags_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return category counts that spike or drop relative to their rolling median."""
    return tracker_anomaly_flags(materialize_daily_counts(spark, data_dir))
