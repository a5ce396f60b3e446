"""Audits of the raw zone's daily loan snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemetrics.functions.rows import nulls_last
from lakemetrics.operators.calendar import snapshot_calendar, with_adjacent_dates
from lakemetrics.operators.copies import ROWS_PER_TASK, repartition_with_counts
from lakemetrics.operators.joins import join_null_safe
from lakemetrics.schemas import CATEGORY_WIDTH
from lakemetrics.sources import datasets


def audit_snapshot_quality(
    snapshots: DataFrame, min_row_percent: int = 80
) -> DataFrame:
    """Count null values, overlong category labels and duplicate loans for each calendar day.

    ``status`` is ``missing`` for a day without rows, and ``short`` when the row count is below
    ``min_row_percent`` percent of the previous snapshot's row count.
    """
    # Compare rows by a 64-bit hash, since min and max over whole rows would require a sort.
    row_hash = F.xxhash64(nulls_last(*snapshots.drop("insert_date", "loan_id").columns))
    loan_stats = snapshots.groupBy("insert_date", "loan_id").agg(
        F.count("*").alias("rows"),
        F.count_if(F.isnull("loan_category")).alias("null_categories"),
        F.count_if(F.length("loan_category") > CATEGORY_WIDTH).alias("wide_categories"),
        (F.min(row_hash) != F.max(row_hash)).alias("conflicts"),
    )
    has_id = F.isnotnull("loan_id")
    metrics = {
        "row_count": F.sum("rows"),
        "null_ids": F.sum(F.when(~has_id, F.col("rows"))),
        "null_categories": F.sum("null_categories"),
        "wide_categories": F.sum("wide_categories"),
        "surplus_rows": F.sum(F.when(has_id, F.col("rows") - 1)),
        "conflicting_loans": F.count_if(has_id & F.col("conflicts")),
    }
    daily_stats = loan_stats.groupBy("insert_date").agg(
        *(expr.alias(name) for name, expr in metrics.items())
    )

    # Only one row per date remains. Pair each snapshot with the previous one to fill date gaps.
    snapshot_pairs = (
        daily_stats.agg(F.sort_array(F.collect_list(F.struct("*"))).alias("days"))
        .select("days", F.posexplode("days").alias("index", "day"))
        .select("day", F.get("days", F.col("index") - 1).alias("previous"))
    )
    gap_start = F.coalesce(F.date_add("previous.insert_date", 1), "day.insert_date")
    has_snapshot = F.col("insert_date") == F.col("day.insert_date")
    is_low_volume = (
        F.col("day.row_count") * 100 < F.col("previous.row_count") * min_row_percent
    )
    return (
        snapshot_pairs.withColumn(
            "insert_date", F.explode(F.sequence(gap_start, "day.insert_date"))
        )
        .select(
            "insert_date",
            *(F.when(has_snapshot, F.col("day")[name]).alias(name) for name in metrics),
            F.when(~has_snapshot, "missing")
            .when(is_low_volume, "short")
            .otherwise("ok")
            .alias("status"),
        )
        .fillna(0)
    )


def check_stale_snapshots(
    snapshots: DataFrame, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Count rows added and removed since the previous snapshot, flagging ``stale`` if none changed.

    Each row contributes +1 to its own snapshot date and -1 to the next, so one aggregation diffs
    all consecutive snapshots exactly, including duplicates. Rows are first repartitioned to
    co-locate all dates of a record, with about ``rows_per_task`` rows per task.
    """
    calendar = snapshot_calendar(snapshots)
    data_cols = snapshots.drop("insert_date").columns
    signed_counts = F.stack(
        F.lit(2), "insert_date", "_copies", "next_date", -F.col("_copies")
    )
    changes = (
        with_adjacent_dates(
            repartition_with_counts(snapshots, data_cols, rows_per_task), calendar
        )
        .select(*data_cols, signed_counts.alias("insert_date", "sign"))
        .filter(F.isnotnull("insert_date"))
        .groupBy("insert_date", *data_cols)
        .agg(F.sum("sign").alias("surplus"))
        .groupBy("insert_date")
        .agg(
            F.sum(F.greatest("surplus", F.lit(0))).alias("rows_added"),
            F.sum(F.greatest(-F.col("surplus"), F.lit(0))).alias("rows_removed"),
        )
    )
    return (
        with_adjacent_dates(changes, calendar)
        .filter(F.isnotnull("previous_date"))
        .select("insert_date", "previous_date", "rows_added", "rows_removed")
        .withColumn("stale", F.col("rows_added") + F.col("rows_removed") == 0)
    )


def loan_audit_sample(
    snapshots: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Randomly sample up to ``sample_size`` distinct loans per category and date for manual review.

    Loans with the lowest seeded hashes are selected, so the sample is independent of row order,
    duplicates and partitioning. Each task applies the rank limit before the window shuffle.
    """
    stratum_keys = ["insert_date", "loan_category"]
    loans = (
        snapshots.select(*stratum_keys, "loan_id")
        .filter(F.isnotnull("loan_id"))
        .distinct()
    )
    sample_window = Window.partitionBy(*stratum_keys).orderBy("ticket", "loan_id")
    sampled_loans = (
        loans.withColumn("ticket", F.xxhash64(F.lit(seed), *stratum_keys, "loan_id"))
        .withColumn("draw", F.row_number().over(sample_window))
        .filter(F.col("draw") <= sample_size)
    )
    stratum_sizes = loans.groupBy(*stratum_keys).agg(F.count("*").alias("stratum_size"))
    return join_null_safe(sampled_loans, stratum_sizes, stratum_keys).select(
        *stratum_keys, "loan_id", "stratum_size"
    )


def snapshot_quality_audit_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or low-volume snapshots, null values and duplicate loans by date."""
    return audit_snapshot_quality(datasets.loan_snapshots(spark, data_dir))


def stale_snapshot_check_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each snapshot is an exact duplicate of the previous one."""
    return check_stale_snapshots(datasets.loan_snapshots(spark, data_dir))


def loan_audit_sample_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible stratified sample of up to 20 loans per category and date."""
    return loan_audit_sample(datasets.loan_snapshots(spark, data_dir))
