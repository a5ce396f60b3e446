"""Loan inflows, outflows, category transitions and cohort retention."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions.rows import nulls_last
from lakemetrics.operators.calendar import snapshot_dates
from lakemetrics.operators.loans import count_category_transitions
from lakemetrics.sources import datasets


def category_flow_bridge(snapshots: DataFrame) -> DataFrame:
    """Reconcile each category's distinct loan count between consecutive snapshots.

    opening_loans + new_loans + moved_in - moved_out - closed_loans = closing_loans.
    """
    transitions = count_category_transitions(snapshots).filter(
        F.isnotnull("previous_date")
    )

    # Emit two rows per transition: an outflow from the old category and an inflow to the new one.
    flow_entries = F.stack(F.lit(2), F.lit(False), "before", F.lit(True), "after")
    is_inflow = F.col("inward")
    category_changed = F.col("before") != F.col("after")
    metric_conditions = {
        "opening_loans": ~is_inflow,
        "new_loans": F.isnull("before"),
        "moved_in": is_inflow & category_changed,
        "moved_out": ~is_inflow & category_changed,
        "closed_loans": F.isnull("after"),
        "closing_loans": is_inflow,
    }
    agg_exprs = [
        F.sum(F.when(condition, F.col("loans")).otherwise(0)).alias(name)
        for name, condition in metric_conditions.items()
    ]
    return (
        transitions.select("*", flow_entries.alias("inward", "state"))
        .filter(F.isnotnull("state"))
        .groupBy("insert_date", "state.loan_category")
        .agg(*agg_exprs)
    )


def loan_cohort_retention(snapshots: DataFrame) -> DataFrame:
    """Compute retention per snapshot for loan cohorts defined by first-seen date and category.

    A loan stays in its cohort if its category changes, and is counted again if it reappears.
    A single shuffle aggregates each loan into its first record and its set of snapshot dates.
    """
    loans = (
        snapshots.filter(F.isnotnull("loan_id"))
        .groupBy("loan_id")
        .agg(
            F.min(nulls_last("insert_date", "loan_category")).alias("first"),
            F.collect_set("insert_date").alias("dates"),
        )
    )
    cohort_keys = ["cohort_date", "loan_category"]
    cohort_counts = (
        loans.select(
            F.col("first.insert_date").alias("cohort_date"),
            "first.loan_category",
            F.explode("dates").alias("seen_on"),
        )
        .groupBy(*cohort_keys, "seen_on")
        .count()
    )

    # The count on a cohort's first date is its size. Exploding that row across all snapshot dates
    # also fills in the dates on which the cohort has no remaining loans.
    is_cohort_start = F.col("seen_on") == F.col("cohort_date")
    report_dates = F.when(is_cohort_start, snapshot_dates(snapshots)).otherwise(
        F.array("seen_on")
    )
    retained_count = F.when(F.col("seen_on") == F.col("insert_date"), F.col("count"))
    return (
        cohort_counts.withColumn("insert_date", F.explode(report_dates))
        .filter(F.col("insert_date") >= F.col("cohort_date"))
        .groupBy(*cohort_keys, "insert_date")
        .agg(
            F.sum(F.when(is_cohort_start, F.col("count"))).alias("cohort_size"),
            F.sum(retained_count.otherwise(0)).alias("loans_present"),
        )
        .withColumn("retention", F.col("loans_present") / F.col("cohort_size"))
    )


def category_flow_bridge_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count opening, new, moved, closed and closing loans per category and date."""
    return category_flow_bridge(datasets.loan_snapshots(spark, data_dir))


def loan_cohort_retention_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return loan retention over time by cohort date and initial category."""
    return loan_cohort_retention(datasets.loan_snapshots(spark, data_dir))
