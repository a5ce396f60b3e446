"""Customer behavior metric reports: coverage, rolling totals and breakdown by loan category."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemetrics.functions.money import as_spend
from lakemetrics.operators.behavior import (
    CUSTOMER_DAY_KEYS,
    build_activity,
    daily_customer_activity,
    sum_activity,
)
from lakemetrics.operators.daysets import count_per_day, encode_day_masks, join_on_day
from lakemetrics.sources import datasets
from lakemetrics.sources.scratch import materialize


def customer_metric_coverage(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return daily customer counts and spend, split by behavior metric coverage.

    The metric covers customers with both a purchase and a review on the same day. Matched,
    unmatched and guest spend sum to the day's total spend.
    """
    daily_activity = sum_activity(
        build_activity(purchases, reviews).filter(F.isnotnull("insert_date"))
    )
    has_customer_id = F.isnotnull("customerid")
    has_purchase = F.col("purchase_lines") > 0
    has_review = F.col("review_count") > 0
    is_matched = has_customer_id & has_purchase & has_review
    is_buyer_only = has_customer_id & ~has_review
    return (
        daily_activity.filter(has_customer_id | has_purchase)
        .groupBy("insert_date")
        .agg(
            F.count_if(is_matched).alias("matched_customers"),
            F.count_if(is_buyer_only).alias("buyers_only"),
            F.count_if(~has_purchase).alias("reviewers_only"),
            as_spend(F.sum(F.when(is_matched, F.col("spend")))).alias("matched_spend"),
            as_spend(F.sum(F.when(is_buyer_only, F.col("spend")))).alias(
                "unmatched_spend"
            ),
            as_spend(F.sum(F.when(~has_customer_id, F.col("spend")))).alias(
                "guest_spend"
            ),
        )
    )


def customer_rolling_metric(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return rolling 7-day totals and cumulative spend per customer and active day.

    Activity is pre-aggregated, so the windows process one row per customer and day.
    """
    cumulative_window = Window.partitionBy("customerid").orderBy("day_number")
    rolling_window = cumulative_window.rangeBetween(-6, Window.currentRow)
    daily_activity = daily_customer_activity(purchases, reviews).withColumn(
        "day_number", F.unix_date("insert_date")
    )
    return daily_activity.select(
        *CUSTOMER_DAY_KEYS,
        as_spend(F.sum("spend").over(rolling_window)).alias("spend_7d"),
        F.sum("review_score").over(rolling_window).alias("review_score_7d"),
        F.sum("review_count").over(rolling_window).alias("review_count_7d"),
        as_spend(F.sum("spend").over(cumulative_window)).alias("spend_to_date"),
    )


def borrower_behavior_by_category(
    snapshots: DataFrame, purchases: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Aggregate borrower spend and reviews by date and loan category.

    A borrower is counted once in each of their categories. Both sides are pre-aggregated, so
    high-volume customers do not skew the join.
    """
    borrower_day_masks = materialize(
        encode_day_masks(snapshots, ["loan_category", "customerid"])
    )
    borrower_counts = count_per_day(
        borrower_day_masks, ["loan_category"], "customerid", "borrowers"
    )
    return (
        join_on_day(
            daily_customer_activity(purchases, reviews),
            borrower_day_masks,
            ["customerid"],
        )
        .unionByName(borrower_counts, allowMissingColumns=True)
        .groupBy("insert_date", "loan_category")
        .agg(
            F.sum("borrowers").alias("borrowers"),
            F.count_if(F.col("purchase_lines") > 0).alias("buyers"),
            as_spend(F.sum("spend")).alias("spend"),
            F.sum("review_score").alias("review_score"),
            F.sum("review_count").alias("review_count"),
        )
        .fillna(0, ["review_score", "review_count"])
    )


def customer_metric_coverage_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily customers and spend included in and excluded from the behavior metric."""
    return customer_metric_coverage(
        datasets.purchases(spark, data_dir), datasets.reviews(spark, data_dir)
    )


def customer_rolling_metric_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rolling 7-day spend and review totals, plus cumulative spend, per customer."""
    return customer_rolling_metric(
        datasets.purchases(spark, data_dir), datasets.reviews(spark, data_dir)
    )


def borrower_behavior_by_category_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return daily borrower spend and review totals per loan category."""
    return borrower_behavior_by_category(
        datasets.loan_snapshots(spark, data_dir),
        datasets.purchases(spark, data_dir),
        datasets.reviews(spark, data_dir),
    )
