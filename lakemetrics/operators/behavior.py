"""Aggregate purchases and reviews per customer and date, and derive the behaviour metric.

The inputs are unioned and aggregated rather than joined. This takes one shuffle of partial sums
regardless of customer skew, and avoids double counting from join fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType

from lakemetrics.functions.money import SPEND_TYPE, line_value
from lakemetrics.functions.parsing import parse_customer_id, parse_text
from lakemetrics.functions.rows import not_null
from lakemetrics.schemas import BEHAVIOR_METRIC, build_schema

# Customer activity per date. All measures are additive; spend is null if no line has a value.
ACTIVITY_SCHEMA = build_schema(
    customerid=LongType(),
    insert_date=DateType(),
    purchase_lines=LongType(),
    sale_lines=LongType(),
    return_lines=LongType(),
    spend=SPEND_TYPE,
    review_count=LongType(),
    review_verdicts=LongType(),
    review_score=LongType(),
)
CUSTOMER_DAY_KEYS = ("customerid", "insert_date")


def with_review_keys(reviews: DataFrame) -> DataFrame:
    """Add typed ``customerid`` and ``review_date`` columns, each null where parsing fails."""
    keys = F.struct(
        parse_customer_id(F.col("cid")).alias("customerid"),
        parse_text(F.trim("insert_date"), DateType()).alias("review_date"),
    )
    # Use a generator to block predicate pushdown. Spark would push a filter on the keys through a
    # plain projection and parse them twice.
    return reviews.select("*", F.inline(F.array(keys)))


def build_activity(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return one ``ACTIVITY_SCHEMA`` row per purchase line and per review (batch or streaming).

    Keys are null for guest purchases and where a review's customer or date cannot be parsed.
    """
    purchase_activity = purchases.select(
        *CUSTOMER_DAY_KEYS,
        F.lit(1).alias("purchase_lines"),
        (F.col("quantity") > 0).cast("int").alias("sale_lines"),
        (F.col("quantity") < 0).cast("int").alias("return_lines"),
        line_value().alias("spend"),
    )
    review_activity = with_review_keys(reviews).select(
        "customerid",
        F.col("review_date").alias("insert_date"),
        F.lit(1).alias("review_count"),
        F.isnotnull("positive_review").cast("int").alias("review_verdicts"),
        F.col("positive_review").cast("int").alias("review_score"),
    )
    return purchase_activity.unionByName(review_activity, allowMissingColumns=True)


def sum_activity(rows: DataFrame, keys: Sequence[str] = CUSTOMER_DAY_KEYS) -> DataFrame:
    """Sum activity rows by key. Results can be re-aggregated, which is how streams merge them."""
    counters = [
        name
        for name in ACTIVITY_SCHEMA.names
        if name not in (*CUSTOMER_DAY_KEYS, "spend")
    ]
    return rows.groupBy(*keys).agg(
        F.sum("spend").cast(SPEND_TYPE).alias("spend"),
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counters),
    )


def daily_customer_activity(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Aggregate purchases and reviews per customer and date, excluding rows with null keys."""
    return sum_activity(
        build_activity(purchases, reviews).filter(not_null(*CUSTOMER_DAY_KEYS))
    )


def buyer_totals(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return activity totals per customer with a purchase, counting reviews regardless of date."""
    customer_activity = build_activity(purchases, reviews).filter(
        F.isnotnull("customerid")
    )
    return sum_activity(customer_activity, ["customerid"]).filter(
        F.col("purchase_lines") > 0
    )


def as_behavior_metric(daily_activity: DataFrame, how: str = "inner") -> DataFrame:
    """Convert aggregated daily customer activity to rows of the metric table."""
    if how not in ("inner", "left"):
        raise ValueError(f"how must be 'inner' or 'left', not {how!r}")
    daily_activity = daily_activity.filter(F.col("purchase_lines") > 0)
    if how == "inner":
        daily_activity = daily_activity.filter(F.col("review_count") > 0)
    return daily_activity.select(
        "customerid",
        F.col("spend")
        .try_cast(BEHAVIOR_METRIC["amount_spent"].dataType)
        .alias("amount_spent"),
        F.col("review_score").cast("int"),
        F.col("review_count").cast("int"),
        "insert_date",
    )


def customer_behavior_metric(
    purchases: DataFrame, reviews: DataFrame, how: str = "inner"
) -> DataFrame:
    """Compute net spend and positive and total review counts per customer and date.

    ``how="inner"`` requires a purchase and a review on that date; ``"left"`` also keeps buyers
    without a review. ``amount_spent`` is null if no line has a value or the sum overflows.
    """
    return as_behavior_metric(daily_customer_activity(purchases, reviews), how)
