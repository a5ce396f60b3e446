"""Product sales rankings and market basket analysis."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemetrics.functions.dates import period_start
from lakemetrics.functions.money import total_spend
from lakemetrics.functions.rows import not_null
from lakemetrics.operators.cooccurrence import frequent_pairs
from lakemetrics.sources import datasets
from lakemetrics.sources.scratch import materialize


def top_products_per_country(purchases: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each country's top products by net spend, with their most frequent description."""
    lines = purchases.filter(F.isnotnull("stockcode"))
    rank_window = Window.partitionBy("country").orderBy(F.desc("spend"), "stockcode")
    top_products = (
        lines.groupBy("country", "stockcode")
        .agg(
            F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"),
            total_spend().alias("spend"),
        )
        .withColumn("product_rank", F.row_number().over(rank_window))
        .filter(F.col("product_rank") <= top_n)
    )
    descriptions = (
        lines.filter(F.isnotnull("detail"))
        .groupBy("stockcode", "detail")
        .count()
        .groupBy("stockcode")
        .agg(F.min(F.struct(-F.col("count"), "detail"))["detail"].alias("detail"))
    )
    return top_products.join(descriptions, "stockcode", "left").select(
        "country", "product_rank", "stockcode", "detail", "units", "spend"
    )


def products_bought_together(purchases: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Return product pairs that co-occur on at least ``min_baskets`` invoices.

    ``lift`` is the ratio of observed co-occurrences to those expected under independence.
    """
    basket_items = materialize(
        purchases.filter(not_null("invoiceno", "stockcode") & (F.col("quantity") > 0))
        .select(F.col("invoiceno").alias("basket"), F.col("stockcode").alias("item"))
        .distinct()
    )
    total_baskets = basket_items.agg(F.count_distinct("basket")).scalar()
    observed = F.col("pair_baskets").cast("double") * total_baskets
    expected = F.col("baskets_a").cast("double") * F.col("baskets_b")
    return frequent_pairs(basket_items, min_baskets).select(
        F.col("item_a").alias("stockcode_a"),
        F.col("item_b").alias("stockcode_b"),
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        (observed / expected).alias("lift"),
    )


def approx_frequent_products(
    purchases: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Estimate the most frequently purchased products using one fixed-size sketch per week.

    Every product on at least ``min_share`` of the week's sale lines is reported. Counts are off by
    at most ``max_error`` of those lines, so none below ``min_share - 2 * max_error`` is reported.
    """
    if not 0 < 2 * max_error < min_share:
        raise ValueError("max_error must be positive and less than half of min_share")
    k = math.ceil(1 / (min_share - 2 * max_error))
    # A frequent-items sketch tracking m items has an error below 3.5 / m of the total count.
    max_items_tracked = max(math.ceil(3.5 / max_error), k)
    top_k = F.call_function(
        "approx_top_k", F.col("stockcode"), F.lit(k), F.lit(max_items_tracked)
    )
    return (
        purchases.filter(F.isnotnull("stockcode") & (F.col("quantity") > 0))
        .groupBy(period_start(F.col("insert_date"), "week").alias("week_start"))
        .agg(top_k.alias("top"), F.count("*").alias("week_lines"))
        .select(
            "week_start",
            F.inline("top").alias("stockcode", "approx_lines"),
            "week_lines",
        )
        .filter(F.col("approx_lines") >= F.col("week_lines") * (min_share - max_error))
    )


def top_products_per_country_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten best-selling products in each country."""
    return top_products_per_country(datasets.purchases(spark, data_dir))


def products_bought_together_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report product pairs that co-occur on invoices, with their lift."""
    return products_bought_together(datasets.purchases(spark, data_dir))


def approx_frequent_products_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each week's frequently purchased products, with approximate counts."""
    return approx_frequent_products(datasets.purchases(spark, data_dir))
