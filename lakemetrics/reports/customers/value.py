"""Recency, frequency and monetary value (RFM) scoring for customers."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions.money import SPEND_TYPE, total_spend
from lakemetrics.operators.positions import with_row_number
from lakemetrics.sources import datasets
from lakemetrics.sources.scratch import materialize


def customer_value_scores(purchases: DataFrame, num_bands: int = 5) -> DataFrame:
    """Score each buyer from 1 to ``num_bands`` on last purchase date, invoice count and spend.

    A score is 1 + floor(num_bands * L / N), where L of the N buyers have a strictly smaller value.
    This equals 1 plus the number of band thresholds below the value, so sorting is only needed to
    find the thresholds, and buyers are then scored without a join.
    """
    sale_invoice = F.when(F.col("quantity") > 0, F.col("invoiceno"))
    buyers = materialize(
        purchases.filter(F.isnotnull("customerid"))
        .groupBy("customerid")
        .agg(
            F.max("insert_date").alias("last_date"),
            F.count_distinct(sale_invoice).alias("invoices"),
            total_spend().alias("spend"),
        )
    )
    measures = {
        "recency_score": F.unix_date("last_date").cast(SPEND_TYPE),
        "frequency_score": F.col("invoices").cast(SPEND_TYPE),
        "spend_score": F.col("spend"),
    }
    scores = {
        name: sum(
            ((measures[name] > threshold).cast("int") for threshold in thresholds),
            F.lit(1),
        )
        for name, thresholds in _compute_band_thresholds(
            buyers, measures, num_bands
        ).items()
    }
    return buyers.withColumns(scores)


def _compute_band_thresholds(
    buyers: DataFrame, measures: dict[str, Column], num_bands: int
) -> dict[str, list[Decimal]]:
    """Return each measure's exact upper threshold for every quantile band except the last."""
    buyer_count = buyers.count()
    if buyer_count == 0:
        return {name: [] for name in measures}
    indexes = [(band * buyer_count - 1) // num_bands for band in range(1, num_bands)]

    # Every measure has the same row count, so a single distributed sort can rank them all.
    measure_values = buyers.withColumns(measures).unpivot(
        [], list(measures), "measure", "value"
    )
    threshold_rows = (
        with_row_number(measure_values, ["measure", "value"])
        .withColumn("index", (F.col("position") - 1) % buyer_count)
        .filter(F.col("index").isin(indexes))
    )
    thresholds = {
        (row["measure"], row["index"]): row["value"] for row in threshold_rows.collect()
    }
    return {name: [thresholds[name, index] for index in indexes] for name in measures}


def customer_value_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and spend."""
    return customer_value_scores(datasets.purchases(spark, data_dir))
