"""Reports on revenue by country, product returns and late-arriving purchase data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemetrics.functions.dates import period_start
from lakemetrics.functions.money import as_spend, line_value
from lakemetrics.functions.rows import not_null, nulls_last
from lakemetrics.operators.asof import asof_join
from lakemetrics.schemas import PURCHASE_FIELDS
from lakemetrics.sources import datasets
from lakemetrics.sources.scratch import materialize


def country_revenue_totals(purchases: DataFrame) -> DataFrame:
    """Roll up gross, returned and net spend and invoice and customer counts by country and week.

    ``grain`` labels the rollup level, distinguishing the grand total from a null country.
    """
    amount = line_value()
    week = period_start(F.col("insert_date"), "week").alias("week_start")
    # Rollups and distinct counts both expand their input rows, so pre-aggregate by invoice.
    invoices = purchases.groupBy("country", week, "invoiceno", "customerid").agg(
        F.sum(F.when(amount > 0, amount)).alias("gross"),
        F.sum(F.when(amount < 0, -amount)).alias("returned"),
        F.sum(amount).alias("net"),
    )
    grain = (
        F.when(F.grouping("country") == 1, "total")
        .when(F.grouping("week_start") == 1, "country")
        .otherwise("country_week")
    )
    totals = invoices.rollup("country", "week_start").agg(
        grain.alias("grain"),
        *(
            as_spend(F.sum(name)).alias(f"{name}_spend")
            for name in ("gross", "returned", "net")
        ),
        F.count_distinct("invoiceno").alias("invoices"),
        F.count_distinct("customerid").alias("customers"),
    )
    return totals.select("grain", *totals.drop("grain").columns)


def match_returns_to_purchases(purchases: DataFrame) -> DataFrame:
    """Match each return to the customer's latest purchase of that product at or before it.

    Timestamp ties are broken by the lowest invoice number, then the lowest unit price.
    """
    join_keys = ["customerid", "stockcode"]
    lines = purchases.filter(not_null(*join_keys, "invoicedate"))
    returns = materialize(
        lines.filter(F.col("quantity") < 0)
        .groupBy(*join_keys, "invoicedate")
        .agg((-F.sum("quantity")).alias("returned_units"))
    )
    # Returns are rare. As long as they are small enough to broadcast, Spark pushes the semi join
    # below the aggregate, filtering out most sales before any shuffle.
    sales = (
        lines.filter(F.col("quantity") > 0)
        .groupBy(*join_keys, "invoicedate")
        .agg(F.min(nulls_last("invoiceno", "unitprice")).alias("sale"))
        .join(returns, join_keys, "left_semi")
    )
    return asof_join(returns, sales, join_keys, "invoicedate").select(
        *join_keys,
        F.col("invoicedate").alias("returned_at"),
        "returned_units",
        F.col("match.invoicedate").alias("sold_at"),
        F.col("match.sale.invoiceno").alias("sale_invoiceno"),
        F.col("match.sale.unitprice").alias("sale_unitprice"),
    )


def purchase_lateness_report(purchases: DataFrame) -> DataFrame:
    """Summarize late-arriving and resent invoice lines for each ingestion date.

    Lag is the number of days from sale to ingestion. ``median_late_days`` is the exact lower
    median of the positive lags, computed from each date's lag histogram.
    """
    fields = PURCHASE_FIELDS.names
    lag, line_count = F.col("lag"), F.col("lines")
    # Aggregate duplicates first so the window has one row per distinct line and ingestion date.
    first_seen_date = F.min("insert_date").over(Window.partitionBy(*fields))
    lag_counts = (
        purchases.groupBy(*fields, "insert_date")
        .count()
        .withColumn(
            "resent", F.when(F.col("insert_date") > first_seen_date, F.col("count"))
        )
        .groupBy("insert_date", F.datediff("insert_date", "invoicedate").alias("lag"))
        .agg(F.sum("count").alias("lines"), F.sum("resent").alias("resent"))
    )

    date_window = Window.partitionBy("insert_date")
    late_count = F.sum(F.when(lag > 0, line_count))
    reaches_median = late_count.over(date_window.orderBy("lag")) * 2 >= late_count.over(
        date_window
    )
    report = (
        lag_counts.withColumn("past_middle", reaches_median)
        .groupBy("insert_date")
        .agg(
            F.sum(line_count).alias("line_count"),
            F.sum(F.when(lag.isNull(), line_count)).alias("undated_lines"),
            F.sum(F.when(lag < 0, line_count)).alias("future_lines"),
            F.sum(F.when(lag == 0, line_count)).alias("same_day_lines"),
            late_count.alias("late_lines"),
            F.min(F.when(F.col("past_middle"), lag)).alias("median_late_days"),
            F.sum("resent").alias("resent_lines"),
        )
    )
    return report.fillna(0, report.drop("median_late_days").columns)


def country_revenue_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly revenue per country, with subtotals and a grand total."""
    return country_revenue_totals(datasets.purchases(spark, data_dir))


def returns_matched_to_purchases_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each return with its most likely original sale."""
    return match_returns_to_purchases(datasets.purchases(spark, data_dir))


def purchase_lateness_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late and resent lines per ingestion date, to help size the reprocessing window."""
    return purchase_lateness_report(datasets.purchases(spark, data_dir))
