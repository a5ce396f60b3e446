"""Forecast each category's loan count from its linear trend."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemetrics.operators.calendar import dense_counts
from lakemetrics.reports.dashboard.series import materialize_daily_counts

# Fitted values within this tolerance of 0 are treated as floating-point error.
NOISE = 1e-9


def _denoise(value: Column) -> Column:
    return F.when(F.abs(value) > NOISE, value).otherwise(0.0)


def category_count_forecast(history: DataFrame, days: int = 7) -> DataFrame:
    """Extrapolate each category's least-squares trend ``days`` days past the latest snapshot.

    A category's series starts when it first appears and is zero-filled in later snapshots where it
    is missing. Negative forecasts are clipped to 0.
    """
    if days < 1:
        raise ValueError("days must be at least 1")
    window = Window.partitionBy("loan_category")
    # Days are relative to the latest snapshot, so the intercept is the fitted value on that date.
    trends = (
        dense_counts(history)
        .withColumn(
            "has_appeared", F.max("count").over(window.orderBy("insert_date")) > 0
        )
        .withColumn("day", F.datediff("insert_date", F.max("insert_date").over(window)))
        .filter("has_appeared")
        .groupBy("loan_category")
        .agg(
            F.max("insert_date").alias("latest"),
            F.count("*").cast("int").alias("points"),
            F.coalesce(F.regr_slope("count", "day"), F.lit(0.0)).alias("slope"),
            F.coalesce(F.regr_intercept("count", "day"), F.avg("count")).alias("level"),
        )
    )
    forecast = F.col("level") + F.col("slope") * F.col("ahead")
    return trends.withColumn(
        "ahead", F.explode(F.sequence(F.lit(1), F.lit(days)))
    ).select(
        "loan_category",
        F.date_add("latest", "ahead").alias("forecast_date"),
        "points",
        _denoise(F.col("slope")).alias("daily_slope"),
        F.greatest(_denoise(forecast), F.lit(0.0)).alias("forecast_count"),
    )


def category_count_forecast_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily loan count for the next seven days."""
    return category_count_forecast(materialize_daily_counts(spark, data_dir))
