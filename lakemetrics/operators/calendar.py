"""Build calendars of snapshot dates and align time series to them.

A calendar has at most one entry per day regardless of data volume, so it is safe to collect into
an array or to broadcast.
"""

from collections.abc import Mapping
from datetime import date
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _date_list(df: DataFrame) -> DataFrame:
    dates = df.select("insert_date").distinct()
    return dates.agg(F.sort_array(F.collect_list("insert_date")).alias("dates"))


def snapshot_dates(df: DataFrame) -> Column:
    """Return a scalar subquery for the ascending array of distinct ``insert_date`` values."""
    return _date_list(df).scalar()


def distinct_dates(df: DataFrame) -> list[date]:
    """Collect the distinct ``insert_date`` values in ascending order, reading only that column."""
    return sorted(
        day for (day,) in df.select("insert_date").dropna().distinct().collect()
    )


def latest_date(df: DataFrame, column: str = "insert_date") -> Column:
    """Return a scalar subquery for the latest date in a column."""
    return df.agg(F.max(column)).scalar()


def snapshot_calendar(df: DataFrame) -> DataFrame:
    """Return each ``insert_date`` with its ``previous_date`` and ``next_date``, across any gaps."""
    indexed = _date_list(df).select(
        "dates", F.posexplode("dates").alias("index", "insert_date")
    )
    return indexed.select(
        "insert_date",
        F.get("dates", F.col("index") - 1).alias("previous_date"),
        F.get("dates", F.col("index") + 1).alias("next_date"),
    )


def with_adjacent_dates(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the previous and next snapshot dates, using a broadcast join to avoid a shuffle."""
    return df.join(F.broadcast(calendar), "insert_date", "left")


def dense_counts(history: DataFrame) -> DataFrame:
    """Return a count for every category and snapshot date, filling missing combinations with 0.

    The result is partitioned by category, so per-category windows need no further shuffle.
    """
    zero_counts = (
        history.select("loan_category")
        .distinct()
        .select(
            "loan_category", F.explode(snapshot_dates(history)).alias("insert_date")
        )
        .withColumn("count", F.lit(0))
    )
    return (
        zero_counts.unionByName(history.select(zero_counts.columns))
        .repartition("loan_category")
        .groupBy("loan_category", "insert_date")
        .agg(F.sum("count").alias("count"))
    )


def build_date_lookup(
    spark: SparkSession, values: Mapping[date, Any], name: str, sql_type: str
) -> DataFrame:
    """Build a broadcast lookup from ``insert_date`` to a column of the given name and type."""
    table = pa.table({"insert_date": list(values), name: list(values.values())})
    return F.broadcast(
        spark.createDataFrame(table, f"insert_date date, {name} {sql_type}")
    )
