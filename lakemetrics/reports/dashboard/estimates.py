"""Approximate dashboard metrics computed from mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType

from lakemetrics.functions.dates import explode_periods
from lakemetrics.schemas import build_schema
from lakemetrics.sources import datasets
from lakemetrics.sources.readers import scan_parquet_history
from lakemetrics.sources.scratch import new_scratch_folder
from lakemetrics.sources.writers import cluster_by_date, overwrite_date_partitions

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error under 1%.
SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000

BORROWER_SKETCHES_SCHEMA = build_schema(
    loan_category=StringType(),
    row_count=LongType(),
    sketch=BinaryType(),
    insert_date=DateType(),
)


def store_borrower_sketches(snapshots: DataFrame, sketch_dir: str) -> None:
    """Write a borrower HLL sketch per date and category, overwriting those date partitions."""
    sketches = (
        snapshots.filter(F.isnotnull("customerid"))
        .groupBy("insert_date", "loan_category")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("customerid", SKETCH_BITS).alias("sketch"),
        )
    )
    overwrite_date_partitions(cluster_by_date(sketches), sketch_dir)


def approx_distinct_borrowers(spark: SparkSession, sketch_dir: str) -> DataFrame:
    """Estimate daily, weekly and monthly distinct borrowers per category from stored sketches."""
    return (
        scan_parquet_history(spark, sketch_dir, BORROWER_SKETCHES_SCHEMA)
        .select("*", explode_periods(F.col("insert_date"), "day", "week", "month"))
        .groupBy("period_kind", "period_start", "loan_category")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_borrowers"),
        )
    )


def approx_amount_quantiles(snapshots: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 balance per category and date, without interpolation."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "amount", list(quantiles.values()), QUANTILE_ACCURACY
    )
    return (
        snapshots.filter(F.isnotnull("amount"))
        .groupBy("insert_date", "loan_category")
        .agg(F.count("*").alias("amount_count"), estimates.alias("estimates"))
        .withColumns(
            {name: F.col("estimates")[index] for index, name in enumerate(quantiles)}
        )
        .drop("estimates")
    )


def approx_distinct_borrowers_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily HLL sketches, then estimate distinct borrowers per category and period."""
    sketch_dir = new_scratch_folder(spark, "borrower_sketches")
    store_borrower_sketches(datasets.loan_snapshots(spark, data_dir), sketch_dir)
    return approx_distinct_borrowers(spark, sketch_dir)


def approx_amount_quantiles_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate loan amount quantiles per category and date."""
    return approx_amount_quantiles(datasets.loan_snapshots(spark, data_dir))
