"""Customer warehouse tables for purchases, reviews and the behaviour metric."""

from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.errors import DataQualityError
from lakemetrics.functions.dates import week_label
from lakemetrics.lake import Lake
from lakemetrics.operators.behavior import customer_behavior_metric, with_review_keys
from lakemetrics.plans.purchases import (
    PURCHASE_TABLE,
    define_purchase_table,
    define_purchase_text_table,
    load_purchases,
)
from lakemetrics.plans.stage import define_serving_table
from lakemetrics.schemas import BEHAVIOR_METRIC, PURCHASES, REVIEWS
from lakemetrics.sources import datasets
from lakemetrics.sources.catalog import (
    attach_managed_table,
    describe_tables,
    ensure_namespace,
    register_external_table,
    replace_managed_table,
)
from lakemetrics.sources.files import Folder
from lakemetrics.sources.folders import list_stored_dates
from lakemetrics.sources.readers import scan_delimited, scan_reviews
from lakemetrics.sources.scratch import create_scratch_lake
from lakemetrics.sources.writers import write_parquet

REVIEW_TABLE = "classified_movie_review"
METRIC_TABLE = "user_behavior_metric"


def store_reviews(reviews: DataFrame, lake: Lake, delivery_id: str) -> None:
    """Write a delivery of reviews unchanged, with one partition per week and one for undated rows.

    Overwrites any earlier delivery with the same ID and leaves other deliveries untouched.
    """
    reviews_with_week = with_review_keys(reviews).withColumn(
        "week", week_label(F.col("review_date"))
    )
    delivery_path = f"{lake.stage_reviews}/delivery={quote(delivery_id, safe='')}"
    write_parquet(
        reviews_with_week.select(*REVIEWS.names, "week"), delivery_path, ["week"]
    )


def define_review_table(spark: SparkSession, lake: Lake) -> str:
    """Register an unpartitioned external table over all review files and return its name."""
    table_name = lake.table(REVIEW_TABLE)
    ensure_namespace(spark, lake.namespace, lake.warehouse)
    register_external_table(
        spark,
        table_name,
        REVIEWS,
        "parquet",
        lake.stage_reviews,
        options={"recursiveFileLookup": "true"},
    )
    return table_name


def set_up_warehouse(spark: SparkSession, lake: Lake) -> None:
    """Recreate the warehouse tables, incrementally loading any new purchase files.

    Source files are never modified. The managed metric table starts empty.
    """
    define_purchase_text_table(spark, lake)
    load_purchases(spark, lake, only_new=True)
    define_review_table(spark, lake)
    replace_managed_table(spark, get_metric_table_name(spark, lake), BEHAVIOR_METRIC)


def get_metric_table_name(spark: SparkSession, lake: Lake) -> str:
    """Return the metric table name, ensuring its namespace exists so its files stay in the lake."""
    ensure_namespace(spark, lake.namespace, lake.warehouse)
    return lake.table(METRIC_TABLE)


def attach_lake(spark: SparkSession, lake: Lake) -> None:
    """Register the tables and partitions of an existing lake from the files under its root.

    The catalog may be empty or stale. No stored data is changed or recomputed.
    """
    external_tables = (
        (lake.stage_tracker, define_serving_table),
        (lake.stage_purchases, define_purchase_text_table),
        (lake.typed_purchases, define_purchase_table),
        (lake.stage_reviews, define_review_table),
    )
    for path, define_table in external_tables:
        if Folder(spark, path).exists():
            define_table(spark, lake)
    attach_managed_table(spark, get_metric_table_name(spark, lake), BEHAVIOR_METRIC)


def warehouse_daily_totals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return purchase line counts and metric table totals per delivery date.

    A date with purchase lines but no metric rows indicates that the metric needs reloading.
    """
    aggregations = {
        "metric_rows": F.count("*"),
        "amount_spent": F.sum(F.col("amount_spent").cast("decimal(38, 5)")),
        "review_score": F.sum("review_score"),
        "review_count": F.sum("review_count"),
    }
    purchases, metric = (
        spark.table(lake.table(name)) for name in (PURCHASE_TABLE, METRIC_TABLE)
    )
    line_counts = purchases.groupBy("insert_date").agg(
        F.count("*").alias("purchase_lines")
    )
    metric_totals = metric.groupBy("insert_date").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    return line_counts.join(metric_totals, "insert_date", "left").fillna(0)


def describe_warehouse(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return catalog metadata and row counts for the purchase, review and metric tables."""
    table_names = (PURCHASE_TABLE, REVIEW_TABLE, METRIC_TABLE)
    return describe_tables(spark, [lake.table(name) for name in table_names])


def load_behavior_metric(
    purchases: DataFrame, reviews: DataFrame, table_name: str, how: str = "inner"
) -> DataFrame:
    """Overwrite a managed table with the behaviour metric and return its contents."""
    spark = purchases.sparkSession
    metric = customer_behavior_metric(purchases, reviews, how)
    replace_managed_table(spark, table_name, BEHAVIOR_METRIC, metric)
    return spark.table(table_name)


def load_metric_from_files(
    spark: SparkSession, purchase_folder: str, review_folder: str, table_name: str
) -> DataFrame:
    """Load the metric directly from source files for all buyers, with or without reviews.

    Purchases are delimited text with headers in ``insert_date=`` partitions; reviews are Parquet.
    """
    if Folder(spark, purchase_folder).names() and not list_stored_dates(
        spark, purchase_folder
    ):
        # Unpartitioned purchases would all be dropped, overwriting the table with an empty result.
        raise DataQualityError(
            f"the files in {purchase_folder} are not in insert_date= folders"
        )
    purchases = scan_delimited(spark, purchase_folder, PURCHASES)
    return load_behavior_metric(
        purchases, scan_reviews(spark, review_folder), table_name, how="left"
    )


def customer_metric_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the metric into a scratch lake for customers with a same-day purchase and review."""
    purchases = datasets.purchases(spark, data_dir)
    reviews = datasets.reviews(spark, data_dir)
    return load_behavior_metric(
        purchases, reviews, get_metric_table_name(spark, create_scratch_lake(spark))
    )


def review_table_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load reviews into a scratch lake's external table and return them with typed join keys."""
    lake = create_scratch_lake(spark)
    store_reviews(datasets.reviews(spark, data_dir), lake, "all")
    return with_review_keys(spark.table(define_review_table(spark, lake)))
