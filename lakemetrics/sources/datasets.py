"""Readers for datasets stored as ``<name>.parquet`` files or folders under ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lakemetrics import schemas


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: StructType
) -> DataFrame:
    return spark.read.schema(schemas.replace_varchar_with_string(schema)).parquet(
        f"{data_dir}/{name}.parquet"
    )


def loan_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed loan snapshots, with one row per open loan and run date."""
    return _read(spark, data_dir, "loan_snapshots", schemas.LOAN_SNAPSHOTS)


def loan_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the undated loan extract. All columns are strings, named by the source header."""
    return spark.read.parquet(f"{data_dir}/loan_extract.parquet")


def read_loan_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of all uploaded loan files, with line numbers."""
    return _read(spark, data_dir, "loan_csv_lines", schemas.FILE_LINES)


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all ingested invoice lines as typed columns."""
    return _read(spark, data_dir, "user_purchase", schemas.PURCHASES)


def read_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw lines of all ingested purchase files, with line numbers."""
    return _read(spark, data_dir, "purchase_text_lines", schemas.FILE_LINES)


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all classified reviews."""
    return _read(spark, data_dir, "classified_movie_review", schemas.REVIEWS)
