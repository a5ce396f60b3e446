"""Data quality checks to run on loan extracts and uploaded files before aggregation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions.text import split_csv_line, is_blank, quote_identifier
from lakemetrics.operators.conform import conform_schema
from lakemetrics.operators.uploads import (
    UPLOAD_KEYS,
    get_file_headers,
    has_category_column,
)
from lakemetrics.schemas import LOAN_EXTRACT
from lakemetrics.sources import datasets
from lakemetrics.sources.scratch import materialize


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null, empty and distinct counts, max length and most frequent value.

    Values are compared as strings. All statistics are exact and computed in a single scan.
    """
    string_df = df.select(
        [F.col(quote_identifier(name)).cast("string") for name in df.columns]
    )
    grouped_values = string_df.unpivot([], None, "column_name", "value").groupBy(
        "column_name", "value"
    )
    # Add a zero-count row per column so that every column is profiled even if the input is empty.
    zero_counts = df.sparkSession.range(1).select(
        F.explode(F.lit(df.columns)), F.lit(None), F.lit(0)
    )
    frequencies = grouped_values.count().union(zero_counts)

    value, count = F.col("value"), F.col("count")
    non_empty_value = F.when(value != "", value)
    most_frequent = F.min(F.when(value != "", F.struct(-count, value)))
    return frequencies.groupBy("column_name").agg(
        F.max(F.when(value.isNull(), count).otherwise(0)).alias("null_count"),
        F.max(F.when(value == "", count).otherwise(0)).alias("empty_count"),
        F.count(non_empty_value).alias("distinct_count"),
        F.max(F.length(non_empty_value)).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        F.max(F.when(value != "", count).otherwise(0)).alias("top_count"),
    )


def validate_uploads(lines: DataFrame) -> DataFrame:
    """Return one row of validation results for each uploaded file that has a header.

    ``header_conflict`` means that files in the same upload have different headers. ``replaced``
    means that a later upload exists for the same date. Short and long records have fewer or more
    fields than the header, respectively.
    """
    header, line = F.col("header"), F.col("line_text")
    headers = materialize(get_file_headers(lines))
    conflicts = headers.groupBy(*UPLOAD_KEYS).agg(
        (F.min(header) != F.max(header)).alias("conflict")
    )
    latest_uploads = lines.groupBy("insert_date").agg(
        F.max("uploaded_at").alias("latest_upload")
    )
    # ``latest_uploads`` is small enough to broadcast: one row per date.
    files = (
        headers.join(materialize(conflicts), UPLOAD_KEYS)
        .join(F.broadcast(latest_uploads), "insert_date")
        .select(
            "file_id",
            *UPLOAD_KEYS,
            has_category_column(header).alias("has_category"),
            F.col("conflict").alias("header_conflict"),
            (F.col("uploaded_at") < F.col("latest_upload")).alias("replaced"),
            F.size(split_csv_line(header)).alias("header_width"),
        )
    )

    # Pre-aggregate by file and field count to avoid shuffling individual lines.
    line_counts = (
        lines.filter(F.col("line_no") != 1)
        .groupBy(
            "file_id",
            F.when(~is_blank(line), F.size(split_csv_line(line))).alias("width"),
        )
        .count()
    )
    metric_conditions = {
        "records": F.isnotnull("width"),
        "blank_lines": F.isnull("width"),
        "short_records": F.col("width") < F.col("header_width"),
        "long_records": F.col("width") > F.col("header_width"),
    }
    return (
        files.join(line_counts, "file_id", "left")
        .groupBy(files.drop("header_width").columns)
        .agg(
            *(
                F.sum(F.when(condition, F.col("count"))).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
        .fillna(0, list(metric_conditions))
    )


def extract_column_profile_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the loan extract to help choose data types and column widths."""
    return profile_columns(datasets.loan_extract(spark, data_dir))


def loan_extract_conform_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the loan extract to its schema, nulling invalid values and counting them per row."""
    extract = datasets.loan_extract(spark, data_dir)
    return conform_schema(extract, LOAN_EXTRACT, on_error="null", count_as="bad_fields")


def upload_validation_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report header problems, field count mismatches and blank lines per uploaded loan file."""
    return validate_uploads(datasets.read_loan_lines(spark, data_dir))
