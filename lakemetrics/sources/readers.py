"""Readers that scan the lake's CSV, delimited text and Parquet files in place."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType

from lakemetrics.functions.dates import DateLike
from lakemetrics.functions.parsing import parse_text
from lakemetrics.functions.text import is_blank
from lakemetrics.schemas import REVIEWS, replace_varchar_with_string
from lakemetrics.sources.folders import Layout, date_folder
from lakemetrics.sources.lines import is_first_line


def _build_header_reader(spark: SparkSession, fmt: str = "csv") -> DataFrameReader:
    # By default Spark applies the first file's column order to all files, ignoring their headers.
    # With column pruning on, it validates only the header fields that a query uses, and it
    # misparses rows whose pruned fields contain escaped quotes.
    return spark.read.format(fmt).options(
        header=True, enforceSchema=False, columnPruning=False
    )


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or folder with headers, one record per line, with all columns as strings.

    The scan fails if a file's header differs from the others.
    """
    return _build_header_reader(spark).load(path)


def scan_snapshot(
    spark: SparkSession,
    root: str,
    run_date: DateLike,
    fmt: str = "csv",
    layout: Layout = Layout.KEYED,
) -> DataFrame:
    """Read one run date's raw records without listing other partitions."""
    return _build_header_reader(spark, fmt).load(date_folder(root, run_date, layout))


def scan_parquet_history(
    spark: SparkSession,
    root: str,
    schema: StructType,
    layout: Layout = Layout.KEYED,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Read all Parquet date partitions, or only the given dates, into one DataFrame."""
    reader = spark.read.schema(replace_varchar_with_string(schema))
    if Layout(layout) is Layout.BARE:
        # By default Spark skips subfolders that are not named key=value.
        reader = reader.option("recursiveFileLookup", True)
    elif dates:
        reader = reader.option("basePath", root)
    paths = (
        [root] if dates is None else [date_folder(root, day, layout) for day in dates]
    )
    return reader.parquet(*paths)


def scan_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read the classified reviews under a path, using their declared schema."""
    return scan_parquet_history(spark, path, REVIEWS, Layout.BARE)


def scan_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    sep: str = ",",
    header: bool = True,
    timestamp_format: str | None = None,
    dates: Sequence[date] | None = None,
) -> DataFrame:
    """Read unquoted, delimited text by position into typed columns.

    Lines are split on every separator, and quotes are treated as literals. Blank lines are
    skipped, as is each file's first line if ``header`` is set. All remaining lines produce rows,
    with null for empty, missing or malformed fields. Partition columns, such as
    ``insert_date=...``, come from the path; ``dates`` limits the scan to the given partitions.
    ``timestamp_format`` is a Spark pattern for timestamps not formatted as YYYY-MM-DD HH:MM:SS.
    """
    output_schema = replace_varchar_with_string(schema)
    partition_columns = spark.read.text(path).columns[1:]
    partition_fields = [
        field for field in output_schema if field.name in partition_columns
    ]
    data_fields = [
        field for field in output_schema if field.name not in partition_columns
    ]
    read_schema = StructType([StructField("_line", StringType()), *partition_fields])
    text_df = spark.read.schema(read_schema).text(path)
    if dates is not None:
        partition_date = F.col("insert_date") if partition_fields else F.lit(None)
        text_df = text_df.filter(partition_date.isin(list(dates)))
    flagged_df = text_df.withColumn(
        "_is_header", is_first_line() if header else F.lit(False)
    )
    lines = flagged_df.filter(~F.col("_is_header") & ~is_blank(F.col("_line")))

    def parse_field(index: int, field: StructField) -> Column:
        raw_value = F.get("_cells", index)
        if timestamp_format is None or not isinstance(field.dataType, TimestampNTZType):
            return parse_text(raw_value, field.dataType)
        # Unlike to_timestamp_ntz, from_csv returns null for a malformed value instead of failing.
        options = {"timestampNTZFormat": timestamp_format, "sep": sep, "quote": ""}
        return F.from_csv(raw_value, "time timestamp_ntz", options)["time"]

    columns = {
        field.name: parse_field(index, field) for index, field in enumerate(data_fields)
    }
    tokenized_df = lines.withColumn("_cells", F.split("_line", re.escape(sep)))
    return tokenized_df.withColumns(columns).select(output_schema.names)
