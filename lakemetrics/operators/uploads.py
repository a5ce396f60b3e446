"""Parse loan uploads stored as numbered CSV lines, resolving columns by each file's header.

An upload is the set of lines that share ``insert_date`` and ``uploaded_at``, and may span many
files. Lines are parsed in their existing partitions and never grouped by file, so a file may be
of any size.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemetrics.functions.text import (
    split_csv_line,
    unquote_csv_field,
    is_blank,
    quote_identifier,
)
from lakemetrics.operators.calendar import build_date_lookup
from lakemetrics.operators.joins import join_lookup
from lakemetrics.operators.tracker import compute_daily_counts

UPLOAD_KEYS = ["insert_date", "uploaded_at"]


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out header lines and blank lines."""
    return lines.filter((F.col("line_no") != 1) & ~is_blank(F.col("line_text")))


def parse_header(header: Column) -> Column:
    """Parse a header line into an ordered array of lowercase field names."""
    return F.transform(split_csv_line(F.lower(header)), unquote_csv_field)


def has_category_column(header: Column) -> Column:
    """Return whether a header line includes the ``loan_category`` field."""
    return F.array_position(parse_header(header), "loan_category") > 0


def get_file_headers(lines: DataFrame) -> DataFrame:
    """Return the ``file_id``, upload keys and ``header`` text of each file that has a header."""
    first_lines = lines.filter(F.col("line_no") == 1)
    return first_lines.select(
        "file_id", *UPLOAD_KEYS, F.col("line_text").alias("header")
    )


def get_upload_headers(lines: DataFrame) -> DataFrame:
    """Return each upload's distinct ``header`` values, plus one null if it has non-header lines."""
    header = F.when(F.col("line_no") == 1, F.col("line_text")).alias("header")
    return lines.select(*UPLOAD_KEYS, header).distinct()


def read_records(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse each data line into its upload keys and the requested columns as strings.

    Names match case-insensitively, and the first occurrence of a duplicate name is used. A field is
    null if it is empty, the line is too short, or the file's header is missing or lacks the name.
    """
    return extract_fields_by_name(
        filter_data_lines(lines),
        get_file_headers(lines).drop(*UPLOAD_KEYS),
        columns,
        UPLOAD_KEYS,
    )


def extract_fields_by_name(
    records: DataFrame,
    headers: DataFrame,
    columns: Sequence[str],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Extract the named fields from (file_id, line_text) records using (file_id, header) rows.

    ``keep_columns`` lists the columns of either input to pass through.
    """
    parsed_headers = headers.withColumn("header", parse_header(F.col("header")))
    indexes = [
        F.array_position("header", column.lower()).cast("int") - 1 for column in columns
    ]
    index_lookup = parsed_headers.withColumn("indexes", F.array(*indexes)).drop(
        "header"
    )

    joined = join_lookup(records, index_lookup, ["file_id"])
    split = joined.select(
        *keep_columns, "indexes", split_csv_line(F.col("line_text")).alias("fields")
    )
    fields = [
        F.get("fields", F.col("indexes")[i]).alias(name)
        for i, name in enumerate(columns)
    ]
    values = [
        unquote_csv_field(F.col(quote_identifier(name))).alias(name) for name in columns
    ]
    return split.select(*keep_columns, *fields).select(*keep_columns, *values)


def count_upload_records(lines: DataFrame) -> DataFrame:
    """Count the uploaded records per category and date."""
    return compute_daily_counts(read_records(lines, ["loan_category"]))


def get_upload_times(lines: DataFrame, earliest: bool = False) -> dict[date, datetime]:
    """Return the timestamp of each date's latest (superseding) upload, or of its ``earliest``."""
    agg_func = F.min if earliest else F.max
    return dict(lines.groupBy("insert_date").agg(agg_func("uploaded_at")).collect())


def filter_upload_lines(
    lines: DataFrame, upload_times: Mapping[date, datetime]
) -> DataFrame:
    """Return the lines of the given upload for each date. Other dates are not read."""
    lookup = build_date_lookup(
        lines.sparkSession, upload_times, "uploaded_at", "timestamp_ntz"
    )
    return lines.filter(F.col("insert_date").isin(list(upload_times))).join(
        lookup, UPLOAD_KEYS, "left_semi"
    )
