"""Load delivered purchase text files into the typed, date-partitioned staging table.

Spark's CSV tables skip some malformed lines and accept some malformed numbers, so the text is
parsed strictly in one place and written to the staging table. A second table exposes the raw lines.
"""

import logging
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType

from lakemetrics.errors import DataQualityError
from lakemetrics.functions.dates import DateLike, as_date_range, in_date_range
from lakemetrics.functions.money import total_spend
from lakemetrics.functions.parsing import parse_text
from lakemetrics.lake import Lake
from lakemetrics.operators.calendar import distinct_dates
from lakemetrics.operators.uploads import filter_data_lines
from lakemetrics.schemas import PURCHASE_FIELDS, PURCHASES, build_schema
from lakemetrics.sources import datasets
from lakemetrics.sources.catalog import ensure_namespace, register_external_table
from lakemetrics.sources.files import Folder
from lakemetrics.sources.folders import Layout, list_stored_dates
from lakemetrics.sources.readers import scan_delimited, scan_parquet_history
from lakemetrics.sources.scratch import create_scratch_lake
from lakemetrics.sources.writers import (
    cluster_by_date,
    land_text,
    overwrite_date_partitions,
)

log = logging.getLogger(__name__)

PURCHASE_TABLE = "user_purchase_staging"
PURCHASE_TEXT_TABLE = "user_purchase_text"

REJECTED_LINES_SCHEMA = build_schema(
    file_id=LongType(),
    line_no=LongType(),
    insert_date=DateType(),
    reason=StringType(),
    line_text=StringType(),
)


@dataclass(frozen=True)
class LoadCounts:
    """Counts of the data lines accepted and quarantined by a load."""

    accepted: int
    rejected: int


def stage_purchase_lines(lines: DataFrame, lake: Lake) -> None:
    """Stage numbered purchase lines as text with a header, overwriting their date partitions."""
    # Blank the original headers so that a header-only date partition is still overwritten.
    body = F.when(F.col("line_no") != 1, F.col("line_text")).otherwise("")
    header = ",".join(PURCHASE_FIELDS.names)
    land_text(lines.withColumn("line_text", body), lake.stage_purchases, header)


def store_purchases(
    purchases: DataFrame, lake: Lake, dates: Iterable[DateLike] = ()
) -> None:
    """Overwrite the date partitions in ``purchases`` and clear any of ``dates`` with no rows."""
    overwrite_date_partitions(
        purchases.select(PURCHASES.names), lake.typed_purchases, dates
    )


def define_purchase_table(spark: SparkSession, lake: Lake) -> str:
    """Register the external table of typed purchases and its partitions, and return its name."""
    table_name = lake.table(PURCHASE_TABLE)
    ensure_namespace(spark, lake.namespace, lake.warehouse)
    register_external_table(
        spark,
        table_name,
        PURCHASES,
        "parquet",
        lake.typed_purchases,
        partition_by=["insert_date"],
    )
    return table_name


def define_purchase_text_table(spark: SparkSession, lake: Lake) -> str:
    """Register the date-partitioned table of raw purchase lines and return its name."""
    table_name = lake.table(PURCHASE_TEXT_TABLE)
    schema = build_schema(line_text=StringType(), insert_date=DateType())
    ensure_namespace(spark, lake.namespace, lake.warehouse)
    register_external_table(
        spark, table_name, schema, "text", lake.stage_purchases, ["insert_date"]
    )
    return table_name


def load_purchases(
    spark: SparkSession,
    lake: Lake,
    start: DateLike = date.min,
    end: DateLike = date.max,
    only_new: bool = False,
) -> str:
    """Load staged purchase files for a date range (all by default) and return the table name.

    Every data line produces a row, with null for unparseable fields. The text is parsed once here
    so that later queries benefit from column pruning. With ``only_new``, dates with no files
    written since their last load are skipped.
    """
    start_date, end_date = as_date_range(start, end)
    source = Folder(spark, lake.stage_purchases)
    target = Folder(spark, lake.typed_purchases)

    def needs_load(day: date) -> bool:
        partition = Layout.KEYED.folder_name(day)
        return not only_new or source.last_written(partition) >= target.last_written(
            partition
        )

    dates_in_range = (
        day
        for day in list_stored_dates(spark, source.path)
        if start_date <= day <= end_date
    )
    if dates := list(filter(needs_load, dates_in_range)):
        store_purchases(
            scan_delimited(spark, source.path, PURCHASES, dates=dates), lake, dates
        )
    return define_purchase_table(spark, lake)


def daily_purchase_totals(
    purchases: DataFrame, start: DateLike | None = None, end: DateLike | None = None
) -> DataFrame:
    """Aggregate lines, invoices, customers and spend per delivery date, pruning to the range."""
    return (
        purchases.filter(in_date_range(F.col("insert_date"), start, end))
        .groupBy("insert_date")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("invoiceno").alias("invoices"),
            F.count_distinct("customerid").alias("customers"),
            total_spend().alias("spend"),
        )
    )


def validate_purchase_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed columns and add a rejection ``reason``, null if valid.

    The reason is ``field_count`` or the name of the first field that violates its type or width.
    """
    fields = F.col("fields")
    parsed_columns = {}
    reason = F.when(F.size(fields) != len(PURCHASE_FIELDS), "field_count")
    for index, field in enumerate(PURCHASE_FIELDS):
        raw_value = F.get(fields, index)
        parsed_columns[field.name] = parse_text(raw_value, field.dataType)
        reason = reason.when((raw_value != "") & F.isnull(field.name), field.name)
    split_df = filter_data_lines(lines).withColumn("fields", F.split("line_text", ","))
    return (
        split_df.withColumns(parsed_columns).withColumn("reason", reason).drop("fields")
    )


def quarantine_purchases(
    lines: DataFrame, lake: Lake, strict: bool = False
) -> LoadCounts:
    """Write valid lines as typed purchases and quarantine the rest with a rejection reason.

    ``lines`` must include all files for its dates, since those partitions are overwritten in both
    outputs. With ``strict``, any invalid line fails the job before the lake is modified. Each line
    is written once, and the quarantine write re-runs validation only if there are invalid lines.
    """
    spark = lines.sparkSession
    validated_df = validate_purchase_lines(lines)
    is_invalid = F.isnotnull("reason")
    if strict and (invalid_count := validated_df.agg(F.count("reason")).first()[0]):
        raise DataQualityError(
            f"{invalid_count} purchase lines break the declared types or widths"
        )
    dates = distinct_dates(lines)

    def overwrite_and_count(df: DataFrame, root: str) -> int:
        """Overwrite this load's date partitions under ``root`` and return their new row count."""
        overwrite_date_partitions(
            df, root, set(list_stored_dates(spark, root)).intersection(dates)
        )
        stored_df = scan_parquet_history(spark, root, df.schema)
        return stored_df.filter(F.col("insert_date").isin(dates)).count()

    observation = Observation()
    observed_df = validated_df.observe(
        observation, F.count("*").alias("lines"), F.count("reason").alias("bad")
    )
    accepted_count = overwrite_and_count(
        observed_df.filter(~is_invalid).select(PURCHASES.names), lake.typed_purchases
    )
    # Rejected rows are few and spread across tasks, so cluster them into one file per date.
    rejected_df = validated_df.filter(
        is_invalid & F.lit(observation.get["bad"] > 0)
    ).select(REJECTED_LINES_SCHEMA.names)
    counts = LoadCounts(
        accepted_count,
        overwrite_and_count(cluster_by_date(rejected_df), lake.rejected_purchases),
    )
    if counts.accepted + counts.rejected != observation.get["lines"]:
        raise RuntimeError(
            f"{observation.get['lines']} lines were delivered, but the lake holds {counts}"
        )
    define_purchase_table(spark, lake)
    log.info(
        "accepted %d purchase lines and rejected %d", counts.accepted, counts.rejected
    )
    return counts


def read_quarantine(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the quarantined purchase lines with their file ID, line number and rejection reason."""
    rejected_df = scan_parquet_history(
        spark, lake.rejected_purchases, REJECTED_LINES_SCHEMA
    )
    return rejected_df.select(REJECTED_LINES_SCHEMA.names)


def purchase_quarantine_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load purchases into a scratch lake and return the rejected lines with their reasons."""
    lake = create_scratch_lake(spark)
    quarantine_purchases(datasets.read_purchase_lines(spark, data_dir), lake)
    return read_quarantine(spark, lake)


def purchase_staging_load_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and load the purchase files into a scratch lake and return the staging table."""
    lake = create_scratch_lake(spark)
    stage_purchase_lines(datasets.read_purchase_lines(spark, data_dir), lake)
    return spark.table(load_purchases(spark, lake))
