"""Read and write the raw zone, from which all published counts can be recomputed.

Each date is landed as a daily snapshot or as the lines of an upload. If it has both, the most
recently landed takes precedence. Older snapshots may have been moved to the archive.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType

from lakemetrics.errors import DataQualityError
from lakemetrics.functions.parsing import is_string_type, parse_text
from lakemetrics.lake import Lake
from lakemetrics.operators.conform import require_columns
from lakemetrics.operators.uploads import (
    filter_upload_lines,
    read_records,
    get_upload_times,
)
from lakemetrics.schemas import (
    FILE_LINES,
    LOAN_SNAPSHOTS,
    build_schema,
    replace_varchar_with_string,
)
from lakemetrics.sources.files import Folder
from lakemetrics.sources.folders import Layout, date_folder, list_stored_dates
from lakemetrics.sources.readers import scan_parquet_history
from lakemetrics.sources.snapshots import CsvSnapshots
from lakemetrics.sources.writers import land_snapshot, overwrite_date_partitions

log = logging.getLogger(__name__)

# Marks an upload superseded by a later snapshot. Cleared when a new upload overwrites the partition.
_SUPERSEDED_MARKER = "_superseded.json"


@dataclass(frozen=True)
class RawRecords:
    """Records read from the raw zone, and dates skipped because a file lacks ``loan_category``."""

    rows: DataFrame
    skipped: list[date]


def list_snapshot_dates(spark: SparkSession, lake: Lake) -> set[date]:
    """Return the dates with a snapshot in the raw zone. Only CSV supports the bare layout."""
    layouts = Layout if lake.raw_format == "csv" else [Layout.KEYED]
    return {
        day
        for layout in layouts
        for day in list_stored_dates(spark, lake.raw_loans, layout)
    }


def list_landed_dates(spark: SparkSession, lake: Lake) -> list[date]:
    """List the dates with a snapshot or an upload in ascending order, based on folder names."""
    other_dates = (
        list_stored_dates(spark, root)
        for root in (lake.raw_uploads, lake.archived_loans)
    )
    return sorted(list_snapshot_dates(spark, lake).union(*other_dates))


def land_extract(extract: DataFrame, lake: Lake, day: date) -> None:
    """Land a full extract as the snapshot for ``day``, superseding any upload for that date."""
    land_snapshot(extract, lake.raw_loans, day, lake.raw_format)
    upload_folder = Folder(extract.sparkSession, date_folder(lake.raw_uploads, day))
    if upload_folder.exists() and not upload_folder.has(_SUPERSEDED_MARKER):
        upload_folder.write_json(_SUPERSEDED_MARKER, {"by": "snapshot"})


def land_uploads(
    lines: DataFrame, lake: Lake, upload_times: Mapping[date, datetime] | None = None
) -> list[date]:
    """Land each date's latest upload, or those specified, verbatim and return the dates written.

    ``lines`` must contain complete uploads. An upload older than the one already landed for its
    date is ignored, so uploads can safely arrive out of order.
    """
    spark = lines.sparkSession
    incoming_times = get_upload_times(lines) if upload_times is None else upload_times
    overlapping_dates = [
        day
        for day in list_stored_dates(spark, lake.raw_uploads)
        if day in incoming_times
    ]
    existing_times = (
        get_upload_times(read_uploads(spark, lake, overlapping_dates))
        if overlapping_dates
        else {}
    )
    accepted_times = {
        day: time
        for day, time in incoming_times.items()
        if time >= existing_times.get(day, time)
    }
    overwrite_date_partitions(
        filter_upload_lines(lines, accepted_times), lake.raw_uploads
    )
    return sorted(accepted_times)


def read_uploads(spark: SparkSession, lake: Lake, dates: Sequence[date]) -> DataFrame:
    """Read the landed upload lines for the given dates."""
    lines = scan_parquet_history(spark, lake.raw_uploads, FILE_LINES, dates=dates)
    # File IDs can collide across dates landed by different runs, so hash them with the date.
    return lines.withColumn("file_id", F.xxhash64("file_id", "insert_date"))


def read_raw_records(
    spark: SparkSession, lake: Lake, dates: Sequence[date], columns: Sequence[str]
) -> RawRecords:
    """Read ``columns`` and ``insert_date`` from the most recently landed loans for each date.

    Columns are cast to their declared types, with null for unparseable values. Only the requested
    dates are scanned.
    """
    upload_dates = _list_active_upload_dates(spark, lake, dates)
    raw_dates = list_snapshot_dates(spark, lake)
    snapshot_dates = [
        day for day in dates if day in raw_dates and day not in upload_dates
    ]
    archived_dates = [
        day for day in dates if day not in raw_dates and day not in upload_dates
    ]

    source_dfs = [read_archive(spark, lake, archived_dates, columns)]
    skipped_dates = []
    if upload_dates:
        source_dfs.append(
            read_records(read_uploads(spark, lake, sorted(upload_dates)), columns)
        )
    if snapshot_dates and lake.raw_format == "parquet":
        partition_paths = (date_folder(lake.raw_loans, day) for day in snapshot_dates)
        source_dfs.append(
            spark.read.option("basePath", lake.raw_loans).parquet(*partition_paths)
        )
        require_columns(source_dfs[-1], columns)
    elif snapshot_dates:
        csv_snapshots = CsvSnapshots(spark, lake.raw_loans, snapshot_dates)
        skipped_dates = csv_snapshots.dates_without("loan_category")
        source_dfs.append(
            csv_snapshots.records(columns).filter(
                ~F.col("insert_date").isin(skipped_dates)
            )
        )
    for day in skipped_dates:
        log.warning("skipped %s: a header lacks loan_category", day)

    typed_dfs = (_cast_loan_fields(df, [*columns, "insert_date"]) for df in source_dfs)
    return RawRecords(reduce(DataFrame.union, typed_dfs), skipped_dates)


def read_archive(
    spark: SparkSession, lake: Lake, dates: Sequence[date], columns: Sequence[str]
) -> DataFrame:
    """Read archived ``columns`` as strings, plus ``insert_date``. Missing columns are null."""
    schema = build_schema(
        **dict.fromkeys(columns, StringType()), insert_date=DateType()
    )
    return scan_parquet_history(spark, lake.archived_loans, schema, dates=dates)


def read_loans(spark: SparkSession, lake: Lake, dates: Sequence[date]) -> DataFrame:
    """Read the loan snapshots for ``dates``, raising if any header lacks ``loan_category``."""
    records = read_raw_records(spark, lake, dates, LOAN_SNAPSHOTS.names[:-1])
    if records.skipped:
        raise DataQualityError(f"a header of {records.skipped[0]} lacks loan_category")
    return records.rows


def _cast_loan_fields(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    target_schema = replace_varchar_with_string(LOAN_SNAPSHOTS)
    columns = []
    for name, source_field in zip(column_names, df.select(*column_names).schema):
        target_type = target_schema[name].dataType
        needs_parsing = is_string_type(source_field.dataType) and not is_string_type(
            target_type
        )
        value = (
            parse_text(F.trim(name), target_type)
            if needs_parsing
            else F.col(name).try_cast(target_type)
        )
        columns.append(value.alias(name))
    return df.select(columns)


def _list_active_upload_dates(
    spark: SparkSession, lake: Lake, dates: Sequence[date]
) -> set[date]:
    folder = Folder(spark, lake.raw_uploads)
    landed_dates = list_stored_dates(spark, lake.raw_uploads)
    upload_dates = set(dates).intersection(landed_dates)
    return {
        d
        for d in upload_dates
        if not folder.has(f"{Layout.KEYED.folder_name(d)}/{_SUPERSEDED_MARKER}")
    }
