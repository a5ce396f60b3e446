"""Ingest multiple days of raw loan uploads, including corrections, and publish their counts."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.errors import DataQualityError
from lakemetrics.lake import Lake
from lakemetrics.operators.uploads import (
    UPLOAD_KEYS,
    has_category_column,
    read_records,
    get_upload_headers,
)
from lakemetrics.plans.backfill import republish
from lakemetrics.plans.ledger import Ledger
from lakemetrics.plans.raw import land_uploads
from lakemetrics.plans.stage import read_stage
from lakemetrics.sources import datasets
from lakemetrics.sources.scratch import create_scratch_lake

log = logging.getLogger(__name__)

LOAN_FIELDS = (
    "loan_id",
    "customerid",
    "loan_category",
    "branch",
    "amount",
    "opened_on",
    "remarks",
)


def publish_uploads(lines: DataFrame, lake: Lake, strict: bool = False) -> list[date]:
    """Land each date's latest upload and publish its counts; return the dates published.

    Fields are read by header name. A date whose latest upload has no records is cleared. If a
    header lacks ``loan_category``, a warning is logged and its records count as uncategorised.
    With ``strict``, that upload is not landed and the job fails after publishing the other dates.
    """
    spark = lines.sparkSession
    ledger = Ledger(lines.sparkSession, lake)
    missing_category = ~has_category_column(F.col("header"))
    uploads = (
        get_upload_headers(lines).groupBy(*UPLOAD_KEYS).agg(F.bool_or(missing_category))
    )
    latest_uploads = {
        day: (time, is_invalid) for day, time, is_invalid in sorted(uploads.collect())
    }
    invalid_dates = [
        day for day, (_, is_invalid) in latest_uploads.items() if is_invalid
    ]
    for day in invalid_dates:
        log.warning("a header of the upload for %s lacks loan_category", day)

    upload_times = {
        day: time
        for day, (time, is_invalid) in latest_uploads.items()
        if not (strict and is_invalid)
    }
    published_dates = republish(
        spark, lake, land_uploads(lines, lake, upload_times), ledger.new_run("upload")
    )
    if strict and invalid_dates:
        raise DataQualityError(
            f"a header lacks loan_category on {', '.join(map(str, invalid_dates))}"
        )
    return published_dates


def loan_csv_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all uploaded loan files into one DataFrame of string columns, matched by header name."""
    return read_records(datasets.read_loan_lines(spark, data_dir), LOAN_FIELDS)


def loan_uploads_to_tracker_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the uploaded loan files to a scratch lake and return the published counts."""
    lake = create_scratch_lake(spark)
    publish_uploads(datasets.read_loan_lines(spark, data_dir), lake)
    return read_stage(spark, lake)
