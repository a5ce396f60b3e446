"""Commands for ingesting, aggregating and publishing loan data."""

from pyspark.sql import DataFrame, SparkSession

from lakemetrics.cli.options import (
    Arguments,
    Commands,
    Parser,
    parse_iso_date,
    lake_from_args,
    add_lake_options,
    add_date_range_options,
    add_output_options,
)
from lakemetrics.errors import DataQualityError
from lakemetrics.plans.backfill import backfill, reconcile_stage, repair_lake
from lakemetrics.plans.catch_up import NO_UPLOAD, catch_up
from lakemetrics.plans.daily import run_daily_pipeline, track_loans
from lakemetrics.plans.ledger import Ledger
from lakemetrics.plans.schedule import run_missed_days, run_scheduled_date
from lakemetrics.plans.stage import define_serving_table, migrate_stage
from lakemetrics.plans.uploads import publish_uploads
from lakemetrics.reports.quality.deliveries import validate_uploads
from lakemetrics.sources.lines import scan_file_lines


def _count_loans(spark: SparkSession, args: Arguments) -> None:
    """Count the loans in a CSV extract by category and write the counts as Parquet."""
    track_loans(spark, args.input, args.output, args.run_id)


def _run_daily(spark: SparkSession, args: Arguments) -> None:
    """Ingest, aggregate, publish and serve one day's loan extract."""
    run_daily_pipeline(
        spark, args.source, lake_from_args(args), args.run_date, args.archive_to
    )


def _run_scheduled(spark: SparkSession, args: Arguments) -> None:
    """Process a run date from a date-partitioned inbox if the previous day has completed."""
    job = run_missed_days if args.with_missed_days else run_scheduled_date
    result = job(
        spark, args.inbox, lake_from_args(args), args.run_date, args.archive_to
    )
    if result.halted_on is not None:
        raise DataQualityError(f"{result.halted_on} cannot run yet: {result.reason}")


def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Recompute and republish the counts for a date range from the raw zone."""
    options = {"only_missing": args.only_missing, "parallel_runs": args.parallel_runs}
    backfill(spark, lake_from_args(args), args.start, args.end, strict=True, **options)


def _check_uploads(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report header errors and malformed lines for each uploaded file."""
    return validate_uploads(scan_file_lines(spark, args.uploads, args.start, args.end))


def _publish_uploads(spark: SparkSession, args: Arguments) -> None:
    """Ingest and publish the latest upload for each date in the uploads directory."""
    lines_df = scan_file_lines(
        spark, args.uploads, args.start, args.end, only_latest=True
    )
    publish_uploads(lines_df, lake_from_args(args), strict=True)


def _catch_up(spark: SparkSession, args: Arguments) -> None:
    """Publish uploads in date order, resuming where the last run stopped."""
    resume_date = next(Ledger(spark, lake_from_args(args)).pending(args.start))
    lines_df = scan_file_lines(spark, args.uploads, resume_date, only_latest=True)
    result = catch_up(lines_df, lake_from_args(args), resume_date)
    if result.reason != NO_UPLOAD:
        raise DataQualityError(
            f"the upload for {result.halted_on} is bad: {result.reason}"
        )


def _reconcile(spark: SparkSession, args: Arguments) -> DataFrame:
    """List the published counts that differ from the raw zone."""
    return reconcile_stage(spark, lake_from_args(args))


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Republish the dates whose counts differ from the raw zone, then verify that they match."""
    repair_lake(spark, lake_from_args(args), args.also)


def _serve(spark: SparkSession, args: Arguments) -> DataFrame:
    """Define the dashboard's serving table over the published counts."""
    return spark.table(define_serving_table(spark, lake_from_args(args)))


def _migrate_stage(spark: SparkSession, args: Arguments) -> DataFrame:
    """Migrate a legacy stage to key=value partitions, removing duplicates left by reruns."""
    return migrate_stage(spark, args.old, args.new)


def _add_upload_options(command: Parser) -> None:
    command.add_argument(
        "--uploads", required=True, help="folder of insert_date=... folders"
    )


def _add_run_options(command: Parser) -> None:
    command.add_argument("--run-date", required=True, type=parse_iso_date)
    command.add_argument(
        "--archive-to", help="move a published source out of its inbox to here"
    )


def add_commands(commands: Commands) -> None:
    """Register the loan subcommands."""
    command = commands.add("track", _count_loans)
    command.add_argument("--input", default="/loan", help="headed CSV file or folder")
    command.add_argument("--output", default="/output", help="folder to replace")
    command.add_argument(
        "--run-id", required=True, type=parse_iso_date, help="date to stamp"
    )

    command = commands.add("daily", _run_daily, add_lake_options, _add_run_options)
    command.add_argument("--source", required=True, help="headed CSV file or folder")

    command = commands.add(
        "scheduled", _run_scheduled, add_lake_options, _add_run_options
    )
    command.add_argument(
        "--inbox", required=True, help="folder of insert_date=... folders"
    )
    command.add_argument(
        "--with-missed-days", action="store_true", help="catch up to the date"
    )

    command = commands.add("backfill", _backfill, add_lake_options)
    command.add_argument("--start", required=True, type=parse_iso_date)
    command.add_argument("--end", required=True, type=parse_iso_date)
    command.add_argument(
        "--only-missing", action="store_true", help="skip published dates"
    )
    command.add_argument(
        "--parallel-runs", type=int, default=1, help="needs a versioned stage"
    )

    commands.add(
        "check-uploads",
        _check_uploads,
        _add_upload_options,
        add_date_range_options,
        add_output_options,
    )
    commands.add(
        "publish-uploads",
        _publish_uploads,
        _add_upload_options,
        add_date_range_options,
        add_lake_options,
    )
    command = commands.add("catch-up", _catch_up, _add_upload_options, add_lake_options)
    command.add_argument("--start", required=True, type=parse_iso_date)

    commands.add("reconcile", _reconcile, add_lake_options, add_output_options)
    command = commands.add("repair", _repair, add_lake_options)
    command.add_argument(
        "--also", type=parse_iso_date, action="append", default=[], metavar="DATE"
    )
    commands.add("serve", _serve, add_lake_options, add_output_options)

    command = commands.add("migrate-stage", _migrate_stage, add_output_options)
    command.add_argument("--old", required=True, help="stage to read")
    command.add_argument("--new", required=True, help="stage to write")
