"""Maintenance commands for a lake's historical data."""

from pyspark.sql import DataFrame, SparkSession

from lakemetrics.cli.options import (
    Arguments,
    Commands,
    parse_iso_date,
    lake_from_args,
    add_lake_options,
    add_date_range_options,
    add_output_options,
)
from lakemetrics.plans.archive import archive_raw_zone, read_loan_history
from lakemetrics.plans.erasure import erase_former_customers
from lakemetrics.plans.loan_tables import rebuild_change_feed, refresh_change_feed


def _build_change_feed(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the loan change feed, or refresh it for one late-arriving or corrected date."""
    if args.refresh is None:
        rebuild_change_feed(spark, lake_from_args(args))
    else:
        refresh_change_feed(spark, lake_from_args(args), args.refresh)


def _archive(spark: SparkSession, args: Arguments) -> None:
    """Compact raw CSV snapshots older than the cutoff date into the Parquet archive."""
    archive_raw_zone(spark, lake_from_args(args), args.cutoff)


def _read_loans(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read loan snapshots for a date range from the raw zone and the archive."""
    return read_loan_history(spark, lake_from_args(args), args.start, args.end)


def _erase_inactive_customers(spark: SparkSession, args: Arguments) -> DataFrame:
    """Erase customers with no activity since the cutoff date from the lake's tables."""
    return erase_former_customers(spark, lake_from_args(args), args.cutoff)


def add_commands(commands: Commands) -> None:
    """Register the maintenance subcommands."""
    command = commands.add("feed", _build_change_feed, add_lake_options)
    command.add_argument("--refresh", type=parse_iso_date, metavar="DATE")

    command = commands.add("archive", _archive, add_lake_options)
    command.add_argument(
        "--cutoff", required=True, type=parse_iso_date, help="first date to leave raw"
    )
    commands.add(
        "loans",
        _read_loans,
        add_lake_options,
        add_date_range_options,
        add_output_options,
    )

    command = commands.add(
        "erase", _erase_inactive_customers, add_lake_options, add_output_options
    )
    command.add_argument(
        "--cutoff", required=True, type=parse_iso_date, help="first date that counts"
    )
