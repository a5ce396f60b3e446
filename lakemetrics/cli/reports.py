"""Commands for running reports and queries against a lake or a data directory."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from lakemetrics.cli.options import (
    Arguments,
    Commands,
    lake_from_args,
    add_lake_options,
    add_parameter_options,
    add_output_options,
)
from lakemetrics.models.forecast import category_count_forecast
from lakemetrics.plans.scripts import run_sql
from lakemetrics.plans.stage import read_history
from lakemetrics.plans.warehouse import attach_lake
from lakemetrics.queries import QUERIES
from lakemetrics.reports.dashboard import series
from lakemetrics.reports.loans import groups

# Reports that depend only on the published counts.
VIEWS = {
    "trend": series.category_trend,
    "latest": series.latest_snapshot,
    "change": series.category_daily_change,
    "shares": series.category_share_rank,
    "calendar": series.category_calendar_series,
    "periods": series.category_period_summary,
    "anomalies": series.tracker_anomaly_flags,
    "spellings": groups.category_spelling_clusters,
    "standardized": groups.standardized_category_tracker,
    "forecast": category_count_forecast,
}


def _show_dashboard(spark: SparkSession, args: Arguments) -> DataFrame:
    """Show a dashboard view of the lake's published counts."""
    params = {
        name: int(value) if value.isdecimal() else value for name, value in args.param
    }
    return VIEWS[args.view](read_history(spark, lake_from_args(args)), **params)


def _run_sql(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run SQL statements in order against the lake's tables, with named parameters."""
    script = args.text if args.file is None else args.file.read_text("utf-8")
    attach_lake(spark, lake_from_args(args))
    return run_sql(spark, script, dict(args.param))


def _run_query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a predefined query against a data directory."""
    return QUERIES[args.name](spark, args.data, **dict(args.param))


def add_commands(commands: Commands) -> None:
    """Register the reporting subcommands."""
    command = commands.add(
        "dashboard",
        _show_dashboard,
        add_lake_options,
        add_parameter_options,
        add_output_options,
    )
    command.add_argument("view", choices=VIEWS)

    command = commands.add(
        "sql", _run_sql, add_lake_options, add_parameter_options, add_output_options
    )
    script_group = command.add_mutually_exclusive_group(required=True)
    script_group.add_argument("--text", help="statements separated by semicolons")
    script_group.add_argument("--file", type=Path, help="local file of such statements")

    command = commands.add(
        "query", _run_query, add_parameter_options, add_output_options
    )
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of: %(choices)s"
    )
    command.add_argument("--data", required=True, help="folder of <dataset>.parquet")
