"""Commands for setting up and loading the customer warehouse."""

from pyspark.sql import DataFrame, SparkSession

from lakemetrics.cli.options import (
    Arguments,
    Commands,
    lake_from_args,
    add_lake_options,
    add_date_range_options,
    add_output_options,
)
from lakemetrics.plans.purchases import load_purchases, quarantine_purchases
from lakemetrics.plans.warehouse import (
    describe_warehouse,
    load_metric_from_files,
    get_metric_table_name,
    set_up_warehouse,
)
from lakemetrics.sources.lines import scan_file_lines


def _setup(spark: SparkSession, args: Arguments) -> DataFrame:
    """Define the purchase and review tables, and recreate the metric table with no rows."""
    set_up_warehouse(spark, lake_from_args(args))
    return describe_warehouse(spark, lake_from_args(args))


def _load_purchases(spark: SparkSession, args: Arguments) -> None:
    """Load staged purchase files into the typed table, setting unparseable fields to null."""
    load_purchases(spark, lake_from_args(args), args.start, args.end)


def _quarantine(spark: SparkSession, args: Arguments) -> None:
    """Load the staged purchase lines that match the schema and quarantine the rest."""
    lake = lake_from_args(args)
    lines_df = scan_file_lines(spark, lake.stage_purchases, args.start, args.end)
    quarantine_purchases(lines_df, lake, args.strict)


def _load_metric(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the behaviour metric from purchase and review files and overwrite its table."""
    lake = lake_from_args(args)
    input_paths = (
        args.purchases or lake.stage_purchases,
        args.reviews or lake.stage_reviews,
    )
    return load_metric_from_files(
        spark, *input_paths, get_metric_table_name(spark, lake)
    )


def add_commands(commands: Commands) -> None:
    """Register the warehouse subcommands."""
    commands.add("setup", _setup, add_lake_options, add_output_options)
    commands.add(
        "load-purchases", _load_purchases, add_lake_options, add_date_range_options
    )

    command = commands.add(
        "quarantine", _quarantine, add_lake_options, add_date_range_options
    )
    command.add_argument(
        "--strict", action="store_true", help="write nothing if a line is bad"
    )

    command = commands.add(
        "load-metric", _load_metric, add_lake_options, add_output_options
    )
    command.add_argument(
        "--purchases", help="purchase text in dated folders, if not the lake's"
    )
    command.add_argument("--reviews", help="review Parquet, if not the lake's")
