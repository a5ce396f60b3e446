"""Subcommand registration and shared CLI options."""

import argparse
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakemetrics.functions.dates import as_date
from lakemetrics.lake import RAW_FORMATS, STAGE_LAYOUTS, Lake

Arguments = argparse.Namespace
Parser = argparse.ArgumentParser
Job = Callable[[SparkSession, Arguments], DataFrame | None]


class Commands:
    """Registry of an argument parser's subcommands."""

    def __init__(self, parser: Parser) -> None:
        self._choices = parser.add_subparsers(
            dest="command", required=True, metavar="COMMAND"
        )

    def add(
        self, name: str, job: Job, *option_groups: Callable[[Parser], None]
    ) -> Parser:
        """Register a subcommand with the given option groups, using the job's docstring as help."""
        command = self._choices.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(run=job)
        for add_options in option_groups:
            add_options(command)
        return command


def parse_iso_date(text: str) -> date:
    """Parse a YYYY-MM-DD argument, for use as an argparse ``type``."""
    try:
        return as_date(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def add_date_range_options(command: Parser) -> None:
    """Add options for an inclusive date range, unbounded by default."""
    command.add_argument(
        "--start", type=parse_iso_date, default=date.min, help="first date to take"
    )
    command.add_argument(
        "--end", type=parse_iso_date, default=date.max, help="last date to take"
    )


def add_lake_options(command: Parser) -> None:
    """Add the lake configuration options read by ``lake_from_args``."""
    command.add_argument("--lake", required=True, help="root folder of the lake")
    command.add_argument(
        "--namespace", default=Lake.namespace, help="namespace of its tables"
    )
    command.add_argument("--raw-format", default=Lake.raw_format, choices=RAW_FORMATS)
    command.add_argument(
        "--stage-layout",
        default=Lake.stage_layout,
        choices=STAGE_LAYOUTS,
        help="layout of a new stage; versioned keeps dashboards safe while dates are republished",
    )


def lake_from_args(args: Arguments) -> Lake:
    """Build a ``Lake`` from the parsed arguments."""
    return Lake(args.lake, args.namespace, args.raw_format, args.stage_layout)


def add_output_options(command: Parser) -> None:
    """Add output options for a command whose job returns a DataFrame."""
    command.add_argument(
        "--save", help="write the whole result to this new folder, as Parquet"
    )
    command.add_argument(
        "--show", type=int, default=20, help="rows to print if it is not saved"
    )


def add_parameter_options(command: Parser) -> None:
    """Add a repeatable ``--param NAME=VALUE`` option, collected as (name, value) pairs."""

    def parse_param(text: str) -> tuple[str, str]:
        name, separator, value = text.partition("=")
        if not separator:
            raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
        return name, value

    command.add_argument(
        "--param", type=parse_param, action="append", default=[], metavar="NAME=VALUE"
    )
