"""Command-line interface for running jobs from a scheduler or a shell.

Exit codes: 0 on success, 2 for invalid arguments, 3 for a data quality error (the input must be
corrected before retrying), and 1 for any other failure.
"""

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakemetrics.cli import loans, reports, tables, upkeep, warehouse
from lakemetrics.cli.options import Arguments, Commands
from lakemetrics.errors import DataQualityError
from lakemetrics.session import build_session
from lakemetrics.sources.scratch import scratch_scope

log = logging.getLogger(__name__)

EXIT_DATA_QUALITY_ERROR = 3


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Parsing stores the selected command's handler in ``args.run``."""
    parser = argparse.ArgumentParser(prog="lakemetrics", description=__doc__)
    commands = Commands(parser)
    for module in (loans, warehouse, upkeep, tables, reports):
        module.add_commands(commands)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Arguments are validated before Spark starts."""
    parser = build_parser()
    args = parser.parse_args(argv)
    start = getattr(args, "start", None)
    end = getattr(args, "end", None)
    if start and end and start > end:
        parser.error(f"--start {start} is after --end {end}")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lakemetrics").setLevel(logging.INFO)

    spark = build_session(f"lakemetrics {args.command}")
    try:
        with scratch_scope(spark):
            if (result_df := args.run(spark, args)) is not None:
                _output_result(result_df, args)
    except DataQualityError as error:
        log.error("%s", error)
        return EXIT_DATA_QUALITY_ERROR
    return 0


def _output_result(result_df: DataFrame, args: Arguments) -> None:
    if args.save is None:
        result_df.show(args.show, truncate=False)
    else:
        result_df.write.parquet(args.save)
