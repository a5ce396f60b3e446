"""Commands for updating tables through batch upserts or streaming ingestion."""

from pyspark.sql import DataFrame, SparkSession

from lakemetrics.cli.options import Arguments, Commands, Parser, add_output_options
from lakemetrics.plans.upserts import CurrentLoans, CustomerSpend
from lakemetrics.schemas import FILE_LINES, LOAN_SNAPSHOTS, PURCHASES, REVIEWS
from lakemetrics.streaming.intake import (
    MAX_BATCH_BYTES,
    DeduplicatedPurchases,
    ingest_incremental,
)
from lakemetrics.streaming.metrics import LiveBehaviorMetric, LiveHourlyRevenue
from lakemetrics.streaming.runner import read_inbox
from lakemetrics.streaming.trackers import LiveTracker, LiveUploadTracker

# Streaming tables with a single source, as name -> (table class, input schema).
LIVE_TABLES = {
    "counts": (LiveTracker, LOAN_SNAPSHOTS),
    "upload-counts": (LiveUploadTracker, FILE_LINES),
    "unique-purchases": (DeduplicatedPurchases, PURCHASES),
    "hourly-revenue": (LiveHourlyRevenue, PURCHASES),
}


def _merge_loans(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert loan snapshots into the table that holds each loan's latest state."""
    loans_table = CurrentLoans(spark, args.target)
    loans_table.merge(spark.read.parquet(args.source))
    return loans_table.read()


def _merge_spend(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge a batch of purchases into the spend totals by customer and sale date."""
    spend_table = CustomerSpend(spark, args.target)
    spend_table.merge(spark.read.parquet(args.source), args.delivery)
    return spend_table.read()


def _ingest_loans(spark: SparkSession, args: Arguments) -> None:
    """Ingest new loan CSV files from an inbox into date-partitioned Parquet, exactly once."""
    ingest_args = (
        args.inbox,
        LOAN_SNAPSHOTS,
        args.target,
        args.progress,
        args.archive_to,
    )
    query = ingest_incremental(
        spark, *ingest_args, args.every, args.batch_bytes, args.mixed_dates
    )
    query.awaitTermination()


def _update_live_table(spark: SparkSession, args: Arguments) -> DataFrame:
    """Stream Parquet files from an inbox into a live table."""
    table_cls, schema = LIVE_TABLES[args.table]
    table = table_cls(spark, args.target)
    stream_df = read_inbox(
        spark, args.inbox, schema, maxBytesPerTrigger=args.batch_bytes
    )
    table.follow(stream_df, args.progress, args.every).awaitTermination()
    return table.read()


def _update_live_metric(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update the live behaviour metric by streaming from the purchase and review inboxes."""
    metric = LiveBehaviorMetric(spark, args.target)
    purchases_df = read_inbox(
        spark, args.purchases, PURCHASES, maxBytesPerTrigger=args.batch_bytes
    )
    reviews_df = read_inbox(
        spark, args.reviews, REVIEWS, maxBytesPerTrigger=args.batch_bytes
    )
    metric.follow(
        purchases_df, reviews_df, args.progress, args.every
    ).awaitTermination()
    return metric.read()


def _add_merge_options(command: Parser) -> None:
    command.add_argument(
        "--source", required=True, help="Parquet file or folder to merge in"
    )
    command.add_argument("--target", required=True, help="folder of the table")


def _add_stream_options(command: Parser) -> None:
    command.add_argument("--target", required=True, help="folder of the table")
    command.add_argument(
        "--progress", required=True, help="folder in which progress is saved"
    )
    command.add_argument(
        "--every", help='keep running and look this often, such as "5 minutes"'
    )
    command.add_argument(
        "--batch-bytes", type=int, default=MAX_BATCH_BYTES, help="size of a batch"
    )


def add_commands(commands: Commands) -> None:
    """Register the upsert and streaming subcommands."""
    commands.add("merge-loans", _merge_loans, _add_merge_options, add_output_options)
    command = commands.add(
        "merge-spend", _merge_spend, _add_merge_options, add_output_options
    )
    command.add_argument(
        "--delivery", required=True, help="name by which a replay is recognised"
    )

    command = commands.add("intake", _ingest_loans, _add_stream_options)
    command.add_argument("--inbox", required=True)
    command.add_argument(
        "--archive-to", help="move consumed files out of the inbox to here"
    )
    command.add_argument(
        "--mixed-dates", action="store_true", help="files hold many dates each"
    )

    command = commands.add(
        "follow", _update_live_table, _add_stream_options, add_output_options
    )
    command.add_argument("table", choices=LIVE_TABLES)
    command.add_argument("--inbox", required=True)

    command = commands.add(
        "follow-metric", _update_live_metric, _add_stream_options, add_output_options
    )
    command.add_argument("--purchases", required=True, help="inbox of purchases")
    command.add_argument("--reviews", required=True, help="inbox of reviews")
