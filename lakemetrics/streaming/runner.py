"""Helpers to stream files from an inbox and apply each micro-batch to a table exactly once.

Data can arrive arbitrarily late, so no watermark is safe, and without one Spark's state store
would grow without bound. The jobs keep their state in the target table instead, and each batch
reads and rewrites only the affected periods.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from lakemetrics.schemas import replace_varchar_with_string
from lakemetrics.sources.scratch import scratch_scope
from lakemetrics.sources.versioned import VersionedTable

Transform = Callable[[DataFrame], DataFrame]


def read_inbox(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    fmt: str = "parquet",
    **options: str | int,
) -> DataFrame:
    """Stream files from ``inbox`` and its subdirectories with an explicit schema.

    Files must be added atomically and have unique names. CSV headers must match the schema.
    ``options`` are passed to Spark's file source, e.g. ``maxBytesPerTrigger`` to limit batch size.
    """
    reader = spark.readStream.format(fmt).schema(replace_varchar_with_string(schema))
    if fmt == "csv":
        reader = reader.options(header=True, enforceSchema=False)
    # By default Spark skips files that are more than a week older than the newest one.
    reader = reader.options(recursiveFileLookup=True, maxFileAge="36500d")
    return reader.options(**options).load(inbox)


def start(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Start the streaming query, resuming from ``checkpoint``.

    The query stops after processing all available input, unless ``interval`` sets a
    processing-time trigger such as "5 minutes".
    """
    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def maintain_aggregates(
    stream_df: DataFrame,
    table: VersionedTable,
    aggregate_fn: Transform,
    merge_fn: Transform,
    checkpoint: str,
    interval: str | None = None,
    on_change: Callable[[list[str]], None] = lambda periods: None,
) -> StreamingQuery:
    """Incrementally update an aggregate table from a stream.

    ``aggregate_fn`` aggregates a batch to the table's schema, and ``merge_fn`` merges the result
    with existing rows. Commits are keyed by batch ID, so replays after a failure are idempotent.
    ``on_change`` is then called with the affected periods, even for a replayed batch.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        label = f"{query_id}-{batch_id}"
        with scratch_scope(batch_df.sparkSession):
            aggregated_df = aggregate_fn(batch_df).persist()
            try:
                periods = table.merge(aggregated_df, merge_fn, label)
            finally:
                aggregated_df.unpersist()
            on_change(periods)

    return start(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint, interval
    )
