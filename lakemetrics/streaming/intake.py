"""Exactly-once streaming ingestion into the data lake."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakemetrics.errors import DataQualityError
from lakemetrics.functions.dates import week_label
from lakemetrics.operators.joins import join_null_safe
from lakemetrics.schemas import PURCHASE_FIELDS, PURCHASES, replace_varchar_with_string
from lakemetrics.sources.files import Folder
from lakemetrics.sources.writers import cluster_by_date
from lakemetrics.streaming.runner import read_inbox, start

# Approximate micro-batch size limit, which bounds how much backlog is reprocessed after a failure.
MAX_BATCH_BYTES = 256 << 30


def ingest_incremental(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    target: str,
    checkpoint: str,
    archive_to: str | None = None,
    interval: str | None = None,
    max_batch_bytes: int = MAX_BATCH_BYTES,
    mixed_dates: bool = False,
) -> StreamingQuery:
    """Append new CSV files from ``inbox`` to ``target`` as Parquet, partitioned by date.

    A field that does not match ``schema`` becomes null. The file sink keeps a metadata log, so no
    other job may write to the target. Set ``mixed_dates`` if each file spans many dates: rows are
    then rebalanced by date, so that each task does not write a file to every partition.

    With ``archive_to``, processed files are moved from the inbox to that directory. Without an
    interval the call then blocks until all files are processed and archived. With one, a batch's
    files are archived when the next batch starts.
    """
    options = {"maxBytesPerTrigger": max_batch_bytes}
    pending_files, source = [], Folder(spark, inbox)
    if archive_to is not None:
        if source.holds(Folder(spark, archive_to)):
            raise ValueError("the archive must lie outside the inbox")
        if interval is None:
            pending_files = list(source.files())
        else:
            options |= {"cleanSource": "archive", "sourceArchiveDir": archive_to}

    df = read_inbox(spark, inbox, schema, "csv", **options)
    df = cluster_by_date(df) if mixed_dates else df
    writer = (
        df.writeStream.format("parquet")
        .partitionBy("insert_date")
        .option("path", target)
    )
    query = start(writer, checkpoint, interval)
    if pending_files:
        # A successful availableNow run has committed every file that existed when it started.
        query.awaitTermination()
        _archive_files(source, pending_files, Folder(spark, archive_to))
    return query


def _archive_files(inbox: Folder, file_names: list[str], archive: Folder) -> None:
    """Archive processed files, then raise if Spark skipped any because their name was reused."""
    reused_names = set(filter(archive.has, file_names))
    for name in set(file_names) - reused_names:
        inbox.move(name, name, into=archive)
    if reused_names:
        raise DataQualityError(
            f"{sorted(reused_names)} were not taken in; give them new names"
        )


class DeduplicatedPurchases:
    """A table of purchase lines, deduplicated no matter how often or how late duplicates arrive.

    The table is partitioned by sale week. A duplicate has the same sale timestamp as the original,
    so each batch is anti-joined only against the partitions it affects.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, root)

    def follow(
        self, purchases_df: DataFrame, checkpoint: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that deduplicates and appends purchase lines."""
        writer = purchases_df.writeStream.foreachBatch(
            lambda batch_df, _: self.append(batch_df)
        )
        return start(writer, checkpoint, interval)

    def append(self, purchases_df: DataFrame) -> None:
        """Append the lines not already in the table. Replaying a batch adds only missing lines."""
        fields = PURCHASE_FIELDS.names
        sale_week = week_label(F.col("invoicedate")).alias("sale_week")
        weeks = [
            week for (week,) in purchases_df.select(sale_week).distinct().collect()
        ]
        deduped_df = purchases_df.groupBy(*fields).agg(
            F.min("insert_date").alias("insert_date")
        )
        new_df = join_null_safe(
            deduped_df, self.read(weeks).select(fields), fields, "left_anti"
        )
        new_df = new_df.select(*PURCHASES.names, sale_week)
        writer = cluster_by_date(new_df, "sale_week").write.partitionBy("sale_week")
        writer.parquet(self._folder.path, mode="append")

    def read(self, weeks: Collection[str] | None = None) -> DataFrame:
        """Read the stored lines, optionally only for sale weeks starting on the given Mondays."""
        partition_paths = [
            f"{self._folder.path}/{name}"
            for name in self._folder.names()
            if weeks is None or name.removeprefix("sale_week=") in weeks
        ]
        reader = self._spark.read.schema(replace_varchar_with_string(PURCHASES))
        return reader.option("recursiveFileLookup", True).parquet(*partition_paths)
