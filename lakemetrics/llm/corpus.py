"""Shared helpers for reading and transforming corpus tables."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.operators.components import connected_components
from lakemetrics.sources.scratch import materialize

# Each row has only a few numeric columns, so a broadcast uses tens of megabytes at most.
MAX_BROADCAST_IDS = 500_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``embeddings`` table from a data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", prefer: str = "text"
) -> DataFrame:
    """Drop null keys and deduplicate by ``key``, keeping the row with the greatest ``prefer``.

    The key column is checked for duplicates first, to avoid shuffling full rows if there are none.
    """
    valid_df = df.filter(F.col(key).isNotNull())
    if valid_df.groupBy(key).count().filter(F.col("count") > 1).isEmpty():
        return valid_df
    struct_df = valid_df.select(key, prefer, F.struct("*").alias("row"))
    preferred_row = F.max_by("row", F.struct(prefer, F.to_json("row")))
    return struct_df.groupBy(key).agg(preferred_row.alias("row")).select("row.*")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with intermediate columns."""
    return docs.select(F.col("doc_id").cast("bigint"), text_or_empty())


def array_literal(values: Iterable[int]) -> Column:
    """Build a constant array from a single literal, since one literal per element is slow."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def join_by_id(
    docs: DataFrame, lookup_df: DataFrame, how: str = "inner", key: str = "doc_id"
) -> DataFrame:
    """Join a large table to a lookup table with a few numeric values per id.

    The lookup is materialized and counted, then broadcast if small to avoid shuffling ``docs``.
    """
    materialized_df = materialize(lookup_df)
    can_broadcast = materialized_df.count() <= MAX_BROADCAST_IDS
    return docs.join(
        F.broadcast(materialized_df) if can_broadcast else materialized_df, key, how
    )


def min_id_components(edges_df: DataFrame, key: str) -> DataFrame:
    """Label each node with the smallest id in its connected component, as ``component_id``."""
    nodes_df = connected_components(edges_df)
    min_ids_df = materialize(
        nodes_df.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    labelled_df = nodes_df.join(min_ids_df, "component")
    return materialize(labelled_df.select(F.col("node").alias(key), "component_id"))


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``doc_id`` belongs to ``fold``, based on the CRC-32 of its string form."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds == fold


def sample_training_labels(
    labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return a deterministic pseudorandom sample of at most ``max_rows`` (doc_id, label) rows.

    Labels other than 0 and 1 are ignored, and a document with both labels is assigned 1.
    """
    typed_df = labels_df.select(
        F.col("doc_id").cast("bigint"), F.col(label_col).cast("int").alias("label")
    )
    valid_df = typed_df.filter(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    deduped_df = valid_df.groupBy("doc_id").agg(F.max("label").alias("label"))
    return materialize(
        deduped_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
