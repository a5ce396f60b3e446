"""Pack tokenized documents into as few fixed-size training sequences as possible.

Only the histogram of piece lengths is collected to the driver. The plan built from it (see
``packing_plan``) assigns a slot to the k-th piece of each length, so each task needs only its own
pieces.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemetrics.llm import corpus
from lakemetrics.llm.arrays import (
    Batches,
    sizes_to_offsets,
    map_batches,
    parent_indices,
    to_binary,
)
from lakemetrics.llm.packing_plan import Configuration, plan_sequences
from lakemetrics.llm.tokenizing import END_OF_DOCUMENT, broadcast_encoder
from lakemetrics.operators.joins import join_lookup
from lakemetrics.sources.scratch import materialize


def pack_documents(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_path: str | None = None,
    end_id: int = END_OF_DOCUMENT,
) -> DataFrame:
    """Return one (doc_id, piece, start, length, ids_crc32, sequence_id, offset, ids) row per piece.

    Each document is encoded as its token ids followed by ``end_id``. Only documents longer than
    ``capacity`` are split: the first piece may be shorter and the rest are full length. ``start`` is
    the piece's token offset in its document, and ``offset`` is its token offset in its sequence.
    ``ids`` holds little-endian 32-bit integers.

    Null text is treated as empty, and text is never truncated. Every row is packed, including rows
    with a null id. Duplicate rows are packed once per occurrence to support upsampled mixes. Other
    columns are ignored, and empty input returns an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    pieces = materialize(
        _tokenize_and_split(
            corpus.select_id_and_text(docs), capacity, tokenizer_path, end_id
        ),
        "zstd",
    )
    length_counts = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        length_counts[length] = count

    ranked = _rank_within_length(pieces, length_counts)
    # Safe to broadcast: plan size is bounded by the capacity and solver step, not the corpus size.
    slots = F.broadcast(_build_slots(docs.sparkSession, plan_sequences(length_counts)))
    index = F.col("rank") - F.col("first_rank")
    assigned = ranked.join(slots, "length").filter(
        (index >= 0) & (index < F.col("n_slots"))
    )
    sequence_id = (F.col("first_sequence") + index % F.col("n_sequences")).alias(
        "sequence_id"
    )
    offset = F.col("first_offset") + F.floor(index / F.col("n_sequences")) * F.col(
        "length"
    )
    return assigned.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        sequence_id,
        offset.alias("offset"),
        "ids",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids``, ``doc_ids`` and their ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )


def packed_pieces_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in packed sequences of at most 1024 tokens."""
    return pack_documents(corpus.read_table(spark, data_dir, "documents")).drop("ids")


def _tokenize_and_split(
    texts: DataFrame, capacity: int, tokenizer_path: str | None, end_id: int
) -> DataFrame:
    get_encoder = broadcast_encoder(texts.sparkSession, tokenizer_path, end_id)

    def split_batch(batch: pa.RecordBatch) -> Batches:
        ids, doc_offsets = get_encoder().encode(batch["text"])
        piece_offsets = sizes_to_offsets(-(-np.diff(doc_offsets) // capacity))
        doc = parent_indices(piece_offsets)
        piece_idx = np.arange(piece_offsets[-1])
        splits = np.append(
            0,
            doc_offsets[doc + 1] - (piece_offsets[doc + 1] - 1 - piece_idx) * capacity,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc),
                "piece": (piece_idx - piece_offsets[doc]).astype(np.int32),
                "start": splits[:-1] - doc_offsets[doc],
                "length": np.diff(splits),
                "ids": to_binary(ids, splits),
            }
        )

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return map_batches(texts, split_batch, schema).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def _rank_within_length(pieces: DataFrame, length_counts: np.ndarray) -> DataFrame:
    """Add a zero-based ``rank`` among pieces of the same length.

    The n pieces of each length are hashed into sqrt(n) groups, so neither the window within a group
    nor the running total across groups holds much more than sqrt(n) rows.
    """
    groups_by_length = np.sqrt(length_counts).astype(np.int64) + 1
    n_groups = corpus.array_literal(groups_by_length)[F.col("length").cast("int")]
    salted = pieces.withColumn("group", F.pmod(F.xxhash64("doc_id", "piece"), n_groups))
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("group"))
    sizes = salted.groupBy("length", "group").count()
    offsets = sizes.select(
        "length", "group", (running_total - F.col("count")).alias("before")
    )
    window = Window.partitionBy("length", "group").orderBy(
        "doc_id", "piece", "start", "ids_crc32"
    )
    ranked = salted.withColumn("rank", F.row_number().over(window) - 1)
    joined = join_lookup(ranked, offsets, ["length", "group"])
    return joined.withColumn("rank", F.col("before") + F.col("rank"))


def _build_slots(spark: SparkSession, plan: Counter[Configuration]) -> DataFrame:
    """Build a lookup table of rank ranges and start positions per configuration and length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for lengths, n_sequences in sorted(plan.items(), reverse=True):
        offset = 0
        for length, pieces_per_sequence in Counter(lengths).items():
            n_slots = pieces_per_sequence * n_sequences
            rows.append(
                (length, next_rank[length], n_slots, sequence_id, n_sequences, offset)
            )
            next_rank[length] += n_slots
            offset += pieces_per_sequence * length
        sequence_id += n_sequences
    names = [
        "length",
        "first_rank",
        "n_slots",
        "first_sequence",
        "n_sequences",
        "first_offset",
    ]
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return spark.createDataFrame(pa.table(list(columns), names=names))
