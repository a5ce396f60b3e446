"""Cross-document substring deduplication using iterative window doubling.

A window can be a duplicate only if both of its halves are. Short windows are therefore counted
across the whole corpus first, and only positions with two adjacent duplicate windows are counted
again at twice the length. A position is pruned at the first level where its window is unique, and
a block with no remaining candidates emits no more keys. The final level overlaps its halves to
match the target length exactly. Longer duplicates are runs of these windows and need no extra level.

Documents are partitioned into blocks once, and that shuffle output is reused at every level. Only
hashes are shuffled between blocks. They are packed by bucket and capped at two occurrences before
the shuffle, so even the most frequent passage adds only two entries per block to its bucket. Early
levels use short hashes, as a collision only retains a candidate for one extra level. The final
level compares 64-bit keys within a bucket assigned by a second hash.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from lakemetrics.llm import corpus
from lakemetrics.llm.arrays import (
    sizes_to_offsets,
    from_lists,
    segment_sums,
    parent_indices,
    to_lists,
)
from lakemetrics.llm.words import combine_hashes, hash_words, split_words, window_hashes

BLOCK_BYTES = 3 << 20

_BLOCKS_PER_BUCKET = 2
_BUCKETS_PER_TASK = 16
_ROW_BYTES = 16
_SHORT_KEYS_SCHEMA = "bucket int, block int, keys array<int>"
_LONG_KEYS_SCHEMA = "bucket int, block int, keys array<bigint>"
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_removed bigint, kept_text string, "
    "removed_spans array<struct<start: bigint, end: bigint>>"
)


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 13,
    first_length: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return one (doc_id, n_words, n_removed, kept_text, removed_spans) row per document.

    A word is removed if it lies in a window of ``window_words`` words that also occurs in a
    document with a smaller id. Windows are matched against the original input using exact word
    comparison. ``kept_text`` joins the remaining words with single spaces, and ``removed_spans``
    holds zero-based, end-exclusive ranges of word positions. ``first_length`` and ``block_bytes``
    only control how the work is divided.

    Null text has no words, and long texts are never split or truncated. Duplicates within a single
    document are retained. Rows with a null id are dropped, the rest are deduplicated by id (see
    ``deduplicate_by_id``), other columns are ignored, and empty input produces an empty result.
    """
    if min(window_words, first_length) < 1:
        raise ValueError("window lengths must be positive")
    texts_df = corpus.select_id_and_text(corpus.deduplicate_by_id(docs))
    n_bytes = texts_df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 1
    n_blocks = math.ceil(n_bytes / block_bytes)
    n_buckets = math.ceil(n_blocks / _BLOCKS_PER_BUCKET)
    n_tasks = _task_count(docs.sparkSession, n_buckets)

    def repartition_and_group(df: DataFrame, id_col: str) -> GroupedData:
        # Hash partitioning would cause heavy task skew because the groups are few and large.
        return df.repartitionById(n_tasks, id_col).groupBy(id_col)

    block_id = F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int")
    blocks = repartition_and_group(texts_df.withColumn("block", block_id), "block")
    level = _Level(min(first_length, window_words), 0, n_buckets)
    keys_df = blocks.applyInArrow(level.send_all(), _SHORT_KEYS_SCHEMA)
    while True:
        duplicate_keys_df = repartition_and_group(keys_df, "bucket").applyInArrow(
            _find_duplicate_keys, _SHORT_KEYS_SCHEMA
        )
        cogrouped = blocks.cogroup(repartition_and_group(duplicate_keys_df, "block"))
        level = _Level(min(2 * level.length, window_words), level.length, n_buckets)
        if level.length == window_words:
            break
        keys_df = cogrouped.applyInArrow(level.send_survivors(), _SHORT_KEYS_SCHEMA)

    first_occurrences_df = cogrouped.applyInArrow(
        level.send_claims(), f"{_LONG_KEYS_SCHEMA}, firsts array<bigint>"
    )
    cross_block_duplicates_df = repartition_and_group(
        first_occurrences_df, "bucket"
    ).applyInArrow(_find_cross_block_duplicates, _LONG_KEYS_SCHEMA)
    return blocks.cogroup(
        repartition_and_group(cross_block_duplicates_df, "block")
    ).applyInArrow(level.remove(), _RESULT_SCHEMA)


def repeated_passages_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a digest of its remaining text."""
    deduplicated_df = remove_repeated_passages(
        corpus.read_table(spark, data_dir, "documents")
    )
    digest = F.sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated_df.select("doc_id", "n_words", "n_removed", digest)


def _task_count(spark: SparkSession, n_buckets: int) -> int:
    """Return the shuffle partition count, adjusted to cap buckets per task and avoid idle tasks."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return math.ceil(
        n_buckets / min(math.ceil(n_buckets / shuffle_partitions), _BUCKETS_PER_TASK)
    )


class _Block:
    """The words of a block's documents, concatenated in document id order."""

    def __init__(self, table: pa.Table) -> None:
        table = table.sort_by("doc_id")
        self.number = table["block"][0]
        self.ids = np.asarray(table["doc_id"])
        self.words, self.bounds = split_words(table["text"].combine_chunks())
        self.hashes, self.owner = hash_words(self.words), parent_indices(self.bounds)

    def starts(self, length: int) -> np.ndarray:
        """Return the start positions where a window of this length fits within its document."""
        return np.flatnonzero(
            np.arange(len(self.owner)) + length <= self.bounds[1:][self.owner]
        )

    def addresses(self, length: int, n_buckets: int) -> np.ndarray:
        """Return each window's packed key: bucket id (high 32 bits) and short key (low 32 bits)."""
        hashes = window_hashes(self.hashes, length)
        return ((hashes >> 32) * n_buckets >> 32 << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )

    def long_keys(self, length: int) -> np.ndarray:
        """Return a 64-bit hash for each window, independent of its packed key."""
        return window_hashes(combine_hashes(self.hashes, 1), length).view(np.int64)

    def per_bucket(self, buckets: np.ndarray, **columns: np.ndarray) -> pa.Table:
        """Pack values into one row per bucket. The input must be sorted by bucket."""
        bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        offsets = np.append(bucket_starts, len(buckets))
        bucket_ids = buckets[bucket_starts].astype(np.int32)
        id_columns = {
            "bucket": bucket_ids,
            "block": pa.repeat(self.number, len(bucket_starts)),
        }
        return pa.table(
            id_columns
            | {name: to_lists(values, offsets) for name, values in columns.items()}
        )

    def tally(self, packed_keys: np.ndarray) -> pa.Table:
        """Group short keys by bucket, keeping at most two of each, enough to detect duplicates."""
        sorted_keys = np.sort(packed_keys)
        sorted_keys = np.concatenate(
            [sorted_keys[:2], sorted_keys[2:][sorted_keys[2:] != sorted_keys[:-2]]]
        )
        return self.per_bucket(sorted_keys >> 32, keys=sorted_keys.astype(np.int32))


@dataclass(frozen=True)
class _Level:
    """Builds Arrow UDFs for windows of ``length`` words, each made of two ``half``-word windows."""

    length: int
    half: int
    n_buckets: int

    def send_all(self):
        """Return a UDF that emits the short keys of all windows for counting."""

        def emit_all_keys(table: pa.Table) -> pa.Table:
            block = _Block(table)
            packed_keys = block.addresses(self.length, self.n_buckets)
            return block.tally(packed_keys[block.starts(self.length)])

        return emit_all_keys

    def send_survivors(self):
        """Return a UDF that emits the short keys of windows whose halves are both duplicates."""

        def emit_candidate_keys(table: pa.Table, duplicates: pa.Table) -> pa.Table:
            block = _Block(table)
            packed_keys = block.addresses(self.length, self.n_buckets)
            return block.tally(packed_keys[self._survivors(block, duplicates)])

        return emit_candidate_keys

    def send_claims(self):
        """Return a UDF that emits each candidate's long key and lowest document id in the block."""

        def emit_first_occurrences(table: pa.Table, duplicates: pa.Table) -> pa.Table:
            block = _Block(table)
            starts = self._survivors(block, duplicates)
            keys, first_indices = np.unique(
                block.long_keys(self.length)[starts], return_index=True
            )
            buckets = (
                block.addresses(self.length, self.n_buckets)[starts[first_indices]]
                >> 32
            )
            # Sorting by document produces runs of equal ids, which compress well in the shuffle.
            order = np.lexsort((first_indices, buckets))
            first_doc_ids = block.ids[block.owner[starts[first_indices[order]]]]
            return block.per_bucket(
                buckets[order], keys=keys[order], firsts=first_doc_ids
            )

        return emit_first_occurrences

    def remove(self):
        """Return a UDF that removes windows occurring in an earlier document in any block."""

        def remove_duplicate_windows(
            table: pa.Table, cross_block_duplicates: pa.Table
        ) -> pa.Table:
            block = _Block(table)
            starts = block.starts(self.length)
            keys = block.long_keys(self.length)[starts]
            is_duplicate = _is_in(keys, from_lists(cross_block_duplicates["keys"])[0])
            is_duplicate |= _exceeds_key_min(keys, block.owner[starts])
            coverage_deltas = np.zeros(len(block.owner) + 1, np.int64)
            coverage_deltas[starts[is_duplicate]] += 1
            coverage_deltas[starts[is_duplicate] + self.length] -= 1
            return _remove_words(block, np.cumsum(coverage_deltas[:-1]) > 0)

        return remove_duplicate_windows

    def _survivors(self, block: _Block, duplicates: pa.Table) -> np.ndarray:
        keys, offsets = from_lists(duplicates["keys"])
        buckets = np.asarray(duplicates["bucket"], np.int64)
        packed_duplicate_keys = buckets[parent_indices(offsets)] << 32 | keys.view(
            np.uint32
        )
        is_duplicate = _is_in(
            block.addresses(self.half, self.n_buckets), packed_duplicate_keys
        )
        starts = block.starts(self.length)
        return starts[
            is_duplicate[starts] & is_duplicate[starts + self.length - self.half]
        ]


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return np.asarray(pc.is_in(pa.array(values), pa.array(value_set)))


def _exceeds_key_min(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return a mask of entries whose value exceeds the minimum value for their key."""
    unique_keys, key_indices = np.unique(keys, return_inverse=True)
    min_values = np.full(len(unique_keys), np.iinfo(np.int64).max)
    np.minimum.at(min_values, key_indices, values)
    return min_values[key_indices] < values


def _find_duplicate_keys(sent: pa.Table) -> pa.Table:
    """Return each block's keys that occur more than once in this bucket."""
    keys, offsets = from_lists(sent["keys"])
    sorted_keys = np.sort(keys)
    is_duplicate = _is_in(keys, sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    is_second_occurrence = np.append(False, keys[1:] == keys[:-1])
    is_second_occurrence[offsets[:-1]] = False
    return _build_response(sent, keys, offsets, is_duplicate & ~is_second_occurrence)


def _find_cross_block_duplicates(claims: pa.Table) -> pa.Table:
    """Return each block's window keys that also occur in an earlier document in another block."""
    keys, offsets = from_lists(claims["keys"])
    return _build_response(
        claims, keys, offsets, _exceeds_key_min(keys, from_lists(claims["firsts"])[0])
    )


def _build_response(
    sent: pa.Table, keys: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> pa.Table:
    offsets = sizes_to_offsets(mask)[offsets]
    response = sent.select(["bucket", "block"]).append_column(
        "keys", to_lists(keys[mask], offsets)
    )
    return response.filter(np.diff(offsets) > 0)


def _remove_words(block: _Block, is_removed: np.ndarray) -> pa.Table:
    """Build a block's result rows from a mask of the words to remove."""
    positions = np.flatnonzero(is_removed)
    doc_indices = block.owner[positions]
    # Adding the document index to each position prevents spans from crossing document boundaries.
    run_starts = np.flatnonzero(np.diff(positions + doc_indices, prepend=-2) > 1)
    span_starts = positions[run_starts] - block.bounds[doc_indices[run_starts]]
    span_ends = span_starts + np.diff(run_starts, append=len(positions))
    spans = pa.StructArray.from_arrays([span_starts, span_ends], ["start", "end"])
    kept_words = to_lists(
        block.words.filter(~is_removed), sizes_to_offsets(~is_removed)[block.bounds]
    )
    return pa.table(
        {
            "doc_id": block.ids,
            "n_words": np.diff(block.bounds),
            "n_removed": segment_sums(is_removed, block.bounds),
            "kept_text": pc.binary_join(kept_words, pa.scalar(" ", block.words.type)),
            "removed_spans": to_lists(
                spans, np.searchsorted(positions[run_starts], block.bounds)
            ),
        }
    )
