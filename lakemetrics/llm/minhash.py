"""Near-duplicate document detection using MinHash LSH with tensored banding.

Standard banding computes new minhashes for every hash table. Here each document gets m *half keys*
of a few minhashes each, and every pair of them forms the key of one table, so m half keys serve
about m * m / 2 tables (Andoni and Indyk, 2006; Christiani, 2019). Documents that collide in a table
are candidates, and are linked only if their full shingle sets meet the similarity threshold.

Candidate pairs are never materialized. Buckets with the same smallest document id (the *pivot*)
form a *candidate group*, which is verified in blocks of bounded size. Each block emits only a
spanning forest of its links.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.llm import corpus
from lakemetrics.llm.arrays import (
    Batches,
    sizes_to_offsets,
    segment_sums,
    map_batches,
    concat_ranges,
    to_lists,
)
from lakemetrics.llm.words import combine_hashes, mix64, shingle_sets
from lakemetrics.sources.scratch import materialize

SHINGLES_PER_BLOCK = 400_000

# Added to each document's shingle count when sizing blocks, to also bound documents per block.
_DOCUMENT_WEIGHT = 100


@dataclass(frozen=True)
class LSHConfig:
    """Similarity threshold and recall settings for MinHash LSH.

    Two documents exactly at ``min_similarity`` fail to collide in any table with probability at
    most ``miss_probability``. The false negative rate drops steeply as similarity increases.
    """

    min_similarity: float = 0.8
    shingle_words: int = 5
    minhashes_per_half: int = 4
    miss_probability: float = 1e-5

    def __post_init__(self) -> None:
        if not (0 < self.min_similarity <= 1 and 0 < self.miss_probability < 1):
            raise ValueError(
                "min_similarity must be in (0, 1] and miss_probability in (0, 1)"
            )
        if min(self.shingle_words, self.minhashes_per_half) < 1:
            raise ValueError("shingle_words and minhashes_per_half must be positive")

    @property
    def n_halves(self) -> int:
        """Minimum number of half keys for at least two to match with the required probability."""
        p_match = self.min_similarity**self.minhashes_per_half
        count = 2
        while (1 - p_match) ** (count - 1) * (
            1 + (count - 1) * p_match
        ) > self.miss_probability:
            count += 1
        return count

    def half_keys(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute a row of half keys for each non-empty shingle set, given its start offset."""
        shape = (self.minhashes_per_half, self.n_halves, len(starts))
        multipliers = mix64(np.arange(1, shape[0] * shape[1] + 1, dtype=np.uint64)) | 1
        minhashes = [
            np.minimum.reduceat(shingles * factor, starts) for factor in multipliers
        ]
        return reduce(combine_hashes, np.reshape(minhashes, shape)).T.astype(np.int64)


def find_near_duplicate_groups(
    docs: DataFrame,
    banding: LSHConfig = LSHConfig(),
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Return one (doc_id, n_shingles, component_id, kept) row per document.

    Documents are linked if the Jaccard similarity of their shingle sets, compared as 64-bit
    hashes, is at least ``banding.min_similarity``. ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true for the document with that id.

    Text that is null or contains no words has no shingles or links. Text is never truncated. Rows
    with a null id are dropped, rows are deduplicated by id (see ``deduplicate_by_id``), other
    columns are ignored, and empty input returns an empty result.
    """
    texts = corpus.select_id_and_text(corpus.deduplicate_by_id(docs))
    signatures = materialize(_compute_signatures(texts, banding))
    id_map = _with_canonical_id(signatures.drop("halves"))
    exact_duplicates = id_map.filter(F.col("doc_id") != F.col("original")).select(
        "doc_id"
    )
    canonical = corpus.join_by_id(signatures, exact_duplicates, "left_anti")
    members = materialize(
        _assign_blocks(_candidate_groups(canonical), shingles_per_block)
    )

    links = _verify_candidates(texts, _intra_block_tiles(members), banding)
    components = corpus.min_id_components(links, "doc_id")
    cross_tiles = _cross_block_tiles(members, components, shingles_per_block)
    if cross_tiles is not None:
        cross_links = _verify_candidates(texts, cross_tiles, banding)
        if not cross_links.isEmpty():
            components = corpus.min_id_components(
                components.union(cross_links), "doc_id"
            )

    labelled = id_map.join(
        components.withColumnRenamed("doc_id", "original"), "original", "left"
    )
    component = F.coalesce("component_id", "original")
    is_representative = F.col("doc_id") == component
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, banding: LSHConfig = LSHConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all columns."""
    docs = corpus.deduplicate_by_id(docs)
    duplicates = (
        find_near_duplicate_groups(docs, banding)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    return corpus.join_by_id(docs, duplicates, "left_anti").to(docs.schema)


def near_duplicate_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at a similarity threshold of 0.85."""
    docs = corpus.read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, LSHConfig(min_similarity=0.85))


def _compute_signatures(texts: DataFrame, banding: LSHConfig) -> DataFrame:
    """Compute each document's shingle count, 128-bit set digest and, if it has words, half keys."""

    def hash_batch(batch: pa.RecordBatch) -> Batches:
        shingles, offsets = shingle_sets(batch["text"], banding.shingle_words)
        sizes = np.diff(offsets)
        half_keys = banding.half_keys(shingles, offsets[:-1][sizes > 0])
        digests = map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": pa.array(digests, pa.binary()),
                "halves": to_lists(
                    half_keys.ravel(), sizes_to_offsets(sizes > 0) * half_keys.shape[1]
                ),
            }
        )

    schema = "doc_id bigint, n_shingles bigint, digest binary, halves array<bigint>"
    return map_batches(texts, hash_batch, schema)


def _with_canonical_id(signatures: DataFrame) -> DataFrame:
    """Add ``original``, the smallest id with the same shingle set. Only that document needs LSH."""
    by_digest = signatures.filter(F.col("n_shingles") > 0).groupBy("digest")
    counts = by_digest.agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    duplicate_digests = counts.filter(F.col("copies") > 1).drop("copies")
    joined = corpus.join_by_id(signatures, duplicate_digests, "left", key="digest")
    return joined.withColumn("original", F.coalesce("original", "doc_id"))


def _candidate_groups(signatures: DataFrame) -> DataFrame:
    """Return distinct (pivot, doc_id, weight) rows, where pivot is a shared bucket's smallest id.

    A half key unique to one document cannot be part of a shared table key, so only shared half
    keys are paired. Most documents are therefore never added to a hash table.
    """
    weight = (F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight")
    halves = signatures.select("doc_id", weight, F.explode("halves").alias("half"))
    shared = halves.groupBy("half").count().filter(F.col("count") > 1).select("half")
    by_doc = corpus.join_by_id(halves, shared, "left_semi", key="half").groupBy(
        "doc_id", "weight"
    )
    doc_halves = materialize(
        by_doc.agg(F.sort_array(F.collect_list("half")).alias("halves"))
    )

    exploded = doc_halves.select("*", F.posexplode("halves").alias("place", "first"))
    remaining = F.slice("halves", F.col("place") + 2, F.size("halves"))
    pairs = exploded.select(
        "doc_id", "weight", "first", F.explode(remaining).alias("second")
    )
    keys = pairs.select("doc_id", "weight", F.xxhash64("first", "second").alias("key"))

    buckets = keys.groupBy("key").agg(
        F.min("doc_id").alias("pivot"), F.count("*").alias("size")
    )
    pivots = materialize(buckets.filter(F.col("size") > 1).drop("size"))
    return materialize(
        keys.join(pivots, "key").select("pivot", "doc_id", "weight").distinct()
    )


def _assign_blocks(members: DataFrame, shingles_per_block: int) -> DataFrame:
    """Hash-partition each pivot's members into blocks, adding ``n_blocks`` and ``block``."""
    n_blocks = F.ceil(F.sum("weight") / shingles_per_block).alias("n_blocks")
    joined = members.join(materialize(members.groupBy("pivot").agg(n_blocks)), "pivot")
    return joined.withColumn(
        "block", F.pmod(F.xxhash64("pivot", "doc_id"), F.col("n_blocks"))
    )


def _index_range(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _tile_rows(
    members: DataFrame, row: Column, label_col: str, is_probe: bool
) -> DataFrame:
    """Assign each member to the tile keyed by its pivot, ``row`` and block."""
    tile = F.struct("pivot", row.cast("bigint").alias("row"), "block")
    return members.select(
        "doc_id",
        tile.alias("tile"),
        F.col(label_col).alias("label"),
        F.lit(is_probe).alias("probe"),
    )


def _intra_block_tiles(members: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the pivot to connect duplicates across blocks."""
    is_pivot = F.col("doc_id") == F.col("pivot")
    blocks = F.when(is_pivot, _index_range("n_blocks")).otherwise(F.array("block"))
    return _tile_rows(
        members.withColumn("block", F.explode(blocks)), F.lit(0), "doc_id", True
    )


def _cross_block_tiles(
    members: DataFrame, components: DataFrame, shingles_per_block: int
) -> DataFrame | None:
    """Build tiles for unconnected candidates in different blocks, or return None if none remain.

    At least one document in such a pair is an *outlier*, outside the largest component of its
    candidate group. It is therefore enough to compare each outlier block with each member block.
    """
    multi_block = members.filter(F.col("n_blocks") > 1)
    if multi_block.isEmpty():
        return None
    label = F.coalesce("component_id", "doc_id")
    labelled = materialize(
        multi_block.join(components, "doc_id", "left").withColumn("label", label)
    )
    sizes = labelled.groupBy("pivot", "label").agg(F.sum("weight").alias("weight"))
    largest_label = F.max_by("label", F.struct("weight", "label")).alias("label")
    largest_components = materialize(sizes.groupBy("pivot").agg(largest_label))
    unmatched = labelled.join(largest_components, ["pivot", "label"], "left_anti")
    outliers = materialize(unmatched.withColumnRenamed("n_blocks", "n_columns"))
    if outliers.isEmpty():
        return None

    outliers = _assign_blocks(outliers, shingles_per_block)
    outliers = outliers.withColumnsRenamed({"block": "row", "n_blocks": "n_rows"})
    probes = outliers.withColumn("block", F.explode(_index_range("n_columns")))
    row_counts = materialize(outliers.select("pivot", "n_rows").distinct())
    targets = labelled.join(row_counts, "pivot").withColumn(
        "row", F.explode(_index_range("n_rows"))
    )
    row = F.col("row")
    return _tile_rows(probes, row, "label", True).union(
        _tile_rows(targets, row, "label", False)
    )


def _verify_candidates(
    texts: DataFrame, tiles: DataFrame, banding: LSHConfig
) -> DataFrame:
    """Group texts by tile and return the links verified by exact Jaccard similarity."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        ordered = tile.sort_by([("probe", "descending"), ("doc_id", "ascending")])
        left, right = (
            np.array(_spanning_links(ordered, banding), np.int64).reshape(-1, 2).T
        )
        ids = ordered["doc_id"]
        return pa.table({"doc_id": ids.take(left), "other": ids.take(right)})

    by_tile = corpus.join_by_id(texts, tiles).groupBy("tile")
    return materialize(by_tile.applyInArrow(verify_tile, "doc_id bigint, other bigint"))


def _spanning_links(tile: pa.Table, banding: LSHConfig) -> list[tuple[int, int]]:
    """Compare each probe with candidates in later rows and return links that merge components."""
    shingles, offsets = shingle_sets(
        tile["text"].combine_chunks(), banding.shingle_words
    )
    half_keys = banding.half_keys(shingles, offsets[:-1])
    sizes = np.diff(offsets)
    _, codes, doc_freq = np.unique(shingles, return_inverse=True, return_counts=True)
    numerator, denominator = (
        Fraction(banding.min_similarity).limit_denominator().as_integer_ratio()
    )

    def meets_threshold(
        overlap: np.ndarray, row: int, targets: np.ndarray
    ) -> np.ndarray:
        return denominator * overlap >= numerator * (
            sizes[row] + sizes[targets] - overlap
        )

    # A document's overlap with the rest of the tile is an upper bound on any pairwise overlap.
    n_shared = segment_sums(doc_freq[codes] > 1, offsets)
    rows = np.flatnonzero(denominator * n_shared >= numerator * sizes)
    labels = np.asarray(tile["label"]).copy()
    in_probe = np.zeros(len(doc_freq), bool)
    links = []
    for row in rows[np.asarray(tile["probe"])[rows]]:
        targets = rows[(rows > row) & (labels[rows] != labels[row])]
        targets = targets[
            meets_threshold(np.minimum(n_shared[row], n_shared[targets]), row, targets)
        ]
        targets = targets[(half_keys[targets] == half_keys[row]).sum(axis=1) >= 2]
        if not len(targets):
            continue
        probe_codes = codes[offsets[row] : offsets[row + 1]]
        in_probe[probe_codes] = True
        hits = in_probe[codes[concat_ranges(offsets[targets], sizes[targets])]]
        in_probe[probe_codes] = False
        matches = targets[
            meets_threshold(
                segment_sums(hits, sizes_to_offsets(sizes[targets])), row, targets
            )
        ]
        matched_labels, first_indices = np.unique(labels[matches], return_index=True)
        links += [(row, target) for target in matches[first_indices]]
        labels[np.isin(labels, matched_labels)] = labels[row]
    return links
