"""Document fingerprints as threshold-scaled sketches, also known as FracMinHash.

A sketch samples every shingle hash below a fixed fraction of the hash range. Its size grows with
the text, and each shingle is sampled independently of its context. Sketches can therefore be merged
by union, and can estimate the containment of a short text in a much longer one (Broder, 1997;
Irber, 2022).
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakemetrics.llm.arrays import sizes_to_offsets, map_texts, to_lists
from lakemetrics.llm.words import shingle_sets
from lakemetrics.sources.scratch import materialize

SCALE = 8
SKETCH_TYPE = "struct<fingerprint: string, hashes: array<bigint>>"


def build_sketch(
    text: Column | str, scale: int = SCALE, shingle_words: int = 5
) -> Column:
    """Build a sketch that samples one in ``scale`` of a text's distinct word shingles.

    ``hashes`` holds the sampled 63-bit hashes in ascending order. ``fingerprint`` is the serialized
    sketch: a digest of all shingles, a colon, and the hashes in hexadecimal. The digest
    distinguishes texts that are too short to have any sampled hashes.

    Text is never truncated, and null is treated as empty. The expression is evaluated per row,
    regardless of ids and other columns.
    """
    if min(scale, shingle_words) < 1:
        raise ValueError("scale and shingle_words must be positive")

    def sketch_batch(texts: pa.Array) -> pa.Array:
        shingles, offsets = shingle_sets(texts, shingle_words)
        hashes = (shingles >> 1).view(np.int64)
        is_sampled = hashes <= _max_hash(scale)
        sampled = hashes[is_sampled]
        sampled_offsets = sizes_to_offsets(is_sampled)[offsets]
        digests = map(xxhash.xxh3_64_hexdigest, np.split(shingles, offsets[1:-1]))
        big_endian = np.split(sampled.astype(">i8"), sampled_offsets[1:-1])
        fingerprints = [
            f"{digest}:{sketch.data.hex()}"
            for digest, sketch in zip(digests, big_endian)
        ]
        columns = [
            pa.array(fingerprints, pa.string()),
            to_lists(sampled, sampled_offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["fingerprint", "hashes"])

    return map_texts(text, sketch_batch, SKETCH_TYPE)


def estimate_jaccard(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts from their sketches.

    Returns 1 for equal shingle sets, and 0 for unequal sets with no sampled hashes.
    """
    overlap = _intersection_size(left, right)
    return _overlap_ratio(
        overlap, F.size(left["hashes"]) + F.size(right["hashes"]) - overlap, left, right
    )


def estimate_containment(query: Column, reference: Column) -> Column:
    """Estimate the fraction (0 to 1) of the query's shingles that also occur in the reference.

    Precision depends only on the query sketch, regardless of the size of the reference.
    """
    return _overlap_ratio(
        _intersection_size(query, reference), F.size(query["hashes"]), query, reference
    )


def merge_sketches(
    sketches: DataFrame,
    by: Sequence[str] = (),
    scale: int = SCALE,
    column: str = "sketch",
) -> DataFrame:
    """Return the union of each group's sketches, with one row per group and ``hash``.

    The union is the sketch of all texts in the group. It stays exploded because it grows with the
    group. Passing a larger ``scale`` than the sketches were built with downsamples them.
    """
    hashes = sketches.select(*by, F.explode(F.col(column)["hashes"]).alias("hash"))
    return hashes.filter(F.col("hash") <= _max_hash(scale)).distinct()


def estimate_containment_in_merged(
    sketches: DataFrame, merged: DataFrame, column: str = "sketch"
) -> DataFrame:
    """Return each ``doc_id`` with its estimated ``containment`` in a single merged sketch.

    Both inputs must use the same scale. The estimate is null for a document with no sampled hashes.
    """
    hashes = sketches.select(
        "doc_id", F.explode_outer(F.col(column)["hashes"]).alias("hash")
    )
    # Materialize the lookup so adaptive execution can split partitions skewed by frequent shingles.
    lookup = materialize(merged.select("hash", F.lit(1).alias("found")).distinct())
    joined = hashes.join(lookup, "hash", "left")
    containment = F.try_divide(F.count("found"), F.count("hash"))
    return joined.groupBy("doc_id").agg(containment.alias("containment"))


def _max_hash(scale: int) -> int:
    return 2**63 // scale - 1


def _intersection_size(left: Column, right: Column) -> Column:
    return F.size(F.array_intersect(left["hashes"], right["hashes"]))


def _overlap_ratio(
    overlap: Column, total: Column, left: Column, right: Column
) -> Column:
    are_equal = left["fingerprint"] == right["fingerprint"]
    return F.coalesce(F.try_divide(overlap, total), are_equal.cast("double"))
