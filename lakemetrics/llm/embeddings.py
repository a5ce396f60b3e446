"""Near-duplicate vector detection using the epsilon grid order join (Böhm et al., 2001).

Unit vectors with cosine similarity at least t are within epsilon = sqrt(2 - 2t) of each other, as
are their projections onto the leading principal axes. Vectors are sorted by their cell in a grid of
width epsilon on those axes. Two intervals of the sorted sequence are joined by splitting them
recursively and pruning pairs whose bounding boxes are more than epsilon apart.

Spark runs the top of the recursion, level by level, down to block pairs. Each block pair is then
processed in a single task. The result is exact. Pruning effectiveness depends on the data: if no
axis has a spread near epsilon, every block pair is compared.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.llm import corpus
from lakemetrics.llm.arrays import Batches, from_lists, parent_indices, to_lists
from lakemetrics.operators.positions import with_row_number
from lakemetrics.sources.scratch import materialize

VECTORS_PER_BLOCK = 8192
GRID_AXES = 8

_PARTS_PER_INTERVAL = 16
_LEAF_VECTORS = 512
# Maximum vector components used to fit the axes. Projecting a truncated vector is still a valid
# projection of the full vector.
_FITTED_COMPONENTS = 1024
# Tolerance so that rounding errors in the projections do not prune a pair just within epsilon.
_MARGIN = 1e-6


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    vectors_per_block: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for each vector in a (vec_id, embedding) table.

    Vectors are linked if their cosine similarity, in double precision, is at least ``min_cosine``.
    ``n_links`` is the number of direct neighbours, ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true for the vector with that id.

    Null, empty and zero vectors, and vectors with a null or non-finite element, have no links.
    Vectors of different dimensions are never linked, and identical valid vectors always are. Rows
    with a null id are dropped, rows are deduplicated by id (see ``deduplicate_by_id``), other
    columns are ignored, and empty input returns an empty result.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    deduped = corpus.deduplicate_by_id(vectors, "vec_id", "embedding")
    deduped = deduped.select(F.col("vec_id").cast("bigint"), "embedding")
    grouped = deduped.filter(_is_finite_nonzero(F.col("embedding"))).groupBy(
        "embedding"
    )
    distinct = materialize(
        grouped.agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )
    matches = materialize(_self_join(distinct, min_cosine, vectors_per_block))

    # Each exact duplicate inherits its canonical vector's links, plus one to every other copy.
    degrees = matches.groupBy("first").agg(F.sum("n_links").alias("n_links"))
    components = corpus.min_id_components(matches.select("first", "root"), "first")
    link_stats = materialize(degrees.join(components, "first"))
    members = deduped.join(distinct.filter(F.col("copies") > 1), "embedding", "left")
    members = members.withColumn("first", F.coalesce("first", "vec_id"))
    component = F.coalesce("component_id", "first")
    return members.join(link_stats, "first", "left").select(
        "vec_id",
        (F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias(
            "n_links"
        ),
        component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def near_duplicate_vectors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and component at a cosine threshold of 0.9."""
    return find_near_duplicate_vectors(corpus.read_table(spark, data_dir, "embeddings"))


def candidate_interval_pairs(
    points: np.ndarray,
    left: slice,
    right: slice,
    reach: float,
    leaf: int = _LEAF_VECTORS,
) -> Iterator[tuple[slice, slice]]:
    """Yield pairs of leaf intervals that may contain points at most ``reach`` apart.

    ``left`` must equal ``right`` or lie entirely before it. The same holds for every yielded pair.
    """
    lhs, rhs = points[left], points[right]
    gaps = np.maximum(lhs.min(0) - rhs.max(0), rhs.min(0) - lhs.max(0)).clip(0)
    if gaps @ gaps > reach**2:
        return
    if max(len(lhs), len(rhs)) <= leaf:
        yield left, right
        return
    for left_part in _bisect_interval(left, leaf):
        for right_part in _bisect_interval(right, leaf):
            if left_part.start <= right_part.start:
                yield from candidate_interval_pairs(
                    points, left_part, right_part, reach, leaf
                )


def _bisect_interval(interval: slice, leaf: int) -> list[slice]:
    middle = (interval.start + interval.stop) // 2
    is_leaf = interval.stop - interval.start <= leaf
    return (
        [interval]
        if is_leaf
        else [slice(interval.start, middle), slice(middle, interval.stop)]
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark sorts NaN above infinity, so one comparison rules out both.
    is_finite = F.forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & F.exists(vector, lambda x: x != 0)


def _self_join(
    distinct: DataFrame, min_cosine: float, vectors_per_block: int
) -> DataFrame:
    """Return each linked vector's link count and component ``root`` within each block pair."""
    schema = "first bigint, n_links bigint, root bigint"
    n_vectors, max_dimension = distinct.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    if not n_vectors:
        return distinct.sparkSession.createDataFrame([], schema)
    reach = math.sqrt(2 - 2 * min_cosine) + _MARGIN
    axes = _principal_axes(distinct, min(max_dimension, _FITTED_COMPONENTS))
    block = F.floor((F.col("position") - 1) / vectors_per_block)
    ordered = materialize(
        _with_grid_position(distinct, axes, reach).withColumn("block", block)
    )

    n_blocks = math.ceil(n_vectors / vectors_per_block)
    pairs = _close_blocks(ordered, n_blocks, axes.shape[1], reach)
    pair_blocks = pairs.withColumn(
        "block", F.explode(F.array_distinct(F.array("left", "right")))
    )
    grouped = ordered.join(pair_blocks, ["dimension", "block"]).groupBy(
        "dimension", "left", "right"
    )
    return grouped.applyInArrow(
        lambda table: _join_blocks(table, min_cosine, reach), schema
    )


def _normalize_vectors(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """L2-normalize vectors, then truncate or zero-pad them to ``width`` components."""
    values, offsets = from_lists(vectors)
    values = values.astype(np.float64)
    row = parent_indices(offsets)
    # Scaling by the largest component first keeps the squares from overflowing.
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[row]
    values /= np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[row]
    column = np.arange(len(values)) - offsets[row]
    matrix = np.zeros((len(vectors), width))
    in_bounds = column < width
    matrix[row[in_bounds], column[in_bounds]] = values[in_bounds]
    return matrix


def _principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Return the leading PCA axes of the normalized vectors as the columns of a matrix."""

    def compute_moments(batches: Batches) -> Batches:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            rows = np.c_[
                _normalize_vectors(batch["embedding"], width), np.ones(batch.num_rows)
            ]
            total += rows.T @ rows
        yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    partial = vectors.select("embedding").mapInArrow(
        compute_moments, "cell bigint, value double"
    )
    sums = (
        partial.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    total = np.asarray(sums["value"]).reshape(width + 1, -1)
    scatter = total[:-1, :-1] - np.outer(total[-1, :-1], total[-1, :-1]) / total[-1, -1]
    return np.linalg.eigh(scatter).eigenvectors[:, ::-1][:, :GRID_AXES]


def _with_grid_position(
    vectors: DataFrame, axes: np.ndarray, reach: float
) -> DataFrame:
    """Add each vector's ``dimension``, projected ``point`` and ``position`` in grid order."""

    def project(embeddings: pa.Array) -> pa.Array:
        points = _normalize_vectors(embeddings, len(axes)) @ axes
        return to_lists(points.ravel(), np.arange(len(points) + 1) * points.shape[1])

    point = F.arrow_udf(project, "array<double>")("embedding")
    projected = vectors.withColumns({"dimension": F.size("embedding"), "point": point})
    with_cell = projected.withColumn(
        "cell", F.transform("point", lambda x: F.floor(x / reach))
    )
    return with_row_number(with_cell, ["dimension", "cell", "point", "first"]).drop(
        "cell"
    )


def _close_blocks(
    ordered: DataFrame, n_blocks: int, n_axes: int, reach: float
) -> DataFrame:
    """Return the (dimension, left, right) block pairs that remain after bounding-box pruning."""
    span = 1
    while span < n_blocks:
        span *= _PARTS_PER_INTERVAL
    coordinates = [F.col("point")[i] for i in range(n_axes)]
    low = F.array(*map(F.min, coordinates))
    high = F.array(*map(F.max, coordinates))
    gaps = [
        F.greatest(
            F.col("left_low")[i] - F.col("right_high")[i],
            F.col("right_low")[i] - F.col("left_high")[i],
            F.lit(0.0),
        )
        for i in range(n_axes)
    ]
    is_close = (F.col("left") <= F.col("right")) & (
        sum(gap * gap for gap in gaps) <= reach**2
    )

    root = F.lit(0).cast("bigint")
    pairs = ordered.select(
        "dimension", root.alias("left"), root.alias("right")
    ).distinct()
    while span > 1:
        span //= _PARTS_PER_INTERVAL
        intervals = ordered.groupBy(
            "dimension", F.floor(F.col("block") / span).alias("interval")
        )
        boxes = materialize(intervals.agg(low.alias("low"), high.alias("high")))
        for side in ("left", "right"):
            first_child = F.col(side) * _PARTS_PER_INTERVAL
            children = F.explode(
                F.sequence(first_child, first_child + _PARTS_PER_INTERVAL - 1)
            )
            side_boxes = boxes.toDF("dimension", side, f"{side}_low", f"{side}_high")
            pairs = pairs.withColumn(side, children).join(
                side_boxes, ["dimension", side]
            )
        pairs = materialize(pairs.filter(is_close).select("dimension", "left", "right"))
    return pairs


def _join_blocks(table: pa.Table, min_cosine: float, reach: float) -> pa.Table:
    table = table.sort_by("position")
    unit_vectors = _normalize_vectors(table["embedding"], table["dimension"][0].as_py())
    points = from_lists(table["point"])[0].reshape(len(unit_vectors), -1)
    blocks = np.asarray(table["block"])
    copies = np.asarray(table["copies"])
    left = slice(0, np.searchsorted(blocks, blocks[0], "right"))
    right = slice(np.searchsorted(blocks, blocks[-1]), len(blocks))

    n_links = np.zeros(len(unit_vectors), np.int64)
    roots = np.arange(len(unit_vectors))
    for left_leaf, right_leaf in candidate_interval_pairs(points, left, right, reach):
        matches = np.flatnonzero(
            unit_vectors[left_leaf] @ unit_vectors[right_leaf].T >= min_cosine
        )
        src, dst = np.divmod(matches, right_leaf.stop - right_leaf.start)
        src = src + left_leaf.start
        dst = dst + right_leaf.start
        src, dst = src[src < dst], dst[src < dst]
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        roots = _union_components(roots, src, dst)
    ids = np.asarray(table["first"])
    return pa.table({"first": ids, "n_links": n_links, "root": ids[roots]}).filter(
        n_links > 0
    )


def _union_components(
    roots: np.ndarray, nodes: np.ndarray, other: np.ndarray
) -> np.ndarray:
    """Merge linked nodes using union-find. Each node's root is the smallest index in its set."""
    while (roots[nodes] != roots[other]).any():
        nodes, other = roots[nodes], roots[other]
        np.minimum.at(roots, np.maximum(nodes, other), np.minimum(nodes, other))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
