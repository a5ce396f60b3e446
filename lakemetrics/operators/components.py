"""Find connected components by iterative graph contraction.

This is a variant of randomised contraction (Boegeholz, Brand and Todor, "In-database connected
component analysis", 2020): in each pass, a task merges all nodes connected within its chunk of
edges, not just direct neighbours. The graph never grows, and the expected number of passes is
logarithmic regardless of graph diameter.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemetrics.sources.scratch import materialize

EDGES_PER_CHUNK = 1_000_000

Batches = Iterator[pa.RecordBatch]


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return one (node, component) row for every node that has an edge to another node.

    ``edges`` must have two columns of the same type. Each component is identified by an arbitrary
    member node. Each task holds at most roughly ``edges_per_chunk`` edges in memory.
    """
    edges = _distinct_edges(edges.toDF("node", "other"))
    mappings = []
    while not mappings or not edges.isEmpty():
        representatives = materialize(
            _local_representatives(edges, len(mappings), edges_per_chunk)
        )
        mappings.append(representatives)
        for endpoint in ("node", "other"):
            edges = _map_to_representatives(edges, endpoint, representatives)
        edges = _distinct_edges(edges)

    # Later mappings are smaller, so composing them in reverse keeps the total work linear.
    components = mappings.pop()
    while mappings:
        components = materialize(
            _map_to_representatives(mappings.pop(), "component", components)
        )
    return components.select("node", "component")


def _distinct_edges(edges: DataFrame) -> DataFrame:
    normalized_edges = edges.filter(F.col("node") != F.col("other")).select(
        F.least("node", "other").alias("node"),
        F.greatest("node", "other").alias("other"),
    )
    return materialize(normalized_edges.distinct())


def _map_to_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``column`` with its representative, if it has one."""
    lookup = representatives.select(
        F.col("node").alias(column), F.col("component").alias("leader")
    )
    joined = df.join(lookup, column, "left")
    return joined.withColumn(column, F.coalesce("leader", column)).drop("leader")


def _local_representatives(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Map each node to the node with the lowest random rank in its chunk-local components."""
    symmetric_edges = edges.union(edges.select("other", "node"))
    # Rebalancing co-locates each node's edges, but splits those of very high-degree nodes.
    partitioned_edges = symmetric_edges.hint("rebalance", "node").sortWithinPartitions(
        "node"
    )
    ranked_edges = partitioned_edges.select(
        "node",
        "other",
        F.xxhash64(F.lit(seed), "node").alias("node_rank"),
        F.xxhash64(F.lit(seed), "other").alias("other_rank"),
    )
    schema = edges.toDF("node", "component").schema
    candidates = ranked_edges.mapInArrow(
        _make_representative_finder(edges_per_chunk), schema
    )
    representative = F.min_by("component", F.xxhash64(F.lit(seed), "component"))
    return candidates.groupBy("node").agg(representative.alias("component"))


def _make_representative_finder(edges_per_chunk: int) -> Callable[[Batches], Batches]:
    """Build the ``mapInArrow`` function.

    Closures are serialized by value, so executors do not need this package installed.
    """

    def process_chunk(chunk: pa.Table) -> list[pa.RecordBatch]:
        endpoints = pa.concat_arrays(
            chunk["node"].chunks + chunk["other"].chunks
        ).dictionary_encode()
        codes = endpoints.indices.to_numpy()
        ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
        ranks[codes] = np.concatenate([chunk["node_rank"], chunk["other_rank"]])
        rank_order = np.argsort(ranks)
        nodes = endpoints.dictionary.take(rank_order)
        left, right = np.split(np.argsort(rank_order)[codes], 2)

        # Nodes are now indexed by rank. Link each root to its lowest neighbour and compress paths.
        root = np.arange(len(nodes))
        while (left != right).any():
            np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
            while (root != root[root]).any():
                root = root[root]
            left, right = root[left], root[right]
        return pa.table({"node": nodes, "component": nodes.take(root)}).to_batches()

    def find_representatives(batches: Batches) -> Batches:
        buffer, buffered_rows = [], 0
        for batch in batches:
            buffer.append(batch)
            buffered_rows += batch.num_rows
            if buffered_rows >= edges_per_chunk:
                yield from process_chunk(pa.Table.from_batches(buffer))
                buffer, buffered_rows = [], 0
        if buffered_rows:
            yield from process_chunk(pa.Table.from_batches(buffer))

    return find_representatives
