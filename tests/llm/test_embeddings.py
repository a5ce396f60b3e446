"""Test near-duplicate vector detection against the full cosine similarity matrix."""

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq

from lakemetrics.llm import embeddings
from lakemetrics.llm.embeddings import (
    candidate_interval_pairs,
    find_near_duplicate_vectors,
    near_duplicate_vectors_query,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.brute_force import connected_components
from tests.llm.corpora import with_internal_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def brute_force_near_duplicates(
    vectors: dict[int, list[float]], min_cosine: float = 0.9
) -> list[tuple]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    norms = np.linalg.norm(matrix, axis=1)
    is_similar = matrix @ matrix.T / np.outer(norms, norms) >= min_cosine
    edges = [
        (ids[a], ids[b])
        for a, b in combinations(range(len(ids)), 2)
        if is_similar[a, b]
    ]
    degrees = Counter(node for edge in edges for node in edge)
    components = connected_components(ids, edges)
    return sorted(
        (vec_id, degrees[vec_id], root, vec_id == root)
        for vec_id, root in components.items()
    )


def test_sample_matches_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet").to_pydict()
    expected = brute_force_near_duplicates(
        dict(zip(table["vec_id"], table["embedding"]))
    )
    assert (
        collect_sorted_rows(near_duplicate_vectors_query(spark, sample_dir)) == expected
    )


def test_prunes_distant_blocks_without_missing_matches(spark, monkeypatch):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(400, 3)) @ rng.normal(size=(3, 12))
    vectors = dict(enumerate([*points.tolist(), *[points[7].tolist()] * 200]))
    pair_counts = []
    original_close_blocks = embeddings._close_blocks

    def spy_close_blocks(*args):
        pairs = original_close_blocks(*args)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(embeddings, "_close_blocks", spy_close_blocks)
    result = find_near_duplicate_vectors(
        make_df(spark, VECTORS_SCHEMA, list(vectors.items())), 0.99, 10
    )
    assert collect_sorted_rows(result) == brute_force_near_duplicates(vectors, 0.99)
    assert pair_counts[0] < 0.4 * math.comb(41, 2)


def test_candidate_intervals_cover_each_close_pair_exactly_once():
    points = np.random.default_rng(1).uniform(size=(301, 2))
    points = points[np.lexsort((points // 0.05).T[::-1])]
    full_range = slice(0, len(points))
    visits = np.zeros((len(points), len(points)), int)
    for left, right in candidate_interval_pairs(
        points, full_range, full_range, 0.05, leaf=4
    ):
        visits[left, right] += 1
    is_close = np.linalg.norm(points[:, None] - points, axis=2) <= 0.05
    assert (visits[np.triu(is_close)] == 1).all() and visits.mean() < 0.1


def test_handles_edge_cases(spark):
    singletons = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    singletons += [[math.nan, 1.0], [-3.0, -4.0], [3.0, 4.0, 0.0], [1.0] * 3000]
    near_duplicates = [[3.0, 4.0], [3.0, 4.0], [3e200, 4e200], [3e-200, 4.1e-200]]
    rows = [
        *enumerate(near_duplicates + singletons),
        (1, [3.0, 4.0]),
        (2, None),
        (None, [3.0, 4.0]),
    ]
    result = find_near_duplicate_vectors(
        with_internal_columns(make_df(spark, VECTORS_SCHEMA, rows))
    )
    assert collect_sorted_rows(result) == [
        *((n, 3, 0, n == 0) for n in range(4)),
        *((n, 0, n, True) for n in range(4, 4 + len(singletons))),
    ]


def test_handles_input_without_valid_vectors(spark):
    assert (
        collect_sorted_rows(
            find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, []))
        )
        == []
    )
    assert collect_sorted_rows(
        find_near_duplicate_vectors(make_df(spark, VECTORS_SCHEMA, [(1, None)]))
    ) == [(1, 0, 1, True)]
