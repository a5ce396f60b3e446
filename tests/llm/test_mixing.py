"""Test source mix targets against exact arithmetic, and that sampling is balanced and unbiased."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest

from lakemetrics.llm.mixing import (
    apply_mix,
    run_flight_phase,
    run_landing_phase,
    mix_sources,
    source_mix_query,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.brute_force import words
from tests.llm.corpora import DOCUMENTS_SCHEMA, EDGE_CASE_TEXTS


def compute_exact_targets(sizes: dict[str | None, int]) -> dict[str | None, Fraction]:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = Fraction(
            sum(sizes.values()) - sum(capped.values()), sum(uncapped.values())
        )
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if scale * uncapped[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def check_mix(mix, texts: dict[int, str | None]) -> None:
    rows = mix.collect()
    rows_by_source = defaultdict(list)
    assert sorted(row[:2] for row in rows) == sorted(
        (doc_id, len(words(text))) for doc_id, text in texts.items()
    )
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_exact_targets(sizes).items():
        source_rows, rate = rows_by_source[source], target / (sizes[source] or 1)
        for row in source_rows:
            assert (row.source_size, row.target) == (
                sizes[source],
                pytest.approx(float(target)),
            )
            assert row.taken == row.copies * row.size and abs(row.copies - rate) < 1
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert abs(sum(row.copies for row in source_rows) - rate * len(source_rows)) < 2


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = rng.choice([0.0, 5, 5, 5, 40, 900], 30)
    probabilities = rng.uniform(size=30)
    samples = np.array(
        [run_flight_phase(probabilities, sizes, rng) for _ in range(2000)]
    )
    assert samples.sum(axis=1) == pytest.approx(probabilities.sum())
    assert samples @ sizes == pytest.approx(probabilities @ sizes)
    assert ((samples > 0) & (samples < 1)).sum(axis=1).max() <= 2
    assert samples.mean(axis=0) == pytest.approx(probabilities, abs=0.04)


def test_flight_phase_resolves_long_documents():
    rng = np.random.default_rng(0)
    sizes = np.append(rng.integers(10, 500, 300), [3000, 5000]).astype(float)
    for _ in range(20):
        selected = run_landing_phase(
            run_flight_phase(np.full(len(sizes), 0.4), sizes, rng), sizes
        )
        assert selected @ sizes == pytest.approx(0.4 * sizes.sum(), abs=250)


def test_landing_phase_prioritizes_word_count_over_document_count():
    selected = run_landing_phase(
        np.array([1, 0.4, 0.1, 0]), np.array([7.0, 100, 45, 7])
    )
    assert selected.tolist() == [1, 0, 1, 0]


def test_sample_mix_meets_targets(spark, sample_dir, sample_texts):
    check_mix(source_mix_query(spark, sample_dir), sample_texts)


def test_skewed_source_is_balanced_across_levels_regardless_of_partitioning(spark):
    sources = ["hot"] * 6 + ["Z", "é", "📎", "\uffff", None]
    rows = [(n, "w " * (n * n % 97), sources[n % 11]) for n in range(600)] + [
        (600, "w", "A")
    ]
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows)
    mixes = [mix_sources(docs.repartition(n), documents_per_flight=16) for n in (1, 5)]
    check_mix(mixes[0], {doc_id: text for doc_id, text, _ in rows})
    assert collect_sorted_rows(mixes[0]) == collect_sorted_rows(mixes[1])


def test_downsamples_with_explicit_source_weights(spark):
    docs = make_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, "a b", ("x", "y", None)[n % 3]) for n in range(300)],
    )
    mix = mix_sources(docs, {"x": 3, None: 1}, share=0.4)
    assert collect_sorted_rows(mix.groupBy("source").sum("taken")) == [
        (None, 60),
        ("x", 180),
        ("y", 0),
    ]


def test_mixes_and_replicates_edge_case_rows(odd_docs, no_docs):
    mix = mix_sources(odd_docs)
    check_mix(mix, EDGE_CASE_TEXTS)
    mixed = apply_mix(odd_docs, mix)
    assert mixed.dtypes == odd_docs.dtypes
    expected_counts = Counter(
        {(row.doc_id, EDGE_CASE_TEXTS[row.doc_id]): row.copies for row in mix.collect()}
    )
    assert (
        Counter(collect_sorted_rows(mixed.select("doc_id", "text"))) == expected_counts
    )
    assert collect_sorted_rows(mix_sources(no_docs)) == []
