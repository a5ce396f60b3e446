"""Test MinHash near-duplicate grouping against an exact all-pairs comparison."""

import numpy as np
import pyarrow as pa
import pytest

from lakemetrics.llm.minhash import (
    LSHConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
    near_duplicate_groups_query,
)
from lakemetrics.llm.words import shingle_sets
from tests.compare import collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, replace_words, generate_text


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    expected = brute_force.find_near_duplicates(sample_texts, 85)
    assert (
        collect_sorted_rows(near_duplicate_groups_query(spark, sample_dir)) == expected
    )


def test_groups_and_deduplicates_edge_case_rows(odd_docs):
    expected = brute_force.find_near_duplicates(EDGE_CASE_TEXTS, 80)
    assert collect_sorted_rows(find_near_duplicate_groups(odd_docs)) == expected
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.dtypes == odd_docs.dtypes
    canonical_rows = [
        (doc_id, EDGE_CASE_TEXTS[doc_id]) for doc_id, *_, is_kept in expected if is_kept
    ]
    assert collect_sorted_rows(deduplicated.select("doc_id", "text")) == canonical_rows


def test_empty_input_returns_no_groups(no_docs):
    assert collect_sorted_rows(find_near_duplicate_groups(no_docs)) == []


def test_similarity_threshold_is_inclusive(spark):
    def make_text(prefix: str, n_shingles: int) -> str:
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    texts = [
        make_text("a", 100),
        make_text("a", 85),
        make_text("b", 100),
        make_text("b", 84),
    ]
    groups = find_near_duplicate_groups(documents(spark, texts), LSHConfig(0.85))
    assert [row[2] for row in collect_sorted_rows(groups)] == [0, 0, 2, 3]


def test_splitting_skewed_buckets_preserves_matches(spark):
    """Many documents share a template, but only pairs of them are near duplicates."""
    template = generate_text(4, 200)
    original = generate_text(5, 150)
    templated_texts = [f"{template} {generate_text(100 + n, 35)}" for n in range(40)]
    texts = [
        *templated_texts,
        *(replace_words(text, 220) for text in templated_texts[::2]),
        *(replace_words(original, n, 149 - n) for n in range(40)),
        *[original] * 50,
    ]
    groups = find_near_duplicate_groups(
        documents(spark, texts), shingles_per_block=1500
    )
    assert collect_sorted_rows(groups) == brute_force.find_near_duplicates(
        dict(enumerate(texts)), 80
    )


def test_finds_cross_block_matches_within_single_bucket(spark):
    class SingleBucketConfig(LSHConfig):
        def half_keys(self, shingles, starts):
            return np.tile([1, 2], (len(starts), 1))

    texts = [
        replace_words(generate_text(n % 20, 100), 25 * (n // 20)) for n in range(60)
    ]
    groups = find_near_duplicate_groups(
        documents(spark, texts), SingleBucketConfig(), shingles_per_block=1000
    )
    assert collect_sorted_rows(groups) == brute_force.find_near_duplicates(
        dict(enumerate(texts)), 80
    )
    assert groups.filter("kept").count() == 20


def test_finds_matches_across_single_document_blocks(spark):
    text = generate_text(6, 100)
    texts = [replace_words(text, *range(5, 5 + 7 * n, 7)) for n in (0, 3, 4, 5, 8, 9)]
    groups = find_near_duplicate_groups(documents(spark, texts), shingles_per_block=60)
    assert collect_sorted_rows(groups) == brute_force.find_near_duplicates(
        dict(enumerate(texts)), 80
    )


def test_half_key_collisions_follow_binomial_distribution():
    config = LSHConfig(0.8)
    texts = [
        " ".join(f"{pair_id}-{n}" for n in range(size))
        for pair_id in range(500)
        for size in (104, 84)
    ]
    shingles, offsets = shingle_sets(pa.array(texts), 5)
    half_keys = config.half_keys(shingles, offsets[:-1])
    collisions = (half_keys[0::2] == half_keys[1::2]).sum(axis=1)
    collision_prob = 0.8**config.minhashes_per_half
    assert collisions.mean() == pytest.approx(
        config.n_halves * collision_prob, rel=0.05
    )
    assert collisions.var() == pytest.approx(
        config.n_halves * collision_prob * (1 - collision_prob), rel=0.2
    )
    assert collisions.min() >= 2
