"""Test sketch similarity estimates against exact values from the full shingle sets."""

import pytest
from pyspark.sql import functions as F

from lakemetrics.llm.sketches import (
    estimate_containment,
    estimate_containment_in_merged,
    merge_sketches,
    estimate_jaccard,
    build_sketch,
)
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.brute_force import shingles
from tests.llm.corpora import EDGE_CASE_ROWS, documents, replace_words, generate_text


def estimate_similarities(spark, pairs: list[tuple], **options) -> list[tuple]:
    pairs_df = make_df(spark, "one string, other string", pairs)
    sketches = pairs_df.select(
        *(build_sketch(name, **options).alias(name) for name in pairs_df.columns)
    )
    left, right = F.col("one"), F.col("other")
    return sketches.select(
        estimate_jaccard(left, right), estimate_containment(left, right)
    ).collect()


def compute_exact_similarity(left: str, right: str) -> tuple[float, float]:
    a, b = shingles(left), shingles(right)
    return len(a & b) / len(a | b), len(a & b) / len(a)


def test_unsampled_sketches_are_exact(spark):
    text = generate_text(1, 80)
    pairs = [
        (text, replace_words(text, 9, 40)),
        (text, generate_text(2, 80)),
        ("Few words", "few\nWORDS "),
    ]
    assert estimate_similarities(spark, pairs, scale=1) == [
        compute_exact_similarity(*pair) for pair in pairs
    ]


def test_estimates_containment_for_very_different_text_lengths(spark):
    short_text = generate_text(1, 1500)
    long_text = generate_text(2, 100_000)
    pairs = [
        (short_text, f"{long_text} {short_text}"),
        (f"{short_text} {generate_text(3, 1500)}", f"{long_text} {short_text}"),
    ]
    fully_contained, half_contained = estimate_similarities(spark, pairs)
    assert fully_contained[1] == 1 and fully_contained[0] == pytest.approx(
        compute_exact_similarity(*pairs[0])[0], rel=0.25
    )
    assert half_contained[1] == pytest.approx(0.5, abs=0.08)


def test_empty_sketches_fall_back_to_exact_match(spark):
    pairs = [(None, ""), ("a b", "a b"), ("a b", "a c"), ("", "a")]
    assert estimate_similarities(spark, pairs, scale=2**40) == [
        (1, 1),
        (1, 1),
        (0, 0),
        (0, 0),
    ]


def test_sketches_merge_by_union_and_can_be_downsampled(spark):
    texts = [
        generate_text(1, 600),
        generate_text(2, 600),
        generate_text(3, 600),
        f"{generate_text(1, 600)} {generate_text(4, 600)}",
        "",
    ]
    docs = documents(spark, texts)
    fine, coarse = (
        docs.withColumn("sketch", build_sketch("text", scale)) for scale in (2, 8)
    )
    assert collect_sorted_rows(
        merge_sketches(fine, ["source"], 8)
    ) == collect_sorted_rows(merge_sketches(coarse, ["source"]))
    rows = collect_sorted_rows(
        estimate_containment_in_merged(
            coarse, merge_sketches(coarse.filter("doc_id < 2"))
        )
    )
    assert [containment for _, containment in rows] == [
        1,
        1,
        0,
        pytest.approx(0.5, abs=0.12),
        None,
    ]


def test_edge_case_fingerprints_map_one_to_one_to_shingle_sets(odd_docs, no_docs):
    rows = odd_docs.select("text", build_sketch("text")["fingerprint"]).collect()
    pairs = {(frozenset(shingles(text)), fingerprint) for text, fingerprint in rows}
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert no_docs.select(build_sketch("text")).collect() == []
