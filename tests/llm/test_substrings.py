"""Test repeated passage removal against a brute-force set of all n-grams."""

from collections import Counter
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lakemetrics.llm.substrings import remove_repeated_passages, repeated_passages_query
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm import brute_force
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    rows = brute_force.remove_repeated_spans(sample_texts, 13)
    expected = [
        (*row, sha256(kept_text.encode()).hexdigest()) for *row, kept_text in rows
    ]
    assert collect_sorted_rows(repeated_passages_query(spark, sample_dir)) == expected


def test_handles_edge_cases(odd_docs, no_docs):
    cleaned = remove_repeated_passages(odd_docs, block_bytes=100_000).drop(
        "removed_spans"
    )
    assert collect_sorted_rows(cleaned) == brute_force.remove_repeated_spans(
        EDGE_CASE_TEXTS, 13
    )
    assert collect_sorted_rows(remove_repeated_passages(no_docs)) == []


@pytest.mark.parametrize(("length", "first_length"), [(13, 4), (13, 1), (8, 4), (3, 4)])
def test_finds_random_duplicate_ngrams_across_many_blocks(spark, length, first_length):
    """A two-word vocabulary yields repeats at every length and many false positives from half-windows."""
    texts = [
        generate_text(n, 30, vocabulary=2).translate(dict.fromkeys(b",."))
        for n in range(60)
    ]
    cleaned = remove_repeated_passages(
        documents(spark, texts), length, first_length, 500
    )
    expected = brute_force.remove_repeated_spans(dict(enumerate(texts)), length)
    assert collect_sorted_rows(cleaned.drop("removed_spans")) == expected
    assert any(n_removed for _, _, n_removed, _ in expected)


def test_reports_removed_spans_and_keeps_within_document_repeats(spark):
    texts = ["a b c d a b c", "x a b c d y b c d", "a b c", "a b c z"]
    cleaned = sorted(remove_repeated_passages(documents(spark, texts), 3).collect())
    assert [row.kept_text for row in cleaned] == [texts[0], "x y", "", "z"]
    assert [row.removed_spans for row in cleaned] == [
        [],
        [(1, 5), (6, 9)],
        [(0, 3)],
        [(0, 3)],
    ]


def test_partition_sizes_are_balanced_and_bounded_despite_low_shuffle_partitions(
    spark, configure
):
    texts = [generate_text(n % 900, 20) for n in range(1000)]
    docs = documents(spark, texts)
    configure({"spark.sql.shuffle.partitions": "1"})
    cleaned = remove_repeated_passages(docs, block_bytes=2000).drop("removed_spans")
    rows = collect_sorted_rows(cleaned.select("*", F.spark_partition_id()))
    assert [row[:-1] for row in rows] == brute_force.remove_repeated_spans(
        dict(enumerate(texts)), 13
    )
    partition_sizes = Counter(row[-1] for row in rows).values()
    assert len(partition_sizes) > 2 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )


def test_all_levels_reuse_one_text_shuffle(odd_docs):
    cleaned = remove_repeated_passages(odd_docs.filter("doc_id BETWEEN 0 AND 4"))
    cleaned.collect()
    assert (
        get_physical_plan(cleaned)
        .partition("== Initial Plan ==")[0]
        .count("ReusedExchange")
        == 3
    )
