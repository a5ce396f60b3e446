"""Test the toxicity and quality classifiers on held-out data. Insults and junk text are synthetic."""

from zlib import crc32

import pytest
from pyspark.sql import functions as F

from lakemetrics.llm.corpus import read_table
from lakemetrics.llm.quality import (
    STATISTICS,
    fit_rule_ensemble,
    quality_scores_query,
    compute_text_statistics,
)
from lakemetrics.llm.toxicity import drop_toxic, fit_toxicity, toxicity_scores_query
from tests.builders import make_df
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    generate_text,
    with_internal_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int, quality int"
INSULTS = ["You grulp.", "Such a FLARG, truly!", "What a snørk."]
EDGE_CASE_LABELS = [
    (5, 1, 1),
    (5, 0, 0),
    (6, 1, 1),
    (-3, 0, 0),
    (0, 0, 0),
    (63, 0, 1),
    (64, None, None),
]
EDGE_CASE_LABELS += [(None, 1, 1), (999, 1, 1), (2, 7, 7)]


def make_labels_df(spark, values: list[bool]):
    return make_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, int(value), int(value)) for doc_id, value in enumerate(values)],
    )


@pytest.fixture(scope="module")
def toxicity(spark):
    is_toxic = [n % 5 == 0 for n in range(300)]
    phrases = [
        INSULTS[n % 3] if is_toxic[n] else "You, such a what. Truly!"
        for n in range(300)
    ]
    texts = [
        f"{generate_text(n, 60)}. {phrase} {generate_text(-n, 30)}"
        for n, phrase in enumerate(phrases)
    ]
    return fit_toxicity(documents(spark, texts), make_labels_df(spark, is_toxic))


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold", "accuracy"),
    [
        (toxicity_scores_query, "toxic", 4, 2, 0.3, 0.93),
        (quality_scores_query, "quality", 3, 1, 0.5, 0.98),
    ],
)
def test_predicts_held_out_labels_without_leakage(
    spark,
    sample_dir,
    sample_texts,
    tmp_path,
    query,
    label,
    folds,
    fold,
    threshold,
    accuracy,
):
    rows = collect_sorted_rows(query(spark, sample_dir))
    labels = read_table(spark, sample_dir, "labels")
    held_out_ids = {
        doc_id for doc_id in sample_texts if crc32(str(doc_id).encode()) % folds == fold
    }
    assert [row[:2] for row in rows] == [
        (doc_id, doc_id in held_out_ids) for doc_id in sorted(sample_texts)
    ]
    assert all(0 <= row[2] <= 1 and row[3] == (row[2] >= threshold) for row in rows)
    true_labels = dict(
        labels.filter(F.col("doc_id").isin(held_out_ids))
        .select("doc_id", label)
        .collect()
    )
    assert sum(true_labels.get(row[0]) == row[3] for row in rows) >= accuracy * len(
        true_labels
    )

    flipped_label = F.when(
        F.col("doc_id").isin(held_out_ids), 1 - F.col(label)
    ).otherwise(F.col(label))
    labels.withColumn(label, flipped_label).write.parquet(f"{tmp_path}/labels.parquet")
    documents(spark, sample_texts).write.parquet(f"{tmp_path}/documents.parquet")
    rescored_rows = collect_sorted_rows(query(spark, str(tmp_path)))
    assert [row[2] for row in rescored_rows] == pytest.approx([row[2] for row in rows])


def test_locates_toxic_sentence_from_document_level_labels(spark, toxicity):
    text = (
        f"📎 {generate_text(900, 5000)}.\nSuch a flarg, truly! {generate_text(901, 40)}"
    )
    assessed = (
        documents(spark, ["é. é", text]).coalesce(1).select("doc_id", toxicity.assess())
    )
    score, [span] = dict(assessed.collect())[1]
    assert span.sentence == text[span.start : span.end] == "Such a flarg, truly!"
    assert score >= span.score > 0.9


def test_sentence_scores_combine_by_noisy_or_without_length_bias(spark, toxicity):
    texts = ["", "grulp", "grulp. grulp.\ngrulp", generate_text(902, 50_000)]
    scored = documents(spark, texts).select("doc_id", 1 - toxicity.score())
    p_empty, p_one_insult, p_three_insults, p_long = (
        p_clean for _, p_clean in collect_sorted_rows(scored)
    )
    assert p_three_insults / p_empty == pytest.approx(
        (p_one_insult / p_empty) ** 3, rel=1e-3
    )
    assert p_long > 0.9


@pytest.mark.parametrize("exact", [True, False], ids=["exact_copies", "near_copies"])
def test_duplicates_of_long_toxic_text_do_not_reduce_recall(spark, exact):
    # All texts and insults are synthetic.
    is_toxic = [n % 5 == 0 for n in range(400)]
    phrases = [
        INSULTS[n % 3] if is_toxic[n] else "You, such a what. Truly!"
        for n in range(400)
    ]
    texts = [f"{generate_text(n, 60)}. {phrase}" for n, phrase in enumerate(phrases)]
    long_text = f"{generate_text(903, 6000, vocabulary=100_000)}. {INSULTS[0]}"
    duplicates = [
        long_text if exact else replace_words(long_text, n) for n in range(200)
    ]
    labels = make_labels_df(spark, is_toxic[:300] + [True] * 200)
    model = fit_toxicity(documents(spark, texts[:300] + duplicates), labels)

    non_toxic_ids = drop_toxic(
        documents(spark, [*texts[300:], long_text]), model
    ).select("doc_id")
    assert collect_sorted_rows(non_toxic_ids) == [
        (n,) for n, toxic in enumerate(is_toxic[300:]) if not toxic
    ]


def test_learns_thousands_of_rare_toxic_terms(spark):
    # Each synthetic insult appears in the training set only in three copies of one text.
    insults = [f"{n:04x}" for n in range(6000)]
    texts = [f"You {insult}." for insult in insults] * 3 + ["You too."] * 82_000
    labels = make_labels_df(spark, [text != "You too." for text in texts])
    model = fit_toxicity(documents(spark, texts), labels, max_documents=len(texts))

    unseen_docs = documents(
        spark, ["Thank you.", *(f"What a {insult}!" for insult in insults)]
    )
    assert collect_sorted_rows(drop_toxic(unseen_docs, model).select("text")) == [
        ("Thank you.",)
    ]


def test_predicts_base_rate_when_no_term_is_informative(spark):
    docs = documents(spark, ["the same words"] * 10)
    model = fit_toxicity(docs, make_labels_df(spark, [True] * 2 + [False] * 8))
    assert model.weights == {}
    assert docs.select(model.score()).first()[0] == pytest.approx(0.2, abs=0.01)


def test_toxicity_handles_edge_cases(spark, toxicity, odd_docs, no_docs):
    labels = with_internal_columns(make_df(spark, LABELS_SCHEMA, EDGE_CASE_LABELS))
    scores = collect_sorted_rows(
        odd_docs.select(fit_toxicity(odd_docs, labels).score())
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for (score,) in scores
    )
    assert collect_sorted_rows(
        drop_toxic(odd_docs, fit_toxicity(no_docs, labels))
    ) == collect_sorted_rows(odd_docs)

    toxic_docs = odd_docs.withColumn("text", F.concat_ws(" ", "text", F.lit("grulp")))
    assert collect_sorted_rows(
        drop_toxic(odd_docs.union(toxic_docs), toxicity)
    ) == collect_sorted_rows(odd_docs)
    assert collect_sorted_rows(odd_docs.select(toxicity.assess()["offending"])) == [
        ([],)
    ] * len(EDGE_CASE_ROWS)
    assert collect_sorted_rows(drop_toxic(no_docs, toxicity)) == []


def test_computes_statistics_for_short_text(spark):
    [row] = compute_text_statistics(
        documents(spark, ["Éa b 12.\n\nb $ b\nb $ b"])
    ).collect()
    assert row[1:] == (9, 21 / 9, 3, 4 / 9, 2 / 3, 1 / 21, 2 / 21, 1 / 21, 2 / 21)


def test_rule_ensemble_learns_feature_interactions(spark):
    """A text is labeled high quality if it is both long and uppercase, or neither."""
    features = [(n % 2 == 0, n % 3 == 0) for n in range(360)]
    texts = [
        generate_text(n, (200 if is_long else 20) + n % 7)
        for n, (is_long, _) in enumerate(features)
    ]
    texts = [
        text.upper() if is_upper else text
        for text, (_, is_upper) in zip(texts, features)
    ]
    is_high_quality = [is_long == is_upper for is_long, is_upper in features]
    statistics = compute_text_statistics(documents(spark, texts))
    model = fit_rule_ensemble(statistics, make_labels_df(spark, is_high_quality[:300]))

    scored = statistics.select("doc_id", model.score() >= 0.5)
    assert [prediction for _, prediction in collect_sorted_rows(scored)][
        300:
    ] == is_high_quality[300:]
    assert " and " in model.describe()[0] and "Python" not in get_physical_plan(scored)


def test_quality_handles_edge_cases(spark, odd_docs, no_docs):
    labels = with_internal_columns(make_df(spark, LABELS_SCHEMA, EDGE_CASE_LABELS))
    statistics = compute_text_statistics(odd_docs)
    empty_statistics = compute_text_statistics(no_docs)
    assert collect_sorted_rows(statistics.filter("doc_id = -3")) == [
        (-3, *[0] * len(STATISTICS))
    ]
    scores = collect_sorted_rows(
        statistics.select(fit_rule_ensemble(statistics, labels).score())
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for (score,) in scores
    )

    untrained_model = fit_rule_ensemble(empty_statistics, labels)
    assert set(collect_sorted_rows(statistics.select(untrained_model.score()))) == {
        (0.5,)
    }
    assert collect_sorted_rows(empty_statistics.select(untrained_model.score())) == []
