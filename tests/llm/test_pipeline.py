"""Test each stage of the corpus pipeline. The insult and the credential are synthetic."""

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from lakemetrics.llm.corpus import read_table
from lakemetrics.llm.mixing import mix_sources
from lakemetrics.sources.scratch import materialize
from tests.builders import make_df
from tests.compare import collect_sorted_rows
from tests.llm.brute_force import pack_token_ids, find_near_duplicates, token_ids
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    replace_words,
    generate_text,
    with_internal_columns,
)

CLEAN_DOCS = {n: generate_text(n, 60) for n in range(100, 220)}
TOXIC_DOCS = {n: f"{generate_text(n, 60)}. You grulp." for n in range(300, 330)}
DUPLICATE_DOCS = {400: CLEAN_DOCS[100], 401: replace_words(CLEAN_DOCS[101], 59)}
DOCS_WITH_SECRETS = {500: f"{generate_text(500, 30)} password: made-up-for-a-test"}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        (doc_id, text, f"s{doc_id % 4}")
        for doc_id, text in (
            CLEAN_DOCS | TOXIC_DOCS | DUPLICATE_DOCS | DOCS_WITH_SECRETS
        ).items()
    ]
    docs = with_internal_columns(
        make_df(spark, DOCUMENTS_SCHEMA, rows + EDGE_CASE_ROWS)
    )
    docs = docs.selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [
        (doc_id, int(doc_id in TOXIC_DOCS))
        for doc_id in CLEAN_DOCS | TOXIC_DOCS
        if doc_id % 3
    ]
    make_df(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    results = [read_table(spark, corpus_dir, "documents")]
    for _, stage in STAGES:
        results.append(materialize(stage(spark, results[-1], corpus_dir)))
    *stage_dfs, chunks = results
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs)
    raw, non_toxic, deduplicated, redacted, mixed = (
        collect_sorted_rows(df.select("doc_id", "text")) for df in stage_dfs
    )

    assert non_toxic == [row for row in raw if row[0] not in TOXIC_DOCS]
    texts = CLEAN_DOCS | DUPLICATE_DOCS | DOCS_WITH_SECRETS | EDGE_CASE_TEXTS
    assert deduplicated == [
        (doc_id, texts[doc_id])
        for doc_id, *_, is_kept in find_near_duplicates(texts, 80)
        if is_kept
    ]
    assert not DUPLICATE_DOCS.keys() & dict(deduplicated)
    assert [
        new[0] for old, new in zip(deduplicated, redacted, strict=True) if old != new
    ] == [63, 500]
    assert dict(redacted)[500].endswith(" [REDACTED]")
    assert stage_dfs[3].filter("n_chars != length(text)").isEmpty()
    copies_by_id = dict(mix_sources(stage_dfs[3]).select("doc_id", "copies").collect())
    assert (
        mixed
        == [row for row in redacted for _ in range(copies_by_id[row[0]])]
        != redacted
    )

    chunk_counts = Counter(collect_sorted_rows(chunks.select("doc_id", "piece", "ids")))
    for (doc_id, text), copies in Counter(mixed).items():
        doc_chunks = sorted(chunk for chunk in chunk_counts if chunk[0] == doc_id)
        assert b"".join(ids for *_, ids in doc_chunks) == pack_token_ids(
            token_ids(text)
        )
        assert {chunk_counts.pop(chunk) for chunk in doc_chunks} == {copies}
    assert not chunk_counts


def test_empty_corpus_produces_no_chunks(spark, corpus_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, corpus_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert collect_sorted_rows(run(spark, str(tmp_path))) == []
