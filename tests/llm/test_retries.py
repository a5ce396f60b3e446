"""Test that results are unchanged when tasks are retried or lookups are too large to broadcast.

All credentials in the texts are synthetic.
"""

import pytest
from pyspark.sql import functions as F

from lakemetrics.llm.embeddings import find_near_duplicate_vectors
from lakemetrics.llm.minhash import drop_near_duplicates
from lakemetrics.llm.mixing import apply_mix, mix_sources
from lakemetrics.llm.packing import pack_documents
from lakemetrics.llm.secret_scan import redact_secrets
from lakemetrics.llm.substrings import remove_repeated_passages
from lakemetrics.llm.token_store import TokenStore
from lakemetrics.sources.scratch import new_scratch_folder
from tests.compare import collect_sorted_rows
from tests.llm.corpora import documents, generate_text
from tests.test_scaling import fail_first_task_attempt


@pytest.fixture(scope="module")
def docs(spark):
    secret_suffixes = ["", "", " token=made-up-for-a-test"]
    base_docs = documents(
        spark,
        [generate_text(n % 40, 20 + n) + secret_suffixes[n % 3] for n in range(60)],
    )
    near_duplicates = documents(
        spark, {100 + n: generate_text(n, 21 + n) for n in range(0, 30, 3)}
    )
    return base_docs.union(near_duplicates.withColumn("source", F.lit("mirror")))


def store_and_read_back(docs):
    store = TokenStore(
        docs.sparkSession, new_scratch_folder(docs.sparkSession, "tokens")
    )
    store.write(docs, shard_tokens=500)
    return store.read()


def build_source_mix(docs):
    return apply_mix(docs, mix_sources(docs))


def deduplicate_circle_vectors(docs):
    points = docs.select("doc_id", F.array(F.sin("doc_id"), F.cos("doc_id")))
    return find_near_duplicate_vectors(points.toDF("vec_id", "embedding"), 0.999, 20)


@pytest.mark.parametrize(
    "job",
    [
        store_and_read_back,
        pack_documents,
        mix_sources,
        remove_repeated_passages,
        drop_near_duplicates,
        redact_secrets,
        deduplicate_circle_vectors,
    ],
)
def test_task_retries_do_not_change_results(docs, job):
    assert collect_sorted_rows(
        job(fail_first_task_attempt(docs))
    ) == collect_sorted_rows(job(docs))


@pytest.mark.parametrize(
    "job",
    [
        store_and_read_back,
        pack_documents,
        build_source_mix,
        drop_near_duplicates,
        redact_secrets,
    ],
)
def test_shuffle_joins_match_broadcast_joins(docs, configure, monkeypatch, job):
    expected = collect_sorted_rows(job(docs))
    monkeypatch.setattr("lakemetrics.llm.corpus.MAX_BROADCAST_IDS", -1)
    monkeypatch.setattr("lakemetrics.operators.joins.MAX_BROADCAST_ROWS", -1)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert collect_sorted_rows(job(docs)) == expected != collect_sorted_rows(docs)
