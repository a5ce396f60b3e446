"""Test secret scanning against Python's re module. All credentials are synthetic."""

import random
import re
from hashlib import sha256

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemetrics.llm.secret_scan import (
    BASE_RULES,
    DEFAULT_RULES,
    Rule,
    find_secrets,
    redact_secrets,
    secret_report_query,
)
from lakemetrics.llm.trigrams import (
    ANY_TEXT,
    Query,
    build_index,
    find_candidates,
    trigram_query,
)
from lakemetrics.sources.scratch import materialize
from tests.builders import make_df
from tests.compare import get_physical_plan, collect_sorted_rows
from tests.llm.brute_force import find_base_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, documents

PATTERNS = [
    *(rule.pattern for rule in DEFAULT_RULES if "(?<" not in rule.pattern),
    *(
        "ab(cd|e)?fg",
        "a(bc)+d",
        "x(ab){2,5}y",
        "[ab][cd][ef][gh][ij]k",
        "abc|d",
        "abé?cd.efg*h",
    ),
]
FRAGMENTS = [
    *(
        "token",
        "Secret",
        "API_KEY",
        "apikey",
        "passwd",
        "AKIA",
        "akia",
        "=",
        ": ",
        '"',
        " ",
        "\n",
    ),
    *("ABCDEFG", "0123456", "deadbeef", "z-_./+", "📎", "İ", "é"),
]


def collect_spans(df) -> dict[int, list[tuple]]:
    return {
        doc_id: [(s.kind, s.start, s.end) for s in spans]
        for doc_id, spans in df.collect()
    }


def holds(query: Query | str, text: str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.needs_all else any)(holds(term, text) for term in query.terms)


@pytest.mark.parametrize("pattern", PATTERNS)
@given(data=st.data())
@settings(max_examples=30, deadline=None)
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    match = data.draw(st.from_regex(re.compile(pattern, re.ASCII), fullmatch=True))
    assert holds(trigram_query(pattern), match)


def test_query_extracts_required_trigrams():
    assert trigram_query("AKIA[A-Z0-9]+") == Query(True, ("aki", "kia"))
    assert trigram_query(r"\b(abc|xyz)\d+k{3}").trigrams() == {"abc", "xyz", "kkk"}
    assert {
        trigram_query(p) for p in ("[0-9a-f]{16,}", "abc|d", "(abc)*", "[^a]bc")
    } == {ANY_TEXT}


def test_postings_are_intersected_per_document(spark):
    texts = {
        -65: "an AKIA key",
        -1: "aki",
        0: "kia",
        63: "kia aki",
        64: "xyz",
        2**63 - 1: "akiabc",
    }
    queries = [trigram_query("AKIA"), trigram_query("abc|xyz")]
    assert dict(
        find_candidates(build_index(documents(spark, texts)), queries).collect()
    ) == {
        -65: [True, False],
        63: [True, False],
        64: [False, True],
        2**63 - 1: [True, True],
    }


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    report = secret_report_query(spark, sample_dir)
    rows = report.collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    for row in rows:
        spans = find_base_secrets(sample_texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(s[0] == rule.kind for s in spans) for rule in BASE_RULES
        )
        assert (
            row.base_sha256 == sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(report))


def test_fuzzed_texts_match_brute_force_with_materialized_index(spark):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(60))) for _ in range(500)]
    texts += ["token:secret : hiddenbyashortmatch", "0123456789abcdef " * 5000]
    docs = documents(spark, texts)
    result = find_secrets(docs, BASE_RULES, index=materialize(build_index(docs)))
    assert collect_spans(result) == {
        doc_id: find_base_secrets(text) for doc_id, text in enumerate(texts)
    }


def test_detects_known_secret_formats(spark):
    examples = {
        "private_key": "-----BEGIN X PRIVATE KEY-----\nbWFkZSB1cA==\n-----END X PRIVATE KEY-----",
        "repository_token": "ghp_" + "x" * 36,
        "chat_token": "xoxb-made-up-for-a-test",
        "web_token": "eyJxxxxxxxx.eyJyyyyyyyy.zzzzzzzz",
        "url_password": "://nobody:madeup@",
    }
    spans = collect_spans(
        find_secrets(
            documents(spark, [f"📎 {secret} é" for secret in examples.values()])
        )
    )
    assert spans == {
        n: [(kind, 2, 2 + len(secret))]
        for n, (kind, secret) in enumerate(examples.items())
    }


def test_redaction_masks_overlapping_spans_once_and_updates_lengths(spark):
    texts = ["📎 token=0123456789abcdef-x é 0123456789abcdef", "abcdef", "clean", None]
    docs = make_df(
        spark, "text string, doc_id int, n bigint", [*zip(texts, range(4), [99] * 4)]
    )
    rules = [*BASE_RULES, Rule("head", "^abcd"), Rule("tail", "cdef$")]
    assert sorted(
        redact_secrets(docs, rules, "#", "n").collect(), key=lambda row: row.doc_id
    ) == [
        ("📎 # é #", 0, 7),
        ("#", 1, 1),
        ("clean", 2, 99),
        (None, 3, 99),
    ]


def test_handles_edge_cases(odd_docs, no_docs):
    assert collect_spans(find_secrets(odd_docs)) == {
        doc_id: find_base_secrets(text) for doc_id, text in EDGE_CASE_TEXTS.items()
    }
    redacted = redact_secrets(odd_docs)
    expected_text = EDGE_CASE_TEXTS[63].replace(
        'Token = "0123456789abcdef0123', "[REDACTED]"
    )
    assert redacted.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(redacted.select("doc_id", "text")) == sorted(
        (EDGE_CASE_TEXTS | {63: expected_text}).items()
    )
    assert (
        collect_sorted_rows(find_secrets(no_docs))
        == collect_sorted_rows(redact_secrets(no_docs))
        == []
    )


def test_redaction_preserves_byte_order_marks(spark):
    docs = documents(spark, ["\ufeffa 0123456789abcdef\ufeff z"])
    assert redact_secrets(docs, mask="#").first().text == "\ufeffa #\ufeff z"
