"""Test the encoder against the reference tokenizer, and grammars and token stores by round trip."""

from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lakemetrics.llm.grammar import Grammar, pack_bits, unpack_bits
from lakemetrics.llm.token_store import TokenStore, stored_tokens_query
from lakemetrics.llm.tokenizing import Encoder
from tests.compare import collect_sorted_rows
from tests.llm.brute_force import pack_token_ids, token_ids, get_tokenizer_path
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2028\u3000aZé7.,!'|<📎",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]
TRICKY_TEXTS = st.lists(
    st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1
)


def load_encoder(name: str = "byte_bpe_50k.json") -> Encoder:
    return Encoder(Path(get_tokenizer_path(name)).read_text("utf-8"))


def encode(encoder: Encoder, texts: list[str | None]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [tokens.tolist() for tokens in np.split(ids, offsets[1:-1])]


def expected_token_stream(texts: dict[int, str | None]) -> list[tuple]:
    """Return (doc_id, start, n_tokens, ids) for each document, ordered by doc_id."""
    ids = {doc_id: token_ids(texts[doc_id]) for doc_id in sorted(texts)}
    starts = accumulate(map(len, ids.values()), initial=0)
    return [
        (doc_id, start, len(tokens), pack_token_ids(tokens))
        for (doc_id, tokens), start in zip(ids.items(), starts)
    ]


@pytest.fixture(scope="module")
def encoder() -> Encoder:
    return load_encoder()


@given(TRICKY_TEXTS | st.lists(st.text(), min_size=1))
@settings(max_examples=500, deadline=None)
def test_word_level_encoding_matches_tokenizer(encoder, texts):
    assert encode(encoder, texts) == [token_ids(text) for text in texts]


def test_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr("lakemetrics.llm.tokenizing._MEMORY_BYTES", 500)
    small_cache_encoder = load_encoder()
    for texts in (
        ["w" * 900],
        [generate_text(1, 200)],
        [generate_text(2, 50), generate_text(1, 200)],
    ):
        assert encode(small_cache_encoder, texts) == [token_ids(text) for text in texts]


def test_hash_collisions_preserve_token_ids(monkeypatch):
    monkeypatch.setattr("lakemetrics.llm.tokenizing._SLOT_BITS", 2)
    four_slot_encoder = load_encoder()
    for texts in (
        [generate_text(1, 200)],
        [generate_text(1, 200), "a\x00 \x00a a", generate_text(2, 200)],
    ):
        assert encode(four_slot_encoder, texts) == [token_ids(text) for text in texts]


def test_unicode_characters_within_words_match_tokenizer(encoder):
    texts = [
        f"{chr(code_point)} the{chr(code_point)}ing" for code_point in range(0x3100)
    ]
    assert encode(encoder, texts) == [token_ids(text) for text in texts]


def test_added_token_is_matched_inside_word():
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    text = "a bakomine word"
    tokenizer.add_tokens(["komi"])
    expected = tokenizer.encode(text, add_special_tokens=False).ids
    assert tokenizer.token_to_id("komi") in expected
    assert encode(Encoder(tokenizer.to_str()), [text]) == [[*expected, 2]]


def test_normalizing_tokenizer_receives_unsplit_text():
    name = "word_bpe_49k.json"
    texts = [None, "Two  Words.", generate_text(1, 50)]
    assert encode(load_encoder(name), texts) == [
        token_ids(text, name) for text in texts
    ]


@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 2, 70_000]), min_size=1, max_size=400),
    st.data(),
)
@settings(deadline=None)
def test_grammar_expands_any_range_to_original_ids(ids, data):
    ids = ids * data.draw(st.integers(1, 8))
    grammar = Grammar.compress(np.array(ids))
    start = data.draw(st.integers(0, len(ids) - 1))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("period", [1, 2, 100])
def test_repeated_sequences_compress_into_nested_rules(period):
    grammar = Grammar.compress(np.arange(100_000) % period)
    assert len(grammar.symbols) + len(grammar.rules) < 200


@given(st.lists(st.integers(0, 2**32 - 1)))
def test_bit_packing_round_trip(values):
    assert unpack_bits(pack_bits(np.array(values, np.uint32))).tolist() == values


def test_store_round_trips_sample_in_doc_id_order(
    spark, sample_dir, sample_texts, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    expected = [(*row, crc32(ids)) for *row, ids in expected_token_stream(sample_texts)]
    assert collect_sorted_rows(stored_tokens_query(spark, sample_dir)) == expected


def test_store_reads_edge_case_documents_in_full_or_by_id(spark, odd_docs, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    expected = expected_token_stream(EDGE_CASE_TEXTS)
    store.write(odd_docs, shard_tokens=700)
    assert collect_sorted_rows(store.read()) == expected
    doc_ids = [0, 6, 65, 8, 2**63 - 1]
    assert collect_sorted_rows(store.read(doc_ids)) == [
        row for row in expected if row[0] in doc_ids
    ]
    assert collect_sorted_rows(store.read([])) == []


def test_store_allows_empty_input_and_rejects_overwrite(spark, no_docs, tmp_path):
    store = TokenStore(spark, str(tmp_path))
    store.write(no_docs)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        store.write(documents(spark, ["more"]))
    assert collect_sorted_rows(store.read()) == []


def test_store_uses_less_than_one_byte_per_token(spark, tmp_path):
    texts = [generate_text(n, 500, vocabulary=300) for n in range(100)]
    TokenStore(spark, str(tmp_path)).write(documents(spark, texts))
    n_bytes = sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
    assert n_bytes < sum(len(token_ids(text)) for text in texts)
