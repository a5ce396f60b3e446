"""Test packing plans against known optima, and packed chunks against the reference tokenizer."""

import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakemetrics.llm.packing import (
    assemble_sequences,
    pack_documents,
    packed_pieces_query,
)
from lakemetrics.llm.packing_plan import add_best_fit, plan_sequences, solve_relaxation
from tests.compare import sort_rows, collect_sorted_rows
from tests.llm.brute_force import pack_token_ids, token_ids
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text


def split_into_chunks(rows: list[tuple], capacity: int) -> list[tuple]:
    chunks = []
    for doc_id, text, *_ in rows:
        ids = token_ids(text)
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    end - start,
                    crc32(pack_token_ids(ids[start:end])),
                )
            )
    return sort_rows(chunks)


def check_packing(
    packed_rows: list[tuple], input_rows: list[tuple], capacity: int = 1024
) -> list[int]:
    """Assert that the expected chunks are packed without gaps or overlaps; return sequence lengths."""
    assert [row[:5] for row in packed_rows] == split_into_chunks(input_rows, capacity)
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        (row[5], row[6], row[3]) for row in packed_rows
    ):
        assert offset == sequence_lengths[sequence_id] <= capacity - length
        sequence_lengths[sequence_id] += length
    return list(sequence_lengths.values())


@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**12]), min_size=1, max_size=24)
)
@settings(deadline=None, max_examples=50)
def test_plan_satisfies_demand_exactly(counts):
    plan = plan_sequences(np.array([0, *counts]))
    planned_counts = [0] * len(counts)
    for lengths, n_sequences in plan.items():
        assert n_sequences > 0 and 0 < sum(lengths) <= len(counts)
        for length in lengths:
            planned_counts[length - 1] += n_sequences
    assert planned_counts == counts


def test_linear_program_outperforms_best_fit():
    """The optimum is 6000 sequences of (51, 26, 23) and 3000 of (27, 27, 23, 23)."""
    demand = np.zeros(101, np.int64)
    demand[[51, 27, 26, 23]] = 6000, 6000, 6000, 12000
    assert add_best_fit(Counter(), demand).total() == 11000
    assert sum(solve_relaxation(demand).values()) == pytest.approx(9000, rel=0.002)
    assert plan_sequences(demand).total() == pytest.approx(9000, rel=0.002)


def test_sample_packing_is_near_optimal(spark, sample_dir, sample_texts):
    sequence_lengths = check_packing(
        collect_sorted_rows(packed_pieces_query(spark, sample_dir)),
        [*sample_texts.items()],
    )
    assert len(sequence_lengths) <= 1.01 * math.ceil(sum(sequence_lengths) / 1024)


def test_packs_all_edge_case_rows(odd_docs, no_docs):
    check_packing(collect_sorted_rows(pack_documents(odd_docs)), EDGE_CASE_ROWS)
    assert collect_sorted_rows(pack_documents(no_docs)) == []


def test_packs_and_assembles_sequences_with_skewed_lengths(spark):
    texts = ["the same text"] * 200 + [generate_text(n, n % 4) for n in range(100)]
    chunks = pack_documents(documents(spark, texts), capacity=32)
    check_packing(collect_sorted_rows(chunks), [*enumerate(texts)], 32)
    for sequence in assemble_sequences(chunks).collect():
        encoded_docs = [
            pack_token_ids(token_ids(texts[doc_id])) for doc_id in sequence.doc_ids
        ]
        assert sequence.ids == b"".join(encoded_docs)
        assert np.diff(sequence.offsets).tolist() == [
            len(encoded) // 4 for encoded in encoded_docs[:-1]
        ]
