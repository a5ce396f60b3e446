"""Brute-force reference implementations that compute the operators' expected results."""

import os
import re
import struct
from collections import defaultdict
from collections.abc import Iterable
from functools import cache
from itertools import combinations

from tokenizers import Tokenizer

Texts = dict[int, str | None]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None) -> set[tuple[str, ...]]:
    tokens = words((text or "").encode().lower().decode())
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def find_near_duplicates(texts: Texts, threshold_pct: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    postings = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            postings[shingle].append(doc_id)
    pairs = {
        pair
        for doc_ids in set(map(tuple, postings.values()))
        for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    components = connected_components(shingle_sets, edges)
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in components.items()
    )


def remove_repeated_spans(texts: Texts, ngram_size: int) -> list[tuple]:
    """Remove n-grams seen in earlier documents; return (doc_id, n_words, n_removed, kept_text) rows."""
    seen, rows = set(), []
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        ngrams = [
            tuple(tokens[i : i + ngram_size])
            for i in range(len(tokens) - ngram_size + 1)
        ]
        removed_positions = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(ngram_size)
        }
        seen.update(ngrams)
        kept_text = " ".join(
            word for i, word in enumerate(tokens) if i not in removed_positions
        )
        rows.append((doc_id, len(tokens), len(removed_positions), kept_text))
    return rows


def get_tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def load_reference_tokenizer(name: str = "byte_bpe_50k.json") -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def token_ids(text: str | None, name: str = "byte_bpe_50k.json") -> list[int]:
    return [
        *load_reference_tokenizer(name)
        .encode(text or "", add_special_tokens=False)
        .ids,
        2,
    ]


def pack_token_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each credential assignment, access key and hex string."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_pattern, re.IGNORECASE | re.ASCII), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])
