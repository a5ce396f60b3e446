"""Re-Pair grammar compression of token ids (Larsson and Moffat, 1999).

Frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass replaces
many pairs at once. Where two pairs overlap, the more frequent one takes precedence, as it would if
they were replaced sequentially.
"""

from dataclasses import dataclass

import numpy as np

from lakemetrics.llm.arrays import sizes_to_offsets
from lakemetrics.llm.words import mix64

# A rule costs two symbols and a length, and each use saves one symbol.
MIN_USES = 3
# Compression stops after the first pass that shortens the sequence by less than this fraction.
MIN_GAIN = 0.05

_FIBONACCI_HASH = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Grammar:
    """A sequence of symbols and the rules that expand it to token ids.

    Symbols below ``first_rule`` are terminals (token ids). Nonterminal ``first_rule + r`` represents
    the pair ``rules[r]`` and fully expands to ``rule_lengths[r]`` ids.
    """

    first_rule: int
    rules: np.ndarray
    rule_lengths: np.ndarray
    symbols: np.ndarray

    @classmethod
    def compress(cls, ids: np.ndarray) -> "Grammar":
        """Build a grammar from a non-empty sequence of token ids."""
        symbols = ids.astype(np.uint32)
        first_rule = int(ids.max()) + 1
        rules = [np.empty((0, 2), np.uint32)]
        lengths = np.ones(first_rule, np.int64)
        gain = 1.0
        while gain >= MIN_GAIN and len(symbols) > MIN_USES:
            compressed, pairs = _replace_pairs(symbols, len(lengths))
            rules.append(pairs)
            lengths = np.concatenate([lengths, lengths[pairs].sum(axis=1)])
            symbols, gain = compressed, 1 - len(compressed) / len(symbols)
        return cls(first_rule, np.concatenate(rules), lengths[first_rule:], symbols)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decode the ids in ``[start, stop)``, expanding only the symbols that cover that range."""
        lengths = np.concatenate(
            [np.ones(self.first_rule, np.int64), self.rule_lengths]
        )
        offsets = sizes_to_offsets(lengths[self.symbols])
        first = np.searchsorted(offsets, start, "right") - 1
        end = np.searchsorted(offsets, stop)
        symbols = self.symbols[first:end]
        positions = offsets[first:end] - offsets[first]
        left_symbols, right_symbols = np.ascontiguousarray(self.rules.T)
        ids = np.empty(offsets[end] - offsets[first], np.uint32)
        while len(symbols):
            # Nonterminals are written too, then overwritten by their left child.
            ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.first_rule)
            rule_ids = symbols[nonterminals] - self.first_rule
            positions = positions[nonterminals]
            left = left_symbols[rule_ids]
            symbols = np.concatenate([left, right_symbols[rule_ids]])
            positions = np.concatenate([positions, positions + lengths[left]])
        return ids[start - offsets[first] : stop - offsets[first]]


def pack_bits(values: np.ndarray) -> bytes:
    """Bit-pack 32-bit integers at the minimum bit width, as a count followed by bit planes."""
    width = int(values.max(initial=0)).bit_length()
    planes = (np.packbits((values & (1 << bit)) != 0).tobytes() for bit in range(width))
    return values.size.to_bytes(8, "little") + b"".join(planes)


def unpack_bits(packed: bytes) -> np.ndarray:
    """Decode the integers encoded by ``pack_bits``."""
    count = int.from_bytes(packed[:8], "little")
    values = np.zeros(count, np.uint32)
    if count:
        for plane in np.frombuffer(packed, np.uint8)[8:].reshape(-1, (count + 7) // 8)[
            ::-1
        ]:
            values <<= 1
            values |= np.unpackbits(plane, count=count)
    return values


def _replace_pairs(
    symbols: np.ndarray, next_symbol: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run one replacement pass and return the compressed sequence and the new rules."""
    pairs = symbols[:-1].astype(np.uint64) << 32 | symbols[1:]
    distinct, counts = np.unique(pairs, return_counts=True)
    frequent = np.flatnonzero(counts >= MIN_USES)
    # Break ties by hash. Ordering by id would replace only one pair per pass in an ascending run.
    ranked = distinct[
        frequent[np.lexsort((mix64(distinct[frequent]), -counts[frequent]))]
    ]
    rank = _lookup_pair_ranks(pairs, ranked)

    # In a run of identical symbols, only every other pair can be replaced.
    repeats = np.flatnonzero(pairs[1:] == pairs[:-1]) + 1
    run_start = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    rank[repeats[(repeats - run_start) % 2 == 0]] = len(ranked)

    is_selected = rank < len(ranked)
    is_selected[1:] &= rank[1:] < rank[:-1]
    is_selected[:-1] &= rank[:-1] < rank[1:]
    positions = np.flatnonzero(is_selected)
    has_min_uses = np.bincount(rank[positions], minlength=len(ranked)) >= MIN_USES
    positions = positions[has_min_uses[rank[positions]]]

    replaced = symbols.copy()
    keep_mask = np.ones(len(symbols), bool)
    replaced[positions] = (next_symbol + sizes_to_offsets(has_min_uses))[
        rank[positions]
    ]
    keep_mask[positions + 1] = False
    new_rules = np.stack(
        [ranked[has_min_uses] >> 32, ranked[has_min_uses] & 0xFFFFFFFF], axis=1
    )
    return replaced.compress(keep_mask), new_rules.astype(np.uint32)


def _lookup_pair_ranks(pairs: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Return each pair's index in ``ranked``, or ``len(ranked)`` if it is not found.

    The hash table does not use chaining. On a collision, the less frequent pair is left unranked.
    """
    n_bits = len(ranked).bit_length() + 4
    unranked = np.int32(len(ranked))

    def hash_to_slots(keys: np.ndarray) -> np.ndarray:
        return (keys * _FIBONACCI_HASH >> (64 - n_bits)).view(np.int64)

    table = np.full(1 << n_bits, unranked)
    np.minimum.at(table, hash_to_slots(ranked), np.arange(unranked, dtype=np.int32))
    rank = table.take(hash_to_slots(pairs))
    is_mismatch = np.append(ranked, pairs[:1]).take(rank) != pairs
    return np.maximum(rank, is_mismatch * unranked)
