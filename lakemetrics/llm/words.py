"""Word splitting and 64-bit sliding-window hashing for batches of texts.

Words are delimited by ASCII whitespace: the space and the control characters from tab to carriage
return.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lakemetrics.llm.arrays import sizes_to_offsets, parent_indices, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit values with full avalanche."""
    values = (values ^ (values >> 30)) * _MIX_FIRST
    values ^= values >> 27
    values *= _MIX_SECOND
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine two hashes into one. The result depends on their order."""
    return mix64(first * _GOLDEN + second)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into a flat array of words and per-text offsets. Null texts yield no words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    return lists.flatten(), sizes_to_offsets(
        np.asarray(lists.value_lengths().fill_null(0))
    )


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a hash for every word, hashing each distinct word only once."""
    dict_array = words.cast(pa.large_binary()).dictionary_encode()
    distinct = dict_array.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    return hashes[dict_array.indices.to_numpy()]


def window_hashes(word_hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` words starting at each position, zero-padding the array end."""
    hashes = np.concatenate([word_hashes, np.zeros(length - 1, np.uint64)])
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered += step
    return hashes


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, as a ragged array.

    A shingle is ``width`` consecutive words, ASCII-lowercased. A shorter text yields a single
    shingle of all its words, and a text with no words yields none.
    """
    words, offsets = split_words(pc.ascii_lower(texts))
    n_words = np.diff(offsets)
    # Pad after each text so that a short text's window does not overlap the next text.
    starts = sizes_to_offsets(n_words + width - 1)
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], n_words)] = hash_words(words)
    n_windows = np.maximum(n_words - width + 1, n_words > 0)
    hashes = window_hashes(padded, width)[concat_ranges(starts[:-1], n_windows)]

    offsets = sizes_to_offsets(n_windows)
    for text_hashes in np.split(hashes, offsets[1:-1]):
        text_hashes.sort()
    is_first = np.diff(parent_indices(offsets), prepend=-1) > 0
    is_first[1:] |= hashes[1:] != hashes[:-1]
    return hashes[is_first], sizes_to_offsets(is_first)[offsets]
