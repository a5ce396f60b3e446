"""Tokenize text using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import string
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, pre_tokenizers

from lakemetrics.llm.arrays import (
    sizes_to_offsets,
    split_texts,
    from_lists,
    concat_ranges,
    chunk_by_size,
    to_binary,
    translate,
    utf8_bytes,
)
from lakemetrics.llm.words import combine_hashes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2
ID_TYPE = np.dtype("<u4")

# Maximum total size of the words in an encoder's cache before entries are evicted.
_MEMORY_BYTES = 12 << 20
_SLOT_BITS = 22
_MAX_CACHED_WORD_BYTES = 64
_CALL_BYTES = 2 << 10
# Latin, Greek or Cyrillic letters with an optional leading space. Never split by the pre-tokenizer.
_PLAIN_WORD = r"^ ?[^\P{L}\x{0530}-\x{10FFFF}]+$"
# The NUL byte and its representation in a byte-level vocabulary.
_SEPARATOR, _SEPARATOR_TOKEN = "\x00", "\u0100"
# The last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_LAST_BYTES = {*range(0x80, 0x8B), 0x8E, 0x9F, 0xA0, 0xA8, 0xA9, 0xAF}
_BEFORE_SPACE, _BEFORE_MARK = 1, 2


def broadcast_encoder(
    spark: SparkSession, path: str | None = None, eos_id: int = END_OF_DOCUMENT
) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file and return a function that tasks call to get an encoder.

    The file is a few megabytes regardless of corpus size. Defaults to the byte-level vocabulary in
    the ``TOKENIZER_DIR`` directory.
    """
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    broadcast = spark.sparkContext.broadcast({"definition": file.read_text("utf-8")})

    def get_encoder() -> Encoder:
        # Workers reuse the broadcast value across tasks, so the encoder's word cache persists too.
        worker_state = broadcast.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(worker_state["definition"], eos_id)
        return worker_state["encoder"]

    return get_encoder


class Encoder:
    """Encodes texts as token ids, appending an EOS id but adding no other special tokens.

    A byte-level tokenizer never merges across word boundaries, so texts are split into words and
    each distinct word is encoded once. This produces the same ids several times faster. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str, eos_id: int = END_OF_DOCUMENT) -> None:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = eos_id
        config = json.loads(definition)
        self._by_word = _respects_word_boundaries(config)
        if self._by_word:
            self._may_end, self._may_follow = _word_boundary_tables(config)
            self._memory = _WordCache(_WordTokenizer(self._tokenizer, config))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids as a ragged array. Null and empty texts yield only the EOS id."""
        ids, offsets = (
            self._encode_words(texts) if self._by_word else self._encode_whole(texts)
        )
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.fill_null("").to_pylist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return from_lists(
            pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))
        )

    def _encode_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = utf8_bytes(texts)
        word_ends = (
            translate(data, self._may_end)[:-1] & translate(data, self._may_follow)[1:]
        )
        word_offsets, text_offsets = split_texts(data, offsets, word_ends)
        ids, token_offsets = self._memory.encode(data, word_offsets)
        return ids, token_offsets[text_offsets]


class _WordTokenizer:
    """Tokenizes individual words in batches.

    Plain words skip regex splitting, which accounts for half of the tokenizer's run time. They are
    passed to the model as a single string, joined by a separator that is never part of a merge.
    """

    def __init__(self, tokenizer: Tokenizer, config: dict) -> None:
        self._splitting = tokenizer
        self._unsplit = Tokenizer(tokenizer.model)
        self._unsplit.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=False
        )
        self._separator = _separator_id(config)
        self._token_bytes = _token_bytes(config)

    def encode(self, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of each word as a ragged array."""
        is_plain = np.asarray(pc.match_substring_regex(words, _PLAIN_WORD))
        is_plain = is_plain & (self._separator is not None)
        plain_words = words.filter(is_plain)
        other_words = words.filter(~is_plain)
        ids = np.concatenate(
            [self._encode_plain(plain_words), self._encode_any(other_words)]
        )

        # Recover word boundaries from the cumulative byte lengths of the tokens.
        order = np.argsort(~is_plain, kind="stable")
        byte_offsets = sizes_to_offsets(np.asarray(pc.binary_length(words))[order])
        token_offsets = np.searchsorted(
            sizes_to_offsets(self._token_bytes[ids]), byte_offsets
        )
        inverse_order = np.argsort(order)
        sizes = np.diff(token_offsets)[inverse_order]
        return ids[
            concat_ranges(token_offsets[inverse_order], sizes)
        ], sizes_to_offsets(sizes)

    def _encode_plain(self, words: pa.StringArray) -> np.ndarray:
        id_list = []
        for batch in _batch_words(words):
            id_list += self._unsplit.encode_batch_fast([_SEPARATOR.join(batch)])[0].ids
        ids = np.array(id_list, ID_TYPE)
        return ids[ids != self._separator]

    def _encode_any(self, words: pa.StringArray) -> np.ndarray:
        id_list = []
        for batch in _batch_words(words):
            id_list += self._splitting.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )[0].ids
        return np.array(id_list, ID_TYPE)


class _WordCache:
    """Direct-mapped cache from words to token ids, with entries indexed in insertion order.

    Each word hashes to a single slot holding an entry index. Lookups compare the full word, so a
    collision only causes the word to be re-encoded. Index 0 is the empty word and serves as the
    sentinel for a free slot.
    """

    def __init__(self, tokenizer: _WordTokenizer) -> None:
        self._tokenizer = tokenizer
        self._numbers = np.zeros(1 << _SLOT_BITS, np.int32)
        self._words = pa.array([b""], pa.binary())
        self._ids = np.empty(0, ID_TYPE)
        self._bounds = np.zeros(2, np.int64)

    def encode(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode a ragged array of non-empty words into a ragged array of token ids."""
        words = to_binary(data, offsets)
        slots = _hash_to_slots(data, offsets)
        indices = self._numbers.take(slots)
        misses = np.flatnonzero(pc.not_equal(self._words.take(indices), words))
        inserts = misses[
            (indices[misses] == 0)
            & (offsets[misses + 1] - offsets[misses] <= _MAX_CACHED_WORD_BYTES)
        ]
        dict_array = words.take(misses).dictionary_encode()
        indices[misses] = len(self._words) + dict_array.indices.to_numpy()
        self._numbers[slots[inserts]] = indices[inserts]
        self._learn(dict_array.dictionary)

        starts = self._bounds.take(indices)
        sizes = self._bounds[1:].take(indices) - starts
        ids = self._ids.take(concat_ranges(starts, sizes))
        while self._words.total_values_length > _MEMORY_BYTES:
            self._forget_newer_half()
        return ids, sizes_to_offsets(sizes)

    def _learn(self, words: pa.BinaryArray) -> None:
        ids, offsets = self._tokenizer.encode(words.cast(pa.string()))
        self._bounds = np.concatenate([self._bounds, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        self._words = pa.concat_arrays([self._words, words])

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache, since frequent words tend to be inserted early."""
        self._words = self._words[: len(self._words) // 2]
        self._bounds = self._bounds[: len(self._words) + 1]
        self._ids = self._ids[: self._bounds[-1]]
        self._numbers[self._numbers >= len(self._words)] = 0


def _hash_to_slots(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Map each word to a cache slot by hashing its first and last eight bytes."""
    windows = np.ndarray(len(data) + 8, "<u8", np.pad(data, (0, 15)), strides=1)
    sizes = np.diff(offsets).view(np.uint64)
    prefixes = windows[offsets[:-1]] << (64 - 8 * np.minimum(sizes, 8))
    suffixes = windows[offsets[1:] - 8] * (sizes > 8)
    return (combine_hashes(prefixes, suffixes) >> (64 - _SLOT_BITS)).view(np.int64)


def _batch_words(words: pa.StringArray) -> Iterator[list[str]]:
    strings = words.to_numpy(zero_copy_only=False).tolist()
    return (
        strings[chunk]
        for chunk in chunk_by_size(np.asarray(pc.binary_length(words)), _CALL_BYTES)
    )


def _separator_id(config: dict) -> int | None:
    """Return the separator's id, or None if joining plain words with it would change their ids."""
    vocabulary = config["model"]["vocab"]
    is_safe = (
        [token for token in vocabulary if _SEPARATOR_TOKEN in token]
        == [_SEPARATOR_TOKEN]
        and not config["model"].get("ignore_merges")
        and not any(token["content"].isalpha() for token in config["added_tokens"])
    )
    return vocabulary[_SEPARATOR_TOKEN] if is_safe else None


def _respects_word_boundaries(config: dict) -> bool:
    """Check for a plain byte-level BPE tokenizer whose added tokens cannot span word boundaries."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or space in token["content"]
            for token in config["added_tokens"]
            for space in " \n"
        )
    )


def _token_bytes(config: dict) -> np.ndarray:
    """Return token byte lengths, indexed by id. The vocabulary uses one character per byte."""
    sizes = {
        token_id: len(token) for token, token_id in config["model"]["vocab"].items()
    }
    sizes |= {
        token["id"]: len(token["content"].encode()) for token in config["added_tokens"]
    }
    table = np.zeros(max(sizes) + 1, np.int64)
    table[list(sizes)] = list(sizes.values())
    return table


def _word_boundary_tables(config: dict) -> tuple[bytes, bytes]:
    """Build bit-flag lookup tables for the bytes before and after a word boundary.

    A boundary is guaranteed when adjacent bytes share a flag: a visible character followed by a
    space or newline, or a letter followed by punctuation that is not part of any added token.
    """
    reserved = "".join(token["content"] for token in config["added_tokens"])
    may_end, may_follow = np.zeros((2, 256), np.uint8)
    may_end[
        list({*range(0x21, 0x7F), *range(0x80, 0xC0)} - _UNICODE_SPACE_LAST_BYTES)
    ] = _BEFORE_SPACE
    may_follow[list(b" \n")] = _BEFORE_SPACE
    may_end[list(string.ascii_letters.encode())] |= _BEFORE_MARK
    may_follow[[ord(char) for char in string.punctuation if char not in reserved]] = (
        _BEFORE_MARK
    )
    return may_end.tobytes(), may_follow.tobytes()
