"""Small test corpora. All text and credentials are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string, source string"

# Column names that the operators use internally.
INTERNAL_COLUMN_NAMES = (
    *(
        "block",
        "chance",
        "component_id",
        "copies",
        "count",
        "first",
        "held_out",
        "ids",
        "kept",
    ),
    *(
        "label",
        "length",
        "masked",
        "n_words",
        "offset",
        "part",
        "position",
        "rank",
        "row",
        "score",
    ),
    *("size", "spans", "start", "target", "tile", "weight", "words", "a.b"),
)


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate sentences of random words, deterministically for a given seed."""
    rng = random.Random(seed)
    syllables = ("ba", "ko", "mi", "ne", "ru", "sa", "té", "vo", "wu", "zi")
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    words = (
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
    return " ".join(word + rng.choice([""] * 9 + [",", ".", ".\n"]) for word in words)


def replace_words(text: str, *positions: int, prefix: str = "x") -> str:
    """Replace the words at the given positions with numbered placeholders."""
    return " ".join(
        f"{prefix}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def documents(spark: SparkSession, texts: Iterable[str | None] | dict) -> DataFrame:
    """Build a three-partition documents DataFrame. IDs are the dict keys, or sequential from 0."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return make_df(
        spark, DOCUMENTS_SCHEMA, [(*row, "web") for row in id_text_pairs]
    ).repartition(3)


def with_internal_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("extra").alias(name) for name in INTERNAL_COLUMN_NAMES)
    )


_PLAIN = generate_text(1, 120)
_LONG = generate_text(2, 150_000)

# Expected text per doc_id after dropping null IDs and deduplicating EDGE_CASE_ROWS.
EDGE_CASE_TEXTS = {
    -(2**63): _PLAIN,
    -3: None,
    0: "",
    1: " \t\n\x0b\x0c\r ",
    2: "one",
    3: "ONE",
    4: "four words are few",
    5: _PLAIN,
    6: replace_words(_PLAIN, 119).upper().replace("É", "é"),
    7: "no\xa0break\x1cand\x85wide\u3000spaces İ ß 📎 \x00 中文。<|endoftext|>  it's\r\n"
    * 4,
    63: _LONG + ' 📎 Token = "0123456789abcdef0123" ' + _PLAIN,
    64: "w" * 50_000,
    65: "the greater of two texts",
    2**63 - 1: f"{generate_text(3, 40)}\n{_PLAIN}",
}
EDGE_CASE_ROWS = [
    *(
        (doc_id, text, (None, "", "web")[doc_id % 3])
        for doc_id, text in EDGE_CASE_TEXTS.items()
    ),
    (5, _PLAIN, "web"),
    (65, "a lesser text", "web"),
    (65, None, None),
    (None, _PLAIN, "web"),
    (None, None, None),
]
