"""Link words at edit distance one without pairwise comparison.

An edit inserts, deletes or replaces a code point. Two distinct words are one edit apart if and only
if they share a single-wildcard pattern: HOME, HOSE and HOE all match HO_E. A word of n code points
has 2n + 1 patterns, since the wildcard can replace a character or be inserted at any position.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_LENGTH = 1024


def word_id(word: Column) -> Column:
    """Return a word's SHA-256 digest, a fixed-size ID that keeps long words cheap to shuffle."""
    return F.unhex(F.sha2(word, 256))


def build_one_edit_edges(
    words: DataFrame, chunk_length: int = CHUNK_LENGTH
) -> DataFrame:
    """Build ``word_id`` edges connecting words one edit apart in a single-column DataFrame.

    Each word links to only one anchor word per pattern, so the edge count is linear in the total
    text length. The alphabet size bounds the number of words that share a pattern.
    """
    patterns = _build_wildcard_patterns(words.toDF("word").distinct(), chunk_length)
    anchor = F.min("id").over(Window.partitionBy("gap", "letters"))
    return patterns.select("id", anchor.alias("anchor"))


def _build_wildcard_patterns(words: DataFrame, chunk_length: int) -> DataFrame:
    """Return each word's patterns: wildcard position (``gap``) and hash of the rest (``letters``).

    Rehashing the whole word for each position would be quadratic in its length. Instead, the word
    is split into chunks, and the text outside a chunk is hashed once for all positions inside it.
    """
    word = F.col("word")
    start = F.col("start")
    width = F.col("gap_width")
    last_gap = F.length(word) - width
    chunks = (
        words.withColumn("id", word_id(word))
        .withColumn("gap_width", F.explode(F.lit([0, 1])))
        .filter(last_gap >= 0)
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_gap, F.lit(chunk_length)))
        )
        .select(
            "id",
            start,
            width,
            F.sequence(start, F.least(start + chunk_length - 1, last_gap)).alias(
                "gaps"
            ),
            F.substring(word, start + 1, width + chunk_length).alias("piece"),
            F.sha2(_remove_substring(word, start, width + chunk_length), 256).alias(
                "outside"
            ),
        )
    )
    letters = F.concat(
        "outside", _remove_substring(F.col("piece"), F.col("gap") - start, width)
    )
    gaps = chunks.withColumn("gap", F.explode("gaps"))
    return gaps.select("id", "gap", word_id(letters).alias("letters"))


def _remove_substring(text: Column, index: Column, length: Column) -> Column:
    """Remove ``length`` code points from the text, starting at a zero-based index."""
    return F.overlay(text, F.lit(""), index + 1, length)
