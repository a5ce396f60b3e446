"""A trigram index for finding the candidate documents that could match a regular expression.

A match must contain certain literal strings, and therefore all their trigrams (Cox, "Regular
Expression Matching with a Trigram Index", 2012). The index and its queries are lowercased, so one
index serves both case-sensitive and case-insensitive patterns. Documents are processed with
built-in Spark functions only.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of literal strings that a subpattern is expanded into.
MAX_SPELLINGS = 16

# A posting is a bitmap of the documents containing a trigram, within a block of 64 consecutive ids.
_BLOCK_BITS = 6
_BLOCK_SIZE = 1 << _BLOCK_BITS


@dataclass(frozen=True)
class Query:
    """A Boolean AND or OR over terms, each of which is a trigram or a nested query."""

    needs_all: bool
    terms: tuple["Query | str", ...]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )

    def documents(self, postings: Column) -> Column:
        """Return the bitmap of matching documents, given a map from trigram to bitmap."""
        bitmaps = (
            (
                F.coalesce(postings[t], F.lit(0))
                if isinstance(t, str)
                else t.documents(postings)
            )
            for t in self.terms
        )
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


ANY_TEXT = Query(True, ())


def trigram_query(pattern: str) -> Query:
    """Build the query that every match must satisfy, or ``ANY_TEXT`` if no trigram is required.

    This uses Python's regex parser, so the pattern must have the same semantics in Java and Python.
    """
    return _required_trigrams(*_analyze_sequence(syntax.parse(pattern)))


def build_index(texts: DataFrame) -> DataFrame:
    """Build (trigram, block, documents) postings from a (doc_id, text) table.

    Persist the index to reuse it across scans. If it is queried directly instead, Spark pushes the
    trigram filter down below the aggregation and builds only the postings that the queries need.
    """
    df = texts.select("doc_id", F.lower("text").cast("binary").alias("data"))
    last_pos = F.length("data") - 2
    exploded = df.select(
        "*", F.explode(F.when(last_pos > 0, F.sequence(F.lit(1), last_pos))).alias("at")
    )
    bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), _offset_in_block(F.col("doc_id"))
    )
    trigram = F.substring("data", F.col("at"), 3).alias("trigram")
    postings = exploded.groupBy(
        trigram, F.shiftright("doc_id", _BLOCK_BITS).alias("block")
    )
    return postings.agg(F.bit_or(bit).alias("documents"))


def find_candidates(index: DataFrame, queries: Sequence[Query]) -> DataFrame:
    """Return each ``doc_id`` that matches any query, with a ``satisfies`` flag per query.

    Every query must contain a trigram, because texts without trigrams are not indexed.
    """
    trigrams = sorted(set().union(*(query.trigrams() for query in queries)))
    trigram = F.col("trigram").cast("string")
    postings = F.map_from_entries(F.collect_list(F.struct(trigram, "documents")))
    blocks = (
        index.filter(trigram.isin(trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
    )
    bitmaps = F.array(*(query.documents(F.col("postings")) for query in queries))
    block_start = F.shiftleft("block", _BLOCK_BITS)
    doc_ids = F.explode(F.sequence(block_start, block_start + (_BLOCK_SIZE - 1))).alias(
        "doc_id"
    )
    exploded = blocks.select("block", bitmaps.alias("bitmaps")).select(
        doc_ids, "bitmaps"
    )
    satisfies = F.transform(
        "bitmaps", lambda b: F.getbit(b, _offset_in_block(F.col("doc_id"))) == 1
    )
    return exploded.select("doc_id", satisfies.alias("satisfies")).filter(
        F.array_max("satisfies")
    )


def _offset_in_block(doc_id: Column) -> Column:
    return doc_id.bitwiseAND(_BLOCK_SIZE - 1).cast("int")


# Analysis result for a subpattern: the exact set of strings it matches, or else (None, query).
_RegexInfo = tuple[set[str] | None, Query]


def _all_of(queries: Iterable[Query]) -> Query:
    terms = (
        term
        for query in queries
        for term in (query.terms if query.needs_all else (query,))
    )
    return Query(True, tuple(dict.fromkeys(terms)))


def _any_of(queries: Iterable[Query]) -> Query:
    branches = tuple(dict.fromkeys(queries))
    if ANY_TEXT in branches:
        return ANY_TEXT
    return branches[0] if len(branches) == 1 else Query(False, branches)


def _required_trigrams(literals: set[str] | None, query: Query = ANY_TEXT) -> Query:
    if literals is None:
        return query
    groups = (
        tuple(text[i : i + 3] for i in range(len(text) - 2))
        for text in sorted(literals)
    )
    return _any_of(Query(True, trigrams) for trigrams in groups)


def _analyze_sequence(nodes: Iterable[tuple]) -> _RegexInfo:
    """Greedily expand consecutive nodes into runs of literals. A match must contain every run."""
    run, required = {""}, []
    for opcode, operand in nodes:
        literals, query = _analyze_node(opcode, operand)
        if literals is not None and len(run) * len(literals) <= MAX_SPELLINGS:
            run = {prefix + suffix for prefix in run for suffix in literals}
        else:
            required += [_required_trigrams(run), query]
            run = literals or {""}
    return (
        (None, _all_of([*required, _required_trigrams(run)]))
        if required
        else (run, ANY_TEXT)
    )


def _analyze_node(opcode: object, operand: object) -> _RegexInfo:
    match opcode:
        case syntax.LITERAL:
            return _analyze_char_class([(opcode, operand)])
        case syntax.IN:
            return _analyze_char_class(operand)
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}, ANY_TEXT
        case syntax.SUBPATTERN:
            return _analyze_sequence(operand[-1])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in operand[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = operand
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([({""}, ANY_TEXT), _analyze_sequence(body)])
            # Repetitions beyond the third add no new trigrams.
            return None, _required_trigrams(
                *_analyze_sequence(list(body) * min(min_repeats, 3))
            )
    return None, ANY_TEXT


def _analyze_alternation(branches: list[_RegexInfo]) -> _RegexInfo:
    if all(literals is not None for literals, _ in branches):
        return set().union(*(literals for literals, _ in branches)), ANY_TEXT
    return None, _any_of(_required_trigrams(*branch) for branch in branches)


def _analyze_char_class(members: list[tuple]) -> _RegexInfo:
    """Expand a small ASCII character class into its lowercased characters."""
    chars = set()
    for opcode, operand in members:
        if opcode not in (syntax.LITERAL, syntax.RANGE):
            return None, ANY_TEXT
        first, last = operand if opcode is syntax.RANGE else (operand, operand)
        if last > 0x7F:
            return None, ANY_TEXT
        chars |= {chr(code).lower() for code in range(first, last + 1)}
    return (chars if len(chars) <= MAX_SPELLINGS else None), ANY_TEXT
