"""Credential detection and redaction using only built-in Spark functions.

The trigram index (see ``trigrams``) selects each rule's candidate documents, and the rule's pattern
runs only on those. A rule without a required trigram runs on every document.
"""

import re
from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemetrics.llm import corpus
from lakemetrics.llm.trigrams import (
    ANY_TEXT,
    build_index,
    find_candidates,
    trigram_query,
)
from lakemetrics.sources.scratch import materialize


@dataclass(frozen=True)
class Rule:
    """Detects one kind of secret as the leftmost non-overlapping matches of a regex.

    A match is then dropped if its ``group`` has fewer than ``min_length`` characters. The pattern
    must behave the same in Java and Python, and must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0

    def __post_init__(self) -> None:
        if re.search(self.pattern, ""):
            raise ValueError(f"the pattern for {self.kind} matches the empty string")


# Values assigned to sensitive key names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"(?i)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Credentials identified by their documented format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\r\n]*-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("repository_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]+:[^\s/@]+@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES

# A fixed-width encoding allows random access by character offset.
_FIXED_WIDTH, _BYTES_PER_CHARACTER = "UTF-32", 4


def find_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return (doc_id, spans) per document, optionally using a prebuilt ``index`` of ``docs``.

    A span has a ``start`` and an exclusive ``end`` in code points, its ``kind``, and the position
    of its ``rule`` in the list. Spans are ordered by start and then by rule.

    Null text is treated as empty, and text is never truncated. Rows with a null id are dropped,
    the rest are deduplicated (see ``deduplicate_by_id``), and other columns are ignored. Empty
    input gives an empty result.
    """
    texts = corpus.select_id_and_text(corpus.deduplicate_by_id(docs))
    doc_spans = texts.select("doc_id").join(
        _find_spans(texts, rules, index), "doc_id", "left"
    )
    return doc_spans.withColumn("spans", F.coalesce("spans", F.array()))


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    mask: str = "[REDACTED]",
    length_column: str | None = None,
) -> DataFrame:
    """Replace secrets with ``mask``, merging overlapping spans and keeping all columns.

    If ``length_column`` exists, it is set to the new text length on redacted rows. Rows without
    secrets are unchanged, even if their text is null. Ids are handled as in ``find_secrets``.
    """
    docs = corpus.deduplicate_by_id(docs)
    doc_spans = materialize(_find_spans(corpus.select_id_and_text(docs), rules, None))
    joined = docs.select("doc_id", F.struct("*").alias("row")).join(
        doc_spans, "doc_id", "left"
    )
    row, spans = F.col("row"), F.col("spans")
    masked = F.when(spans.isNotNull(), _mask_spans(row["text"], spans, mask)).alias(
        "masked"
    )
    updates = {"text": F.col("masked"), length_column: F.length("masked")}
    values = (
        F.coalesce(updates[c], row[c]) if c in updates else row[c] for c in docs.columns
    )
    return joined.select(row, masked).select(*values).toDF(*docs.columns)


def secret_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document counts and a digest of base rule matches, plus a list of all spans."""
    doc_spans = find_secrets(corpus.read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    return doc_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def _find_spans(
    texts: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    """Return (doc_id, spans) for documents with at least one secret."""
    if not rules:
        raise ValueError("at least one rule is needed")
    queries = {
        rule: query
        for rule in rules
        if (query := trigram_query(rule.pattern)) != ANY_TEXT
    }
    if queries:
        index = build_index(texts) if index is None else index
        texts = corpus.join_by_id(
            texts, find_candidates(index, list(queries.values())), "left"
        )
    is_candidate = {rule: F.col("satisfies")[i] for i, rule in enumerate(queries)}
    rule_matches = F.array(
        *(_matches(rule, is_candidate.get(rule, F.lit(True))) for rule in rules)
    )
    by_rule = texts.select(
        "doc_id", F.posexplode(rule_matches).alias("rule", "matches")
    )
    matches = by_rule.select(
        "doc_id", "rule", F.posexplode("matches").alias("number", "match")
    )

    # A match's end offset is the running total of gap and match lengths.
    match = F.col("match")
    window = Window.partitionBy("doc_id", "rule").orderBy("number")
    with_offsets = matches.withColumn(
        "end", F.sum(match["gap"] + match["length"]).over(window)
    )
    span = F.struct(
        (F.col("end") - match["length"]).alias("start"),
        "rule",
        "end",
        F.array(*(F.lit(rule.kind) for rule in rules))[F.col("rule")].alias("kind"),
    )
    spans = F.sort_array(F.collect_list(span)).alias("spans")
    return with_offsets.filter(match["passes"]).groupBy("doc_id").agg(spans)


def _matches(rule: Rule, is_candidate: Column) -> Column:
    """Return matches in order, each with its preceding ``gap``, ``length`` and ``passes`` flag."""

    def get_lengths(strings: Column) -> Column:
        return F.transform(strings, lambda string: F.length(string))

    pattern = F.lit(rule.pattern)
    group_lengths = get_lengths(F.regexp_extract_all("text", pattern, rule.group))
    match_info = F.arrays_zip(
        get_lengths(F.split("text", pattern)).alias("gap"),
        get_lengths(F.regexp_extract_all("text", pattern, 0)).alias("length"),
        F.transform(group_lengths, lambda length: length >= rule.min_length).alias(
            "passes"
        ),
    )
    without_last_gap = F.filter(match_info, lambda match: match["length"].isNotNull())
    return F.when(is_candidate, F.when(F.rlike("text", pattern), without_last_gap))


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Concatenate the text segments outside the spans, using the mask as the separator.

    With starts and ends sorted separately, text is unmasked exactly where the i-th end comes
    before the next start, regardless of how the spans overlap.
    """
    segments = F.arrays_zip(
        F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("bigint")).alias(
            "start"
        ),
        F.array_append(spans["start"], F.length(text).cast("bigint")).alias("end"),
    )
    unmasked = F.filter(segments, lambda segment: segment["start"] <= segment["end"])

    def extract_segment(encoded: Column, segment: Column) -> Column:
        start, end = (
            (segment[key] * _BYTES_PER_CHARACTER).cast("int")
            for key in ("start", "end")
        )
        with_bom = F.concat(
            F.lit(BOM_UTF32_BE), F.substring(encoded, start + 1, end - start)
        )
        return F.decode(with_bom, _FIXED_WIDTH)

    # Passing the encoded text through a one-element array encodes it once, not once per segment.
    parts = F.transform(
        F.array(F.encode(text, _FIXED_WIDTH)),
        lambda encoded: F.transform(
            unmasked, lambda segment: extract_segment(encoded, segment)
        ),
    )
    return F.array_join(parts[0], mask)
