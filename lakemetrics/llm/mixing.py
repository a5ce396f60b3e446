"""Mix sources to target weights using balanced sampling (the cube method).

A source sampled at rate r includes each document floor(r) times, plus once more with probability
r - floor(r). The cube method (Deville and Tillé, 2004) resolves these inclusion probabilities while
preserving each source's word and document totals. In the *flight phase*, the probabilities follow a
random walk in the null space of both constraints until they reach 0 or 1. At most two per source
remain fractional, and the *landing phase* rounds those.

The flight phase starts in small groups, whose undecided documents are then pooled (Chauvet, 2009).
This distributes a source of any size across many tasks.
"""

from collections.abc import Mapping, Sequence
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.llm import corpus
from lakemetrics.llm.words import WORD_PATTERN
from lakemetrics.operators.joins import join_null_safe
from lakemetrics.operators.positions import with_row_number
from lakemetrics.sources.scratch import materialize

DOCUMENTS_PER_FLIGHT = 1_000
# Assigned cyclically to the sources in name order, unless the caller provides weights.
DEFAULT_WEIGHTS = (5, 2, 1)

Weights = Mapping[str | None, float] | Sequence[float]

_N_CONSTRAINTS = 2
_UNITS_SCHEMA = "doc_id bigint, stratum bigint, flight bigint, size bigint, draw bigint, chance double"


def mix_sources(
    docs: DataFrame,
    weights: Weights = DEFAULT_WEIGHTS,
    share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    documents_per_flight: int = DOCUMENTS_PER_FLIGHT,
) -> DataFrame:
    """Return one (doc_id, size, source_size, target, taken, copies, source) row per document.

    Sizes are word counts. A budget of ``share`` times the total word count is allocated to sources
    by weight. Each target is capped at ``max_repeats`` times the source size, and the excess is
    redistributed by weight. ``weights`` is a mapping from source to weight (0 if absent), or a
    sequence cycled over the sources in code point order, nulls last. Each document is sampled
    ``copies`` times, contributing ``taken`` words. A source deviates from its target by at most half
    its longest document. The result is deterministic for a given seed and input, regardless of row
    order or partitioning.

    Null is treated as a separate source, null text has size 0, and text is never truncated. Rows
    with a null id are dropped, rows are deduplicated by id (see ``deduplicate_by_id``), other
    columns are ignored, and empty input returns an empty result.
    """
    if share < 0 or max_repeats < 1 or documents_per_flight < 2 * _N_CONSTRAINTS:
        raise ValueError(
            "share must be 0 or more, max_repeats 1 and documents_per_flight 4"
        )
    size = (
        F.regexp_count(corpus.text_or_empty(), F.lit(WORD_PATTERN))
        .cast("bigint")
        .alias("size")
    )
    columns = F.col("doc_id").cast("bigint"), F.col("source").cast("string"), size
    doc_sizes = materialize(corpus.deduplicate_by_id(docs).select(*columns))
    sources = materialize(
        _with_targets(_weighted_sources(doc_sizes, weights), share, max_repeats)
    )

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    doc_rates = join_null_safe(doc_sizes, sources, ["source"]).withColumn(
        "whole", F.floor(rate)
    )
    doc_hash = F.xxhash64(F.lit(seed), "doc_id")
    n_flights = F.ceil(F.col("n_docs") / documents_per_flight)
    units = doc_rates.select(
        "doc_id",
        "stratum",
        F.pmod(doc_hash, n_flights).alias("flight"),
        "size",
        doc_hash.alias("draw"),
        (rate - F.col("whole")).alias("chance"),
    )
    max_flights = sources.agg(F.max(n_flights)).first()[0] or 1
    sampled_ids = _balanced_sample(
        units, max_flights, documents_per_flight // _N_CONSTRAINTS
    )

    copies = F.col("whole") + F.coalesce("extra", F.lit(0))
    return doc_rates.join(
        sampled_ids.withColumn("extra", F.lit(1)), "doc_id", "left"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
    )


def apply_mix(docs: DataFrame, mix: DataFrame) -> DataFrame:
    """Repeat each document by its ``copies`` count from ``mix_sources``, keeping all columns."""
    doc_ids = mix.select(
        F.explode(F.array_repeat("doc_id", F.col("copies").cast("int")))
    )
    return corpus.join_by_id(corpus.deduplicate_by_id(docs), doc_ids.toDF("doc_id")).to(
        docs.schema
    )


def source_mix_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document sample counts for a corpus-sized mix with weights 5, 2 and 1."""
    return mix_sources(corpus.read_table(spark, data_dir, "documents"))


def run_flight_phase(
    probs: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Move all but at most two inclusion probabilities to 0 or 1.

    Preserves their sum, size-weighted sum and expected values. Each step moves forward or backward
    along one direction until a probability reaches 0 or 1. The largest unit moves the most, so that
    small units are left for the landing phase where possible.
    """
    probs = probs.copy()
    while len(undecided := np.flatnonzero((probs > 0) & (probs < 1))) > _N_CONSTRAINTS:
        current = probs[undecided]
        direction = _null_direction(sizes[undecided])
        with np.errstate(divide="ignore"):
            forward = (
                np.where(direction > 0, 1 - current, current) / np.abs(direction)
            ).min()
            backward = (
                np.where(direction > 0, current, 1 - current) / np.abs(direction)
            ).min()
        step = forward if rng.random() < backward / (forward + backward) else -backward
        updated = current + step * direction
        probs[undecided] = np.where(
            np.abs(updated - updated.round()) < 1e-12, updated.round(), updated
        )
    return probs


def run_landing_phase(probs: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Round the remaining probabilities, minimizing word imbalance and then document imbalance."""
    undecided = np.flatnonzero((probs > 0) & (probs < 1))

    def imbalance(outcome: tuple[int, ...]) -> tuple[float, float]:
        delta = np.array(outcome) - probs[undecided]
        return abs(delta @ sizes[undecided]), abs(delta.sum())

    rounded = probs.copy()
    rounded[undecided] = min(product((0, 1), repeat=len(undecided)), key=imbalance)
    return rounded


def _null_direction(sizes: np.ndarray) -> np.ndarray:
    """Return the minimum-norm direction that raises the largest unit by 1 and keeps both totals."""
    largest = sizes.argmax()
    other_sizes = np.delete(sizes, largest)
    centred = other_sizes - other_sizes.mean()
    if not centred.any():
        # Equal-sized units cannot offset a larger one, so shift probability between two of them.
        centred[:2] = 1, -1
        return np.insert(centred, largest, 0)
    slope = (sizes[largest] - other_sizes.mean()) / (centred @ centred)
    return np.insert(-1 / len(other_sizes) - slope * centred, largest, 1)


def _weighted_sources(doc_sizes: DataFrame, weights: Weights) -> DataFrame:
    """Return each source's totals, weight and ``stratum`` (its 1-based rank by name)."""
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError("weights must be given, and none may be negative")
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("n_docs")
    )
    with_null_flag = totals.withColumn("unnamed", F.col("source").isNull())
    sources = with_row_number(with_null_flag, ["unnamed", "source"], "stratum")
    if isinstance(weights, Mapping):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = doc_sizes.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )
        return join_null_safe(sources, weights_df, ["source"], "left").fillna(
            {"weight": 0.0}
        )
    cycle = F.array(*(F.lit(float(weight)) for weight in values))
    return sources.withColumn(
        "weight", cycle[((F.col("stratum") - 1) % len(values)).cast("int")]
    )


def _with_targets(sources: DataFrame, share: float, max_repeats: int) -> DataFrame:
    """Add ``target`` word counts by water-filling, so that uncapped sources absorb the excess."""
    size = F.col("source_size")
    weight = F.col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > size * max_repeats
        remaining_words, uncapped_weight = sources.agg(
            F.sum(size) * share
            - F.sum(F.when(is_capped, size).otherwise(0)) * max_repeats,
            # Sum as decimal so that the result does not depend on row order.
            F.sum(F.when(~is_capped, weight).cast("decimal(38, 18)")),
        ).first()
        if not uncapped_weight or remaining_words / float(uncapped_weight) <= level:
            return sources.withColumn(
                "target", F.least(weight * level, size * float(max_repeats))
            )
        level = remaining_words / float(uncapped_weight)


def _balanced_sample(units: DataFrame, n_flights: int, fan_in: int) -> DataFrame:
    """Sample ids by the cube method. Each level pools the undecided units of ``fan_in`` flights."""
    prob = F.col("chance")
    sampled_ids = units.select("doc_id").limit(0)
    while True:
        groups = units.filter((prob > 0) & (prob < 1)).groupBy("stratum", "flight")
        updated = materialize(
            groups.applyInArrow(_make_flight_task(lands=n_flights == 1), _UNITS_SCHEMA)
        )
        sampled_ids = sampled_ids.union(updated.filter(prob == 1).select("doc_id"))
        if n_flights == 1:
            return sampled_ids
        n_flights = -(-n_flights // fan_in)
        units = updated.withColumns(
            {"flight": F.floor(F.col("flight") / fan_in), "draw": F.xxhash64("draw")}
        )


def _make_flight_task(lands: bool):
    def sample_group(units: pa.Table) -> pa.Table:
        units = units.sort_by([("draw", "ascending"), ("doc_id", "ascending")])
        rng = np.random.default_rng(abs(units["draw"][0].as_py()))
        sizes = np.asarray(units["size"], float)
        probs = run_flight_phase(np.asarray(units["chance"]), sizes, rng)
        updated_probs = run_landing_phase(probs, sizes) if lands else probs
        return units.drop_columns("chance").append_column(
            "chance", pa.array(updated_probs)
        )

    return sample_group
