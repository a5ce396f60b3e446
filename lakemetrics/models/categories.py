"""Predict categories for uncategorised loans from their amount, term and interest rate.

The classifier takes a plurality vote among similar loans. Loans are binned into a grid that is
logarithmic in each feature, and each loan is assigned the most frequent category in the smallest
enclosing cell with enough training records. Training is a single count aggregation and supports
any number of categories.
"""

import logging
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions.text import normalize_case
from lakemetrics.operators.joins import join_null_safe
from lakemetrics.sources import datasets
from lakemetrics.sources.scratch import materialize

log = logging.getLogger(__name__)

# Finest cell widths, in natural log units. Interest rate is the most discriminative feature.
CELL_WIDTHS = {"amount": 0.2, "term_months": 0.1, "interest_rate": 0.05}
# Cell index of the value 1. Large enough that no double maps to an index of the opposite sign.
UNIT_CELL_INDEX = 1 << 20
# Cells double in width at each level. At the last level, one cell holds all records.
LEVELS = 6
MIN_CELL_SAMPLES = 8

FEATURES = list(CELL_WIDTHS)


@dataclass(frozen=True)
class CategorySuggestions:
    """Category predictions and their accuracy on the labelled held-out records."""

    predictions: DataFrame
    held_out_accuracy: float | None


def suggest_categories(extract: DataFrame) -> CategorySuggestions:
    """Predict a category and confidence for each uncategorised or held-out record.

    Records whose ``loan_id`` ends in 0 are held out from training to measure accuracy.
    """
    records = extract.select(
        "loan_id",
        F.nullif(normalize_case(F.col("loan_category")), F.lit("")).alias(
            "known_category"
        ),
        *(_finest_cell(name).alias(name) for name in FEATURES),
    )
    is_held_out = F.coalesce(F.col("loan_id").endswith("0"), F.lit(False))
    needs_prediction = is_held_out | F.isnull("known_category")

    votes = _count_votes(records.filter(~needs_prediction))
    to_predict = materialize(records.filter(needs_prediction))
    cell_predictions = materialize(
        _predict_cells(to_predict.select(FEATURES).distinct(), votes)
    )
    predictions = join_null_safe(to_predict, cell_predictions, FEATURES, "left").drop(
        *FEATURES
    )

    is_correct = F.col("predicted_category") == F.col("known_category")
    accuracy = predictions.agg(F.avg(is_correct.cast("int"))).first()[0]
    log.info("held-out accuracy of the category model: %s", accuracy)
    return CategorySuggestions(predictions, accuracy)


def _finest_cell(feature: str) -> Column:
    """Bin a feature on a signed log scale. Zero has its own cell; non-finite values become null."""
    value = F.col(feature).try_cast("double")
    cell = UNIT_CELL_INDEX + F.floor(F.log(F.abs(value)) / CELL_WIDTHS[feature])
    signed_cell = F.when(value > 0, cell).when(value < 0, -cell).otherwise(0)
    return F.when(F.abs(value) < math.inf, signed_cell)


def _explode_levels(cells: DataFrame) -> DataFrame:
    """Explode each finest cell into one row per ``level``, holding its enclosing cell."""
    level = F.col("level")
    parents = {
        name: F.when(level < LEVELS, F.floor(F.col(name) / 2**level))
        for name in FEATURES
    }
    levels = F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))
    return cells.withColumn("level", levels).withColumns(parents)


def _count_votes(train_df: DataFrame) -> DataFrame:
    """Compute each cell's sample count (``voters``) and most frequent category (``winner``).

    Ties are broken in favour of the label that sorts last.
    """
    counts = train_df.groupBy(*FEATURES, "known_category").count()
    # Also count each record with its features nulled out, to support records with missing values.
    for name in FEATURES:
        counts = counts.withColumn(
            name, F.explode(F.array_distinct(F.array(name, F.lit(None))))
        )
    return (
        _explode_levels(counts)
        .groupBy("level", *FEATURES, "known_category")
        .agg(F.sum("count").alias("votes"))
        .groupBy("level", *FEATURES)
        .agg(
            F.sum("votes").alias("voters"),
            F.max(F.struct("votes", "known_category")).alias("winner"),
        )
    )


def _predict_cells(cells: DataFrame, votes: DataFrame) -> DataFrame:
    """Predict a category for each finest cell, using the lowest level with enough samples."""
    levels = _explode_levels(cells.withColumn("finest", F.struct(FEATURES)))
    # Smooth by adding 1 to the denominator, so small unanimous cells do not get full confidence.
    prediction = F.struct(
        F.col("winner.known_category").alias("predicted_category"),
        (F.col("winner.votes") / (F.col("voters") + 1)).alias("confidence"),
    )
    return (
        join_null_safe(levels, votes, ["level", *FEATURES])
        .filter((F.col("voters") >= MIN_CELL_SAMPLES) | (F.col("level") == LEVELS))
        .groupBy("finest")
        .agg(F.min_by(prediction, "level").alias("verdict"))
        .select("finest.*", "verdict.*")
    )


def missing_category_prediction_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each uncategorised or held-out record in the loan extract."""
    return suggest_categories(datasets.loan_extract(spark, data_dir)).predictions
