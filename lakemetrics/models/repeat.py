"""Predict which customers will make a repeat purchase within a week."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions.dates import DateLike, as_date
from lakemetrics.models.features import log_spend, sentiment
from lakemetrics.models.logistic import fit_logistic, outcome_counts
from lakemetrics.operators.behavior import daily_customer_activity
from lakemetrics.sources import datasets
from lakemetrics.sources.scratch import materialize

log = logging.getLogger(__name__)

HORIZON_DAYS = 7
# A fixed lookback window keeps aggregate features comparable between training and scoring.
LOOKBACK_DAYS = 28
PENALTY = 0.001
# Round away floating-point noise caused by nondeterministic summation order across tasks.
PROBABILITY_DIGITS = 6

FEATURES = [
    "frequency",
    "recent_frequency",
    "absence",
    "log_spend",
    "log_reviews",
    "sentiment",
]


@dataclass(frozen=True)
class RepeatForecast:
    """Predictions with their actual outcomes, and the ROC AUC (``None`` if undefined)."""

    predictions: DataFrame
    area_under_roc: float | None


def predict_repeat_purchases(
    purchases: DataFrame, reviews: DataFrame, cutoff: DateLike
) -> RepeatForecast:
    """Predict each existing buyer's probability of buying in the week after ``cutoff``.

    The model is trained on features as of a week before the cutoff, with labels observed up to
    the cutoff. Later rows only supply the ``bought_again`` label used for evaluation.
    """
    cutoff_date = as_date(cutoff)
    daily_activity = materialize(daily_customer_activity(purchases, reviews))
    training_df = materialize(
        _customer_features_as_of(
            daily_activity, cutoff_date - timedelta(days=HORIZON_DAYS)
        ).withColumns(
            {"trials": F.lit(1), "successes": F.col("bought_again").cast("int")}
        )
    )
    successes, trials = outcome_counts(training_df)
    if 0 < successes < trials:
        probability = fit_logistic(training_df, FEATURES, PENALTY).probability()
    else:
        probability = F.lit((successes + 1) / (trials + 2))

    predictions = materialize(
        _customer_features_as_of(daily_activity, cutoff_date)
        .withColumn("probability", F.round(probability, PROBABILITY_DIGITS))
        .select("customerid", "probability", "bought_again")
    )
    auc = _area_under_roc(predictions)
    log.info("area under the ROC curve in the week after %s: %s", cutoff_date, auc)
    return RepeatForecast(predictions, auc)


def _customer_features_as_of(daily_activity: DataFrame, as_of_date: date) -> DataFrame:
    """Build features and next-week purchase labels for customers who bought by ``as_of_date``."""
    days_ago = F.datediff(F.lit(as_of_date), "insert_date")
    has_sale = F.col("sale_lines") > 0
    in_lookback = days_ago.between(0, LOOKBACK_DAYS - 1)

    def log_sale_days(in_period: Column) -> Column:
        return F.log1p(F.count_if(has_sale & in_period))

    sum_columns = ("spend", "review_count", "review_score")
    return (
        daily_activity.groupBy("customerid")
        .agg(
            log_sale_days(in_lookback).alias("frequency"),
            log_sale_days(days_ago.between(0, HORIZON_DAYS - 1)).alias(
                "recent_frequency"
            ),
            F.log1p(F.min(F.when(has_sale & (days_ago >= 0), days_ago))).alias(
                "absence"
            ),
            *(
                F.sum(F.when(in_lookback, F.col(name)).otherwise(0)).alias(name)
                for name in sum_columns
            ),
            F.bool_or(has_sale & days_ago.between(-HORIZON_DAYS, -1)).alias(
                "bought_again"
            ),
        )
        .filter(F.isnotnull("absence"))
        .withColumns(
            {
                "log_spend": log_spend(),
                "log_reviews": F.log1p("review_count"),
                "sentiment": sentiment(),
            }
        )
        .select("customerid", *FEATURES, "bought_again")
    )


def _area_under_roc(predictions: DataFrame) -> float | None:
    """Compute exact ROC AUC from counts per (probability, label); rounding limits cardinality."""
    label = F.col("bought_again").cast("double").alias("label")
    if predictions.select(label).distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", weightCol="count", numBins=0
    )
    return evaluator.evaluate(predictions.groupBy("probability", label).count())


def repeat_purchase_prediction_query(
    spark: SparkSession, data_dir: str, cutoff: DateLike = "2021-06-26"
) -> DataFrame:
    """Return each customer's purchase probability and outcome for the week after the cutoff."""
    purchases = datasets.purchases(spark, data_dir)
    reviews = datasets.reviews(spark, data_dir)
    return predict_repeat_purchases(purchases, reviews, cutoff).predictions
