"""Model the odds of a positive review from a customer's spend and returns."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.models.features import log_spend
from lakemetrics.models.logistic import fit_logistic, outcome_counts
from lakemetrics.operators.behavior import buyer_totals
from lakemetrics.sources import datasets
from lakemetrics.sources.scratch import materialize

EFFECTS_SCHEMA = "term string, coefficient double, examples bigint"


def review_sentiment_effects(
    purchases: DataFrame, reviews: DataFrame, penalty: float = 0.00005
) -> DataFrame:
    """Fit a logistic regression of review sentiment on the reviewer's log spend and return rate.

    Returns one row per term, or no rows unless both classes are present. A customer's reviews all
    share the same features, so the model is fitted on one weighted row per customer.
    """
    features = {
        "log_spend": log_spend(),
        "return_share": F.col("return_lines") / F.col("purchase_lines"),
    }
    training_df = materialize(
        buyer_totals(purchases, reviews)
        .filter(F.col("review_verdicts") > 0)
        .select(
            F.col("review_verdicts").alias("trials"),
            F.col("review_score").alias("successes"),
            *(expr.alias(name) for name, expr in features.items()),
        )
    )
    successes, trials = outcome_counts(training_df)
    terms = {}
    if 0 < successes < trials:
        model = fit_logistic(training_df, list(features), penalty)
        terms = {"intercept": model.intercept, **model.coefficients}
    effects = pa.table(
        {
            "term": [*terms],
            "coefficient": [*terms.values()],
            "examples": [trials] * len(terms),
        }
    )
    return purchases.sparkSession.createDataFrame(effects, EFFECTS_SCHEMA)


def review_sentiment_effects_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fitted effects of spend and returns on the odds of a positive review."""
    return review_sentiment_effects(
        datasets.purchases(spark, data_dir), datasets.reviews(spark, data_dir)
    )
