"""Customer features shared by several models, as column expressions over aggregated activity."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def log_spend() -> Column:
    """Return ln(1 + spend), treating negative or null spend as 0."""
    return F.log1p(F.greatest(F.col("spend").cast("double"), F.lit(0.0)))


def sentiment() -> Column:
    """Return the fraction of positive reviews, with Laplace smoothing towards 0.5."""
    return (F.col("review_score") + 1) / (F.col("review_count") + 2)
