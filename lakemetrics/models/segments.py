"""Cluster buyers into behaviour segments with k-means."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions.money import as_spend
from lakemetrics.models.features import log_spend, sentiment
from lakemetrics.operators.behavior import build_activity, sum_activity
from lakemetrics.sources import datasets
from lakemetrics.sources.scratch import materialize

# The fit converges once no centroid moves by more than this many standard deviations.
TOLERANCE = 0.005
MAX_ITERATIONS = 100


def buyer_profiles(purchases: DataFrame, reviews: DataFrame) -> DataFrame:
    """Return each buyer's purchase day count, net spend and sentiment over reviews of any date."""
    daily_activity = sum_activity(
        build_activity(purchases, reviews).filter(F.isnotnull("customerid"))
    )
    return (
        daily_activity.groupBy("customerid")
        .agg(
            F.count_if(F.col("purchase_lines") > 0).cast("int").alias("active_days"),
            as_spend(F.sum("spend")).alias("spend"),
            F.sum("review_score").alias("review_score"),
            F.sum("review_count").alias("review_count"),
        )
        .filter(F.col("active_days") > 0)
        .select("customerid", "active_days", "spend", sentiment().alias("sentiment"))
    )


def customer_segments(
    purchases: DataFrame, reviews: DataFrame, num_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each buyer's profile and ``segment``, clustered by activity, spend and sentiment.

    Segments are numbered from 0 in ascending order of activity.
    """
    profiles = materialize(buyer_profiles(purchases, reviews))
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    features = _standardize(
        profiles, [F.log1p("active_days"), log_spend(), F.col("sentiment")]
    )
    points = profiles.withColumn("features", array_to_vector(F.array(features)))

    point_counts = profiles.groupBy(F.array(features).alias("point")).count()
    weighted_points = point_counts.withColumn(
        "features", array_to_vector(F.col("point"))
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
        weightCol="count",
    )
    # The block solver fails when there are fewer distinct points than features.
    model = kmeans.setSolver("row").fit(weighted_points)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    segment = segment_ids[F.col("prediction")].alias("segment")
    return model.transform(points).select(*profiles.columns, segment)


def _standardize(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance. Constant features become 0."""
    stats = (F.struct(F.avg(x), F.stddev_pop(x), F.min(x) < F.max(x)) for x in features)
    return [
        (feature - mean) / stddev if has_variance else F.lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(
            features, df.agg(*stats).first()
        )
    ]


def customer_segments_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each buyer to one of five behaviour segments."""
    return customer_segments(
        datasets.purchases(spark, data_dir), datasets.reviews(spark, data_dir)
    )
