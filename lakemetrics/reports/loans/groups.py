"""Clustering of category spellings and linked borrowers using connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakemetrics.functions.text import normalize_case
from lakemetrics.operators.components import connected_components
from lakemetrics.operators.spelling import build_one_edit_edges, word_id
from lakemetrics.operators.tracker import compute_daily_counts
from lakemetrics.reports.dashboard.series import materialize_daily_counts
from lakemetrics.sources import datasets
from lakemetrics.sources.scratch import materialize


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the component ID for each row's ``node``. Isolated nodes use their own ID."""
    joined = df.join(components, "node", "left")
    return joined.withColumn("component", F.coalesce("component", "node"))


def category_spelling_clusters(history: DataFrame) -> DataFrame:
    """Cluster category spellings and propose the most frequent in each cluster as the standard.

    Spellings are linked if their edit distance is at most 1, ignoring case and surrounding spaces.
    Only the published daily counts are required.
    """
    spellings = materialize(
        history.filter(F.isnotnull("loan_category"))
        .groupBy("loan_category")
        .agg(F.sum("count").alias("row_count"))
        .withColumn("word", normalize_case(F.col("loan_category")))
    )
    components = connected_components(build_one_edit_edges(spellings.select("word")))
    members = _with_component(
        spellings.withColumn("node", word_id(F.col("word"))), components
    )

    most_frequent = F.min(F.struct(-F.col("row_count"), "loan_category"))
    clusters = members.groupBy("component").agg(
        most_frequent["loan_category"].alias("standard_category"),
        F.count("*").alias("cluster_spellings"),
        F.sum("row_count").alias("cluster_rows"),
    )
    return members.join(materialize(clusters), "component").select(
        "loan_category",
        "row_count",
        "standard_category",
        "cluster_spellings",
        "cluster_rows",
    )


def standardized_category_tracker(history: DataFrame) -> DataFrame:
    """Aggregate daily counts by standard spelling, counting relabeled loans in ``respelled``."""
    category_mapping = category_spelling_clusters(history).select(
        "loan_category", "standard_category"
    )
    relabeled_count = F.when(
        F.col("loan_category") != F.col("standard_category"), F.col("count")
    )
    return (
        history.join(category_mapping, "loan_category", "left")
        .groupBy("insert_date", "standard_category")
        .agg(
            F.sum("count").alias("count"),
            F.sum(relabeled_count.otherwise(0)).alias("respelled"),
        )
    )


def linked_borrower_groups(snapshots: DataFrame) -> DataFrame:
    """Group customers who are connected, directly or transitively, through shared loans.

    ``group_id`` is the group's minimum customer ID and ``group_loans`` is its distinct loan count.
    """
    loan_borrowers = materialize(
        snapshots.filter(F.isnotnull("customerid"))
        .select("loan_id", F.col("customerid").alias("node"))
        .distinct()
    )
    # One edge from each borrower to the loan's anchor (its minimum customer ID) connects them all.
    anchors = materialize(
        loan_borrowers.filter(F.isnotnull("loan_id"))
        .groupBy("loan_id")
        .agg(F.min("node").alias("anchor"), F.count("*").alias("holders"))
    )
    edges = loan_borrowers.join(anchors.filter(F.col("holders") > 1), "loan_id").select(
        "node", "anchor"
    )

    # Attribute each loan only to its anchor to avoid double counting within a group.
    customers = (
        loan_borrowers.select("node", F.lit(0).alias("loans"))
        .union(anchors.select("anchor", F.lit(1)))
        .groupBy("node")
        .agg(F.sum("loans").alias("loans"))
    )
    members = materialize(_with_component(customers, connected_components(edges)))
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"),
        F.count("*").alias("group_size"),
        F.sum("loans").alias("group_loans"),
    )
    return members.join(materialize(groups), "component").select(
        F.col("node").alias("customerid"), "group_id", "group_size", "group_loans"
    )


def category_spelling_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a standard spelling for every category label."""
    return category_spelling_clusters(
        compute_daily_counts(datasets.loan_snapshots(spark, data_dir))
    )


def standardized_category_tracker_query(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return daily counts with misspelled categories merged into their standard spelling."""
    return standardized_category_tracker(materialize_daily_counts(spark, data_dir))


def linked_borrower_groups_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of borrowers connected through shared loans."""
    return linked_borrower_groups(datasets.loan_snapshots(spark, data_dir))
