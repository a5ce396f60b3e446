"""Category drill-down reports that require loan-level data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakemetrics.functions.money import total_balance
from lakemetrics.functions.text import normalize_label
from lakemetrics.operators.daysets import count_per_day, encode_day_masks
from lakemetrics.operators.tracker import compute_daily_counts
from lakemetrics.sources import datasets


def category_branch_totals(snapshots: DataFrame) -> DataFrame:
    """Aggregate daily loans, borrowers and balance by category and branch, with subtotals and a total.

    ``grain`` identifies the grouping set, distinguishing a subtotal from a null category or branch.

    A plain cube with a distinct count would shuffle every row once per grouping set. To avoid
    this, rows are pre-aggregated before expansion: loans into daily totals, and borrowers into
    bitmasks of the days on which they appear.
    """
    dimension_cols = ["loan_category", "branch"]
    group_cols = ["grain", *dimension_cols]
    daily_totals = snapshots.groupBy("insert_date", *dimension_cols).agg(
        F.count("*").alias("count"), F.sum("amount").alias("amount")
    )
    borrower_day_masks = _expand_grouping_sets(
        encode_day_masks(snapshots, [*dimension_cols, "customerid"])
    )
    borrower_counts = count_per_day(
        borrower_day_masks, group_cols, "customerid", "borrowers"
    )
    return (
        _expand_grouping_sets(daily_totals)
        .unionByName(borrower_counts, allowMissingColumns=True)
        .groupBy("insert_date", *group_cols)
        .agg(
            F.sum("count").alias("count"),
            F.coalesce(F.sum("borrowers"), F.lit(0)).alias("borrowers"),
            total_balance().alias("total_amount"),
        )
    )


def _expand_grouping_sets(df: DataFrame) -> DataFrame:
    """Replicate each row for the four grouping sets, setting rolled-up dimensions to null."""
    grain = F.col("grain")
    grains = F.lit(["category_branch", "category", "branch", "total"])
    return df.withColumn("grain", F.explode(grains)).withColumns(
        {
            "loan_category": F.when(
                grain.startswith("category"), F.col("loan_category")
            ),
            "branch": F.when(grain.endswith("branch"), F.col("branch")),
        }
    )


def cleaned_category_tracker(snapshots: DataFrame) -> DataFrame:
    """Count daily rows, distinct loans and spellings per category, normalizing case and spacing.

    Labels are normalized after pre-aggregation, when there are far fewer rows to process.
    """
    normalized_cols = {"clean_category": normalize_label(F.col("loan_category"))}
    loan_day_masks = encode_day_masks(
        snapshots, ["loan_category", "loan_id"]
    ).withColumns(normalized_cols)
    loan_counts = count_per_day(loan_day_masks, ["clean_category"], "loan_id", "loans")
    return (
        compute_daily_counts(snapshots)
        .withColumns(normalized_cols)
        .unionByName(loan_counts, allowMissingColumns=True)
        .groupBy("insert_date", "clean_category")
        .agg(
            F.sum("count").alias("row_count"),
            F.coalesce(F.sum("loans"), F.lit(0)).alias("loans"),
            F.count("loan_category").alias("spellings"),
        )
    )


def top_borrowers_per_category(snapshots: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` borrowers by total balance for each category and date.

    Spark applies the rank limit within each task before the window shuffle, so the final sort
    only processes each task's top rows.
    """
    rank_window = Window.partitionBy("insert_date", "loan_category").orderBy(
        F.desc("total_amount"), "customerid"
    )
    return (
        snapshots.filter(F.isnotnull("customerid"))
        .groupBy("insert_date", "loan_category", "customerid")
        .agg(F.count("*").alias("row_count"), total_balance().alias("total_amount"))
        .withColumn("borrower_rank", F.row_number().over(rank_window))
        .filter(F.col("borrower_rank") <= top_n)
        .select(
            "insert_date",
            "loan_category",
            "borrower_rank",
            "customerid",
            "row_count",
            "total_amount",
        )
    )


def category_branch_totals_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily loans, borrowers and balance by category and branch, with subtotals."""
    return category_branch_totals(datasets.loan_snapshots(spark, data_dir))


def cleaned_category_tracker_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily category counts, merging labels that differ only in case or spacing."""
    return cleaned_category_tracker(datasets.loan_snapshots(spark, data_dir))


def top_borrowers_per_category_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 borrowers by total balance for each category and date."""
    return top_borrowers_per_category(datasets.loan_snapshots(spark, data_dir))
