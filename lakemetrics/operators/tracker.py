"""Loan counts per category, the lake's core metric."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemetrics.functions.dates import DateLike, as_date
from lakemetrics.operators.conform import require_columns


def count_by_category(
    df: DataFrame, keys: Sequence[str] = ("loan_category",)
) -> DataFrame:
    """Count the rows for each distinct key, including duplicates.

    Keys are compared exactly and nulls form one group. Partial aggregation runs before the shuffle,
    so a skewed category costs no more than any other.
    """
    require_columns(df, keys)
    return df.groupBy(*keys).count()


def sort_by_category(
    df: DataFrame, keys: Sequence[str] = ("loan_category",)
) -> DataFrame:
    """Order rows by their keys, in ascending UTF-8 byte order with nulls first."""
    return df.orderBy(*map(F.asc_nulls_first, keys))


def with_run_date(df: DataFrame, run_date: DateLike) -> DataFrame:
    """Add ``insert_date`` as a string, using the logical run date rather than wall-clock time."""
    return df.withColumn("insert_date", F.lit(as_date(run_date).isoformat()))


def category_tracker(loans: DataFrame, run_date: DateLike) -> DataFrame:
    """Return one snapshot's (loan_category, count, insert_date) rows, sorted by category."""
    return with_run_date(sort_by_category(count_by_category(loans)), run_date)


def compute_daily_counts(snapshots: DataFrame) -> DataFrame:
    """Aggregate multiple snapshots into (loan_category, insert_date, count) rows."""
    return count_by_category(snapshots, ("loan_category", "insert_date"))


def merge_daily_counts(**counts_by_name: DataFrame) -> DataFrame:
    """Merge daily counts into one DataFrame with a column per input. Missing counts become 0."""
    renamed = [
        df.withColumnRenamed("count", name) for name, df in counts_by_name.items()
    ]
    unioned = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), renamed
    )
    sums = (F.sum(name).alias(name) for name in counts_by_name)
    return unioned.fillna(0).groupBy("insert_date", "loan_category").agg(*sums)
