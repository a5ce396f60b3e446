"""Shared helpers for null-safe joins and joins to lookup tables of unknown size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemetrics.sources.scratch import materialize

# Assumes a few numeric columns per row, so at most a few hundred megabytes in memory.
MAX_BROADCAST_ROWS = 3_000_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the left side's join keys."""
    aliases = {key: f"right_{key}" for key in keys}
    condition = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize and count a lookup table, and broadcast it if it is small enough.

    Intended for lookups with a few numeric columns and a row count that grows with the data. The
    broadcast threshold is well above Spark's default because the alternative is to shuffle the
    entire other side of the join. Above the threshold, AQE splits skewed partitions.
    """
    materialized = materialize(lookup)
    return (
        F.broadcast(materialized)
        if materialized.count() <= MAX_BROADCAST_ROWS
        else materialized
    )


def join_lookup(df: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join a lookup table of unknown size using ``materialize_lookup``."""
    return df.join(materialize_lookup(lookup), list(keys), "left")
