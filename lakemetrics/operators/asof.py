"""As-of join: match each row to the latest row with the same key at or before its time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemetrics.sources.scratch import materialize


def asof_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    Adds ``match``, a struct of the right row's non-key columns, or null if there is no match. Keys
    and times must not be null, and ``right`` must have at most one row per key and time.

    Both sides are unioned into one sorted timeline, which avoids generating candidate pairs. The
    timeline is partitioned by key and day to spread hot keys across tasks. Each day with left rows
    is seeded with the latest right row from earlier days.
    """
    left_row = F.struct([name for name in left.columns if name not in keys])
    right_row = F.struct(
        time_col, *(name for name in right.columns if name not in (*keys, time_col))
    )
    timeline = materialize(
        left.select(*keys, time_col, left_row.alias("row"))
        .unionByName(
            right.select(*keys, time_col, right_row.alias("match")),
            allowMissingColumns=True,
        )
        .withColumn("day", F.col(time_col).cast("date"))
    )

    prior_days_window = (
        Window.partitionBy(*keys)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        timeline.groupBy(*keys, "day")
        .agg(F.max("match").alias("match"), F.count("row").alias("left_rows"))
        .withColumn("match", F.max("match").over(prior_days_window))
        .filter((F.col("left_rows") > 0) & F.isnotnull("match"))
        .select(*keys, "day", "match", F.col("match")[time_col].alias(time_col))
    )

    # Sort right rows first on ties so that exact time matches are included.
    forward_fill_window = (
        Window.partitionBy(*keys, "day")
        .orderBy(time_col, F.isnotnull("row"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        timeline.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            "match", F.last("match", ignorenulls=True).over(forward_fill_window)
        )
        .filter(F.isnotnull("row"))
        .select(*keys, "row.*", "match")
    )
