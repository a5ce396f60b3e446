"""Assign global row numbers without sorting all rows in a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakemetrics.sources.scratch import reliable_checkpoint

# monotonically_increasing_id() stores a row's index within its partition in the low 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Sort rows ascending with nulls first, and number them from 1 without gaps.

    Rows are range-partitioned, sorted and checkpointed, so a retried task sees the same rows in
    the same order. The row number is the row's index within its partition plus the sizes of all
    preceding partitions. Ties are broken by input partition ID, which lets a hot key spread across
    many range partitions.
    """
    sorted_df = reliable_checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(*order_by, "_origin")
        .drop("_origin")
    )
    sizes = dict(
        sorted_df.select(F.spark_partition_id().alias("id"))
        .groupBy("id")
        .count()
        .collect()
    )
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    # Use one literal: building an array element by element is slow for thousands of partitions.
    offset_array = F.split(F.lit(",".join(map(str, offsets))), ",").cast(
        "array<bigint>"
    )
    row_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    return sorted_df.select(
        (offset_array[F.spark_partition_id()] + row_index).alias(output_col), "*"
    )
