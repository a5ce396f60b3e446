"""Co-locate duplicate records in partitions whose size does not grow with the table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A task can aggregate this many distinct rows in a few hundred megabytes.
ROWS_PER_TASK = 500_000

_BUCKETS = 4096


def repartition_with_counts(
    df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Repartition by ``keys`` and add ``_copies``, the number of input rows each row represents.

    For mostly distinct rows, map-side aggregation would hold a task's whole input in memory without
    reducing the shuffle. Rows are therefore shuffled as is, to one partition per ``rows_per_task``.
    Duplicates are pre-aggregated only in skewed hash buckets that would overload a task.

    Bucket sizes are computed eagerly, which costs one extra scan of the keys.
    """
    bucket = F.pmod(F.xxhash64(*keys), F.lit(_BUCKETS))
    sizes = dict(df.groupBy(bucket).count().collect())
    total = sum(sizes.values())
    hot_buckets = [
        bucket_id
        for bucket_id, size in sizes.items()
        if size > total / _BUCKETS + rows_per_task
    ]
    is_hot = bucket.isin(hot_buckets)

    passthrough_df = df.filter(~is_hot).withColumn("_copies", F.lit(1))
    aggregated_df = (
        df.filter(is_hot).groupBy(df.columns).agg(F.count("*").alias("_copies"))
    )
    num_partitions = max(
        math.ceil(total / rows_per_task),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return passthrough_df.unionByName(aggregated_df).repartition(num_partitions, *keys)
