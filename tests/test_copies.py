"""Tests for co-locating duplicates in bounded-size partitions and comparing snapshots within them."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from lakemetrics.operators.copies import repartition_with_counts
from lakemetrics.reports.quality.snapshots import check_stale_snapshots
from lakemetrics.sources import datasets
from tests.builders import MAY_23, MAY_24, MAY_26, make_loans_df
from tests.compare import get_physical_plan, collect_sorted_rows


def test_snapshots_are_compared_only_after_single_shuffle(spark, awkward_dir):
    plan = get_physical_plan(
        check_stale_snapshots(datasets.loan_snapshots(spark, awkward_dir))
    )
    [shuffle] = (
        line for line in plan.splitlines() if "hashpart" in line and "loan_id" in line
    )
    assert "partial_sum" not in plan[: plan.index(shuffle)]


@pytest.mark.parametrize("tasks_per_core", [2, 8])
def test_partition_size_is_bounded_regardless_of_table_size_or_skew(
    spark, tasks_per_core
):
    total_rows = 500 * tasks_per_core * spark.sparkContext.defaultParallelism
    skewed_df = spark.range(0, total_rows, numPartitions=4).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key"
    )
    repartitioned_df = repartition_with_counts(skewed_df, ["key"], rows_per_task=500)
    partition_stats = (
        repartitioned_df.groupBy(F.spark_partition_id())
        .agg(F.count("*"), F.sum("_copies"))
        .collect()
    )
    assert max(size for _, size, _ in partition_stats) <= 500
    assert sum(copies for _, _, copies in partition_stats) == total_rows


@pytest.mark.parametrize("rows_per_task", [20, 10_000])
def test_duplicates_are_counted_with_and_without_hot_keys(spark, rows_per_task):
    counts_by_day = {
        MAY_23: Counter({(None, None): 90, (1, "A"): 3, (2, None): 1}),
        MAY_24: Counter({(None, None): 50, (1, "A"): 5, (2, ""): 1, (3, "B"): 60}),
    }
    counts_by_day[MAY_26] = counts_by_day[MAY_24]
    snapshots_df = make_loans_df(
        spark,
        *(
            (day, *row)
            for day in counts_by_day
            for row in counts_by_day[day].elements()
        ),
    )
    expected = [
        (
            day,
            prev_day,
            (counts - prev_counts).total(),
            (prev_counts - counts).total(),
            counts == prev_counts,
        )
        for (prev_day, prev_counts), (day, counts) in pairwise(counts_by_day.items())
    ]
    assert (
        collect_sorted_rows(check_stale_snapshots(snapshots_df, rows_per_task))
        == expected
    )
