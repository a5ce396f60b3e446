"""Tests for query plan properties needed at scale: pruning, minimal shuffles and skew handling."""

import re
from datetime import timedelta

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from lakemetrics.operators.behavior import customer_behavior_metric
from lakemetrics.operators.positions import with_row_number
from lakemetrics.operators.tracker import category_tracker
from lakemetrics.operators.uploads import count_upload_records
from lakemetrics.plans.backfill import backfill
from lakemetrics.plans.layouts import publish_counts
from lakemetrics.plans.loan_tables import build_category_history, loan_change_feed
from lakemetrics.plans.stage import read_history
from lakemetrics.queries import QUERIES
from lakemetrics.reports.dashboard.series import category_trend, latest_snapshot
from lakemetrics.schemas import LOAN_TRACKER
from lakemetrics.sources import datasets
from lakemetrics.sources.folders import Layout, date_folder
from lakemetrics.sources.readers import scan_snapshot
from lakemetrics.sources.scratch import materialize
from lakemetrics.sources.writers import land_snapshot
from tests.builders import MAY_23, make_df, write_file
from tests.compare import get_physical_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def lopsided_lines(spark):
    """Return lines from 100 files, skewed so that the first file contains half of them."""
    lines_df = spark.range(0, 100_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 198) AS file_id",
        "if(id < 198 AND (id = 0 OR id % 2 = 1), 1, id + 2) AS line_no",
        "DATE '2021-05-23' AS insert_date",
        "TIMESTAMP_NTZ '2021-05-24 00:00:00' AS uploaded_at",
        "if(line_no = 1, 'loan_id,loan_category', concat(xxhash64(id), ',HOME')) AS line_text",
    )
    return materialize(lines_df)


def test_tracker_uses_column_pruning_and_partial_aggregation(spark, awkward_dir, lake):
    land_snapshot(datasets.loan_extract(spark, awkward_dir), lake.raw_loans, MAY_23)
    plan = get_physical_plan(
        category_tracker(scan_snapshot(spark, lake.raw_loans, MAY_23), MAY_23)
    )
    assert "ReadSchema: struct<loan_category:string>" in plan
    assert "partial_count" in plan


def test_date_range_prunes_stage_partitions(spark, lake):
    publish_counts(
        make_df(spark, LOAN_TRACKER, [("A", 1, "2021-05-23")]), lake.stage_tracker
    )
    plan = get_physical_plan(
        category_trend(read_history(spark, lake), start="2021-05-24")
    )
    assert re.search(r"PartitionFilters: \[.*2021-05-24", plan)


def test_latest_snapshot_pushes_down_date_filters(spark, awkward_dir, lake):
    counts = make_df(
        spark, LOAN_TRACKER, [("A", 1, "2021-05-23"), ("A", 2, "2021-05-24")]
    )
    publish_counts(counts, lake.stage_tracker)
    stage_plan = get_physical_plan(latest_snapshot(read_history(spark, lake)))
    assert re.search(r"PartitionFilters: .*05-24", stage_plan)
    plan = get_physical_plan(QUERIES["latest_snapshot"](spark, awkward_dir))
    assert "In(insert_date, [2021-05-31,2021-06-20,2021-07-22])" in plan


def test_backfill_job_count_does_not_scale_with_date_range(spark, lake):
    days = [MAY_23 + timedelta(n) for n in range(16)]
    for day in days:
        folder = date_folder(lake.raw_loans, day, list(Layout)[day.day % 2])
        write_file(f"{folder}/a.csv", f"field{day.day},loan_category", "1,A")

    def count_backfill_jobs(end_date) -> int:
        spark.sparkContext.setJobGroup(
            job_group := f"{lake.namespace}-{end_date}", "backfill"
        )
        backfill(spark, lake, MAY_23, end_date)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))

    assert count_backfill_jobs(days[-1]) <= count_backfill_jobs(days[1]) + 1


def test_change_feed_aggregates_day_masks_before_first_shuffle(spark, awkward_dir):
    plan = get_physical_plan(
        loan_change_feed(datasets.loan_snapshots(spark, awkward_dir))
    )
    pre_shuffle_plan = plan[
        plan.index("(1) Scan") : plan.index("hashpartitioning(loan_id")
    ]
    assert "partial_bit_or" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan


def test_behavior_metric_uses_one_shuffle_and_no_join(spark, awkward_dir):
    tables = datasets.purchases(spark, awkward_dir), datasets.reviews(
        spark, awkward_dir
    )
    plan = get_physical_plan(customer_behavior_metric(*tables))
    assert plan.count("hashpartitioning") == 1 and "Join" not in plan
    assert "detail" not in plan and "PushedFilters: [IsNotNull(customerid)" in plan


def test_windows_partitioned_by_loan_id_share_one_shuffle(spark, awkward_dir):
    plan = get_physical_plan(
        build_category_history(datasets.loan_snapshots(spark, awkward_dir))
    )
    assert len(re.findall(r"hashpartitioning\(loan_id#\w+, \d+\)", plan)) == 1


@pytest.mark.parametrize(
    "name",
    ["top_borrowers_per_category", "top_products_per_country", "loan_audit_sample"],
)
def test_top_n_queries_apply_window_group_limit_before_shuffle(
    spark, awkward_dir, name
):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_physical_plan(QUERIES[name](spark, awkward_dir)),
    )


def test_header_join_avoids_shuffle_when_headers_can_be_broadcast(lopsided_lines):
    assert "hashpartitioning(file_id" not in get_physical_plan(
        count_upload_records(lopsided_lines)
    )


def test_header_join_splits_skewed_partition_above_broadcast_limit(
    lopsided_lines, configure, monkeypatch
):
    monkeypatch.setattr("lakemetrics.operators.joins.MAX_BROADCAST_ROWS", 99)
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        }
    )
    counts = count_upload_records(lopsided_lines)
    assert counts.collect() == [("HOME", MAY_23, 99_900)]
    assert "skew=true" in get_physical_plan(counts)


def fail_first_task_attempt(df):
    """Pass rows through unchanged, failing each task's first attempt after it emits output."""

    def yield_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("lost")

    return df.mapInArrow(yield_then_fail_once, df.schema)


def test_task_retries_do_not_drop_or_duplicate_rows(spark, lake):
    df = spark.range(0, 1000, numPartitions=4).select((F.col("id") % 10).alias("key"))
    land_snapshot(fail_first_task_attempt(df), lake.raw_loans, MAY_23)
    assert scan_snapshot(spark, lake.raw_loans, MAY_23).count() == 1000
    numbered_df = with_row_number(fail_first_task_attempt(df), ["key"])
    assert collect_sorted_rows(numbered_df) == [(n + 1, n // 100) for n in range(1000)]
