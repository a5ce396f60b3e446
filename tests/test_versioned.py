"""Tests for atomic partition replacement in versioned tables and their publish and merge jobs."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date, timedelta
from threading import Barrier
from urllib.parse import unquote

import pytest
from pyspark.sql import functions as F

from lakemetrics import Lake
from lakemetrics.plans.backfill import backfill
from lakemetrics.plans.daily import run_daily_pipeline
from lakemetrics.plans.layouts import open_stage
from lakemetrics.plans.stage import (
    SERVING_TABLE,
    define_serving_table,
    publish_dates,
    read_history,
    read_stage,
)
from lakemetrics.plans.uploads import publish_uploads
from lakemetrics.plans.upserts import CurrentLoans, CustomerSpend
from lakemetrics.reports.dashboard.series import category_trend
from lakemetrics.schemas import LOAN_TRACKER
from lakemetrics.sources import datasets
from lakemetrics.sources.files import Folder
from lakemetrics.sources.writers import land_snapshots
from tests.builders import (
    MAY_23,
    MAY_24,
    MAY_25,
    MAY_26,
    make_file_lines_df,
    make_df,
    make_loans_df,
    write_file,
)
from tests.compare import collect_sorted_rows


@pytest.fixture
def versioned(lake) -> Lake:
    return replace(lake, stage_layout="versioned")


def publish_counts(spark, lake, day, *categories):
    counts = make_df(
        spark, LOAN_TRACKER, [(category, 1, str(day)) for category in categories]
    )
    publish_dates(counts, lake, [day])


def fail_before_commit(*_):
    raise OSError("stopped")


def test_dashboard_reads_pinned_version_during_partition_overwrites(
    spark, lake, versioned, tmp_path
):
    source = write_file(tmp_path / "old.csv", "loan_category", "A")
    for day in (MAY_23, MAY_24):
        run_daily_pipeline(spark, source, versioned, day)
    # The remaining calls do not specify the layout, so the jobs must detect it from storage.
    pinned_df = category_trend(read_history(spark, lake))
    run_daily_pipeline(
        spark, write_file(tmp_path / "new.csv", "loan_category", "C"), lake, MAY_23
    )
    publish_uploads(make_file_lines_df(spark, (MAY_24, 1, ["loan_category"])), lake)

    assert collect_sorted_rows(pinned_df) == [("A", MAY_23, 1, 1), ("A", MAY_24, 1, 2)]
    current_df = read_stage(spark, lake)
    serving_df = spark.table(lake.table(SERVING_TABLE))
    assert (
        collect_sorted_rows(current_df)
        == collect_sorted_rows(serving_df)
        == [("C", 1, "2021-05-23")]
    )
    assert collect_sorted_rows(
        spark.table(define_serving_table(spark, lake))
    ) == collect_sorted_rows(current_df)
    unused_folders = open_stage(spark, lake).table.unused_folders()
    assert len(unused_folders) == 2
    assert not any(
        folder in unquote(file)
        for folder in unused_folders
        for file in current_df.inputFiles()
    )


def test_publish_casts_columns_to_declared_schema(spark, versioned):
    schema = "count decimal(30,0), loan_category int, insert_date date"
    publish_dates(make_df(spark, schema, [(2, 7, MAY_23)]), versioned, [MAY_23])
    assert collect_sorted_rows(read_stage(spark, versioned)) == [("7", 2, "2021-05-23")]


def test_concurrent_commits_do_not_lose_updates(spark, versioned, monkeypatch):
    days = [MAY_23, MAY_24, MAY_25]
    publish_counts(spark, versioned, MAY_24, "old")
    barrier = Barrier(len(days))
    write_json = Folder.write_json

    def write_after_barrier(*args):
        barrier.wait(timeout=120)
        write_json(*args)

    with monkeypatch.context() as patch, ThreadPoolExecutor(len(days)) as pool:
        patch.setattr(Folder, "write_json", write_after_barrier)
        list(pool.map(lambda day: publish_counts(spark, versioned, day, "new"), days))
    assert collect_sorted_rows(read_stage(spark, versioned)) == [
        ("new", 1, str(day)) for day in days
    ]
    publish_counts(spark, versioned, MAY_26, "new")
    assert collect_sorted_rows(read_stage(spark, versioned)) == [
        ("new", 1, str(d)) for d in [*days, MAY_26]
    ]


def test_partition_overwrite_is_atomic_for_readers(spark, lake, versioned):
    days = [MAY_23 + timedelta(n) for n in range(10)]

    def write_raw_snapshots(categories):
        rows = ((day, 1, category) for day in days for category in categories)
        land_snapshots(make_loans_df(spark, *rows), lake.raw_loans)

    def read_partition_states():
        categories_by_date = dict.fromkeys(map(str, days), "")
        for category, _, day in collect_sorted_rows(read_stage(spark, lake)):
            categories_by_date[day] += category
        return set(categories_by_date.values())

    write_raw_snapshots("ABC")
    with pytest.raises(ValueError, match="versioned"):
        backfill(spark, lake, days[0], days[-1], parallel_runs=3)
    backfill(spark, versioned, days[0], days[-1])
    write_raw_snapshots("XY")
    with ThreadPoolExecutor(1) as pool:
        backfill_future = pool.submit(
            backfill, spark, lake, days[0], days[-1], parallel_runs=3
        )
        while not backfill_future.done():
            assert read_partition_states() <= {"ABC", "XY"}
    assert backfill_future.result() == days
    assert read_partition_states() == {"XY"}


def test_late_snapshot_does_not_overwrite_newer_state(spark, tmp_path):
    current_loans = CurrentLoans(spark, str(tmp_path))
    current_loans.merge(
        make_loans_df(spark, (MAY_23, 1, "A"), (MAY_23, 2, "A"), (MAY_23, None, "A"))
    )
    current_loans.merge(
        make_loans_df(spark, (MAY_25, 1, None), (MAY_25, 3, None), (MAY_25, 3, "Z"))
    )
    current_loans.merge(
        make_loans_df(spark, (MAY_24, 1, "B"), (MAY_24, 2, "B"), (MAY_24, 3, "B"))
    )
    assert collect_sorted_rows(current_loans.read().drop("amount", "customerid")) == [
        (1, None, MAY_23, MAY_25, True),
        (2, "B", MAY_23, MAY_24, False),
        (3, "Z", MAY_24, MAY_25, True),
    ]


def test_incremental_loan_merges_are_atomic_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    snapshots = datasets.loan_snapshots(spark, awkward_dir)
    is_may = F.month("insert_date") == 5
    full_load, incremental = (
        CurrentLoans(spark, str(tmp_path / name)) for name in "ab"
    )
    full_load.merge(snapshots)

    incremental.merge(snapshots.filter(~is_may))
    rows_before = collect_sorted_rows(incremental.read())
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", fail_before_commit)
        incremental.merge(snapshots.filter(is_may))
    assert collect_sorted_rows(incremental.read()) == rows_before
    for _ in range(2):
        incremental.merge(snapshots.filter(is_may))
    assert collect_sorted_rows(incremental.read()) == collect_sorted_rows(
        full_load.read()
    )


def test_incremental_spend_merges_are_retryable_and_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    purchases = datasets.purchases(spark, awkward_dir)
    is_may = F.month("insert_date") == 5
    full_load, incremental = (
        CustomerSpend(spark, str(tmp_path / name)) for name in "ab"
    )
    full_load.merge(purchases, "all")

    incremental.merge(purchases.filter(is_may), "may")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", fail_before_commit)
        incremental.merge(purchases.filter(~is_may), "june/july: late")
    for _ in range(2):
        incremental.merge(purchases.filter(~is_may), "june/july: late")
    incremental.merge(purchases.filter(is_may), "may")

    merged_df = incremental.read()
    assert collect_sorted_rows(merged_df.drop("merge_action")) == collect_sorted_rows(
        full_load.read().drop("merge_action")
    )
    assert {row[-1] for row in collect_sorted_rows(merged_df)} == {
        "kept",
        "inserted",
        "updated",
    }


def test_merge_rewrites_only_affected_weekly_partitions(spark, awkward_dir, tmp_path):
    purchases = datasets.purchases(spark, awkward_dir)
    spend = CustomerSpend(spark, str(tmp_path))
    spend.merge(purchases, "first")
    spend.merge(
        purchases.filter(F.col("invoicedate").cast("date") == date(2021, 6, 30)), "late"
    )
    [replaced_folder] = spend.table.unused_folders()
    assert replaced_folder.endswith("period=2021-06-28")
