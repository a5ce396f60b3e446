"""Tests for change feed refresh, archival and erasure, including interrupted runs."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakemetrics.errors import DataQualityError
from lakemetrics.plans import archive, erasure
from lakemetrics.plans.archive import archive_raw_zone, read_loan_history
from lakemetrics.plans.backfill import backfill, reconcile_stage
from lakemetrics.plans.erasure import erase_former_customers
from lakemetrics.plans.loan_tables import (
    rebuild_change_feed,
    loan_change_feed,
    read_change_feed,
    refresh_change_feed,
)
from lakemetrics.plans.purchases import PURCHASE_TABLE, store_purchases
from lakemetrics.plans.warehouse import (
    METRIC_TABLE,
    REVIEW_TABLE,
    load_behavior_metric,
    get_metric_table_name,
    store_reviews,
)
from lakemetrics.schemas import LOAN_SNAPSHOTS, PURCHASES, REVIEWS
from lakemetrics.sources.files import Folder
from lakemetrics.sources.folders import Layout, date_folder
from lakemetrics.sources.writers import land_snapshot, land_snapshots
from tests.builders import (
    MAY_23,
    MAY_24,
    MAY_25,
    MAY_26,
    read_all_files,
    make_df,
    make_loans_df,
    write_file,
)
from tests.compare import get_physical_plan, collect_sorted_rows


def stop(*_, **__):
    raise OSError("stopped")


def test_incremental_change_feed_matches_full_rebuild(spark, lake):
    snapshots = make_loans_df(
        spark,
        *((MAY_23, 1, "A"), (MAY_23, 2, "A"), (MAY_24, 1, "B")),
        *((MAY_25, 1, "B"), (MAY_26, 1, "B"), (MAY_26, 2, None)),
    )
    for day in (MAY_25, MAY_23, MAY_26, MAY_24):
        land_snapshots(snapshots.filter(F.col("insert_date") == day), lake.raw_loans)
        refresh_change_feed(spark, lake, day)
    assert collect_sorted_rows(read_change_feed(spark, lake)) == collect_sorted_rows(
        loan_change_feed(snapshots)
    )


def test_refresh_accesses_only_adjacent_partitions_and_handles_empty_snapshot(
    spark, lake
):
    days = (MAY_23, MAY_24, MAY_25, MAY_26)
    land_snapshots(
        make_loans_df(spark, *((day, 1, "A") for day in days)), lake.raw_loans
    )
    rebuild_change_feed(spark, lake)
    files_before = read_all_files(date_folder(lake.change_feed, MAY_23))
    # This deliberately corrupt file fails any refresh that reads its partition.
    write_file(f"{date_folder(lake.raw_loans, MAY_23)}/b.csv.gz", "not gzip")
    land_snapshot(make_loans_df(spark), lake.raw_loans, MAY_25)

    assert refresh_change_feed(spark, lake, MAY_25) == [MAY_25, MAY_26]
    feed = collect_sorted_rows(
        read_change_feed(spark, lake).select("insert_date", "change_kind")
    )
    assert feed == [(MAY_23, "added"), (MAY_25, "removed"), (MAY_26, "added")]
    assert read_all_files(date_folder(lake.change_feed, MAY_23)) == files_before


@pytest.fixture
def aged(lake):
    """Populate the raw zone with both layouts, varying headers and multiple files for one date."""
    files = [
        (MAY_23, Layout.BARE, "loan_id,loan_category", "1,A"),
        (MAY_24, Layout.BARE, "loan_category", "REPLACED"),
        (MAY_24, Layout.KEYED, "Loan_Category,loan_id,re.marks", "B,TMP-2,kept"),
        (MAY_24, Layout.KEYED, "loan_category", "B"),
        (MAY_26, Layout.KEYED, "loan_category", "C"),
    ]
    for index, (day, layout, *lines) in enumerate(files):
        write_file(f"{date_folder(lake.raw_loans, day, layout)}/{index}.csv", *lines)
    return lake


def test_archived_partitions_preserve_raw_values_and_remain_readable(spark, aged):
    backfill(spark, aged, MAY_23, MAY_26)
    history = collect_sorted_rows(read_loan_history(spark, aged).drop("zone"))
    recent_files = read_all_files(date_folder(aged.raw_loans, MAY_26))
    assert archive_raw_zone(spark, aged, MAY_26) == [MAY_23, MAY_24]

    assert read_all_files(aged.raw_loans) == recent_files
    assert len(list(Path(aged.archived_loans).rglob("*.parquet"))) == 2
    assert ("B", "TMP-2", "kept", MAY_24) in collect_sorted_rows(
        spark.read.parquet(aged.archived_loans)
    )
    assert collect_sorted_rows(read_loan_history(spark, aged).drop("zone")) == history
    assert collect_sorted_rows(reconcile_stage(spark, aged)) == []
    zones = collect_sorted_rows(read_loan_history(spark, aged, MAY_24).select("zone"))
    assert zones == [("archive",), ("archive",), ("raw",)]


def test_raw_partition_is_retained_until_archive_is_verified(spark, aged, monkeypatch):
    history = collect_sorted_rows(read_loan_history(spark, aged))
    raw_files = read_all_files(aged.raw_loans)
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="differs"):
        patch.setattr(archive, "cluster_by_date", lambda df: df.replace("B", "DAMAGED"))
        archive_raw_zone(spark, aged, MAY_26)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", stop)
        archive_raw_zone(spark, aged, MAY_26)
    assert (
        collect_sorted_rows(read_loan_history(spark, aged)) == history
        and read_all_files(aged.raw_loans) == raw_files
    )

    write_file(f"{date_folder(aged.raw_loans, MAY_25)}/a.csv", "loan_type", "A")
    assert archive_raw_zone(spark, aged, MAY_26) == [MAY_23, MAY_24]
    assert archive_raw_zone(spark, aged, MAY_25) == []


def store_customers(spark, lake) -> None:
    """Seed customers 1 and 3, inactive by May 25, and customer 2, kept active only by a review."""
    rows = [{"customerid": n, "insert_date": MAY_23} for n in (1, 2, None)]
    rows.append({"customerid": 2, "insert_date": MAY_24})
    snapshots = make_df(
        spark, LOAN_SNAPSHOTS, [row | {"loan_category": ' a,"b"'} for row in rows]
    )
    land_snapshots(snapshots, lake.raw_loans, fmt=lake.raw_format)
    purchases = make_df(spark, PURCHASES, rows)
    store_purchases(purchases, lake)
    review_rows = [
        ("001", "2021-05-23"),
        ("2", "2021-05-23"),
        (" 2", "2021-05-25"),
        ("3", "soon"),
    ]
    reviews = make_df(spark, REVIEWS, [(cid, True, day) for cid, day in review_rows])
    store_reviews(reviews, lake, "007 a+b")
    load_behavior_metric(purchases, reviews, get_metric_table_name(spark, lake))


def assert_erased(spark, lake) -> None:
    expected = [(None, MAY_23), (None, MAY_23), (2, MAY_23), (2, MAY_24)]
    history = read_loan_history(spark, lake)
    for table in (history, spark.table(lake.table(PURCHASE_TABLE))):
        assert (
            collect_sorted_rows(table.select("customerid", "insert_date")) == expected
        )
    assert set(collect_sorted_rows(history.select("loan_category"))) == {(' a,"b"',)}
    assert collect_sorted_rows(spark.table(lake.table(REVIEW_TABLE)).select("cid")) == [
        (" 2",),
        ("2",),
    ]
    assert collect_sorted_rows(
        spark.table(lake.table(METRIC_TABLE)).select("customerid")
    ) == [(2,)]
    assert read_all_files(lake.erasure_drafts) == {}


def test_erasure_rewrites_only_partitions_with_former_customers(spark, lake):
    store_customers(spark, lake)
    unaffected_files = read_all_files(date_folder(lake.raw_loans, MAY_24))
    report = collect_sorted_rows(erase_former_customers(spark, lake, MAY_25))
    assert_erased(spark, lake)
    assert read_all_files(date_folder(lake.raw_loans, MAY_24)) == unaffected_files
    assert {
        (REVIEW_TABLE, None, 1, 0, 0, 0),
        ("user_purchase", MAY_23, 1, 3, 2, 1),
    } < set(report)

    files_before = read_all_files(lake.root)
    erase_former_customers(spark, lake, MAY_25)
    assert read_all_files(lake.root) == files_before


def test_erasure_recovers_from_interrupted_partition_swap(spark, lake, monkeypatch):
    lake, original_write = replace(lake, raw_format="parquet"), erasure.replace_folders
    store_customers(spark, lake)

    def fail_during_swap(df, root, *args):
        if root == lake.typed_purchases:
            Path(date_folder(root, MAY_23)).rename(f"{lake.root}.lost")
            stop()
        original_write(df, root, *args)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(erasure, "replace_folders", fail_during_swap)
        erase_former_customers(spark, lake, MAY_25)
    erase_former_customers(spark, lake, MAY_25)
    assert_erased(spark, lake)


def test_erasure_avoids_path_regexes_and_shuffle_joins(
    spark, lake, configure, monkeypatch
):
    lake = replace(lake, raw_format="parquet")
    plans = []
    store_customers(spark, lake)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})

    def capture_plans(write_fn):
        def wrapper(df, *args):
            plans.append(get_physical_plan(df))
            return write_fn(df, *args)

        return wrapper

    for name in ("materialize", "replace_folders"):
        monkeypatch.setattr(erasure, name, capture_plans(getattr(erasure, name)))
    report = erase_former_customers(spark, lake, MAY_25)
    assert_erased(spark, lake)
    assert not any(
        "regexp_extract" in plan or "SortMergeJoin" in plan for plan in plans
    )
    count_plans = [plan for plan in plans if "partial_count" in plan]
    assert count_plans and not any("_folder#" in plan for plan in count_plans)
    assert "count(distinct" not in get_physical_plan(report)


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_date_spanning_deliveries_is_erased_per_partition_and_counted_once(
    spark, lake, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(
        "lakemetrics.operators.joins.MAX_BROADCAST_ROWS", broadcast_rows
    )
    retained_rows = [("2", True, "2021-05-23"), ("2", True, "2021-05-25")]
    store_reviews(make_df(spark, REVIEWS, retained_rows), lake, "clean")
    store_reviews(
        make_df(spark, REVIEWS, [*retained_rows, ("1", True, "2021-05-23")]),
        lake,
        "a/b 5%",
    )
    files_before = read_all_files(f"{lake.stage_reviews}/delivery=clean")

    report = collect_sorted_rows(erase_former_customers(spark, lake, MAY_25))
    assert report == [
        (REVIEW_TABLE, MAY_23, 1, 2, 0, 1),
        (REVIEW_TABLE, MAY_25, 0, 2, 0, 1),
    ]
    assert read_all_files(f"{lake.stage_reviews}/delivery=clean") == files_before


def test_erasure_rejects_unsupported_partition_layout(spark, aged):
    with pytest.raises(DataQualityError, match="outside insert_date= folders"):
        erase_former_customers(spark, aged, MAY_25)
