"""Tests for the purchase and review load jobs. The malformed lines are synthetic."""

import os
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from lakemetrics.errors import DataQualityError
from lakemetrics.plans.purchases import (
    PURCHASE_TABLE,
    LoadCounts,
    daily_purchase_totals,
    load_purchases,
    quarantine_purchases,
    read_quarantine,
    stage_purchase_lines,
)
from lakemetrics.plans.warehouse import (
    METRIC_TABLE,
    attach_lake,
    define_review_table,
    describe_warehouse,
    load_metric_from_files,
    get_metric_table_name,
    set_up_warehouse,
    store_reviews,
)
from lakemetrics.schemas import REVIEWS
from lakemetrics.sources.folders import date_folder
from lakemetrics.sources.lines import scan_file_lines
from lakemetrics.sources.scratch import make_unique_name
from tests.builders import (
    MAY_23,
    MAY_24,
    make_file_lines_df,
    read_all_files,
    make_df,
    write_file,
)
from tests.compare import collect_sorted_rows

VALID_LINE = "i1,a,mug,2,2021-05-23 10:00:00,1.5,7,Velmora"
PARSED_ROW = (
    "i1",
    "a",
    "mug",
    2,
    datetime(2021, 5, 23, 10),
    Decimal("1.5"),
    7,
    "Velmora",
)
INVALID_LINE = VALID_LINE.replace(",2,", ",two,")


@pytest.fixture
def delivered(spark, lake):
    for day in (MAY_23, MAY_24):
        write_file(
            f"{date_folder(lake.stage_purchases, day)}/a.csv", "header", VALID_LINE
        )
    reviews = make_df(spark, REVIEWS, [("7", True, "2021-05-23"), ("7", True, None)])
    store_reviews(reviews, lake, "first")
    return lake


def load_metric(spark, lake, review_folder=None):
    reviews_path = review_folder or lake.stage_reviews
    return load_metric_from_files(
        spark, lake.stage_purchases, reviews_path, get_metric_table_name(spark, lake)
    )


def test_setup_truncates_metric_table_and_preserves_staged_files(spark, delivered):
    files_before = read_all_files(delivered.folder("stage"))
    set_up_warehouse(spark, delivered)
    assert load_metric(spark, delivered).count() == 2
    set_up_warehouse(spark, delivered)

    assert collect_sorted_rows(describe_warehouse(spark, delivered)) == [
        ("classified_movie_review", "external", 3, None, 2),
        ("user_behavior_metric", "managed", 5, None, 0),
        ("user_purchase_staging", "external", 9, "insert_date", 2),
    ]
    staged_df = spark.table(delivered.table(PURCHASE_TABLE))
    assert collect_sorted_rows(staged_df) == [
        (*PARSED_ROW, MAY_23),
        (*PARSED_ROW, MAY_24),
    ]
    assert read_all_files(delivered.folder("stage")) == files_before


def test_staging_table_parses_strictly_keeps_all_rows_and_loads_late_files(
    spark, delivered
):
    set_up_warehouse(spark, delivered)
    lines = ["\t", VALID_LINE.replace("1.5", "1e3"), VALID_LINE.replace("1.5", ".5")]
    write_file(
        f"{date_folder(delivered.stage_purchases, MAY_24)}/late.csv", "header", *lines
    )
    files_before = read_all_files(date_folder(delivered.typed_purchases, MAY_23))
    set_up_warehouse(spark, delivered)
    staged_df = spark.table(delivered.table("user_purchase_staging")).select(
        "invoiceno", "unitprice"
    )
    assert collect_sorted_rows(staged_df) == [
        ("\t", None),
        *[("i1", None)] * 2,
        *[("i1", 1.5)] * 2,
    ]
    assert (
        read_all_files(date_folder(delivered.typed_purchases, MAY_23)) == files_before
    )


def test_setup_handles_empty_partition_directory(spark, lake):
    os.makedirs(date_folder(lake.stage_purchases, MAY_23))
    set_up_warehouse(spark, lake)
    assert {
        row[-1] for row in collect_sorted_rows(describe_warehouse(spark, lake))
    } == {0}


def test_warehouse_can_be_reattached_to_empty_catalog(spark, delivered):
    def with_new_namespace():
        return replace(delivered, namespace=make_unique_name("later"))

    for _ in range(2):
        set_up_warehouse(spark, with_new_namespace())
        loaded_rows = collect_sorted_rows(load_metric(spark, with_new_namespace()))
    files_before = read_all_files(delivered.root)
    reopened_lake = with_new_namespace()
    for _ in range(2):
        attach_lake(spark, reopened_lake)
    metric = spark.table(reopened_lake.table(METRIC_TABLE))
    assert collect_sorted_rows(metric) == loaded_rows != []
    assert (METRIC_TABLE, "managed", 5, None, 2) in collect_sorted_rows(
        describe_warehouse(spark, reopened_lake)
    )
    assert read_all_files(delivered.root) == files_before
    parquet_files = [
        path
        for path in read_all_files(delivered.warehouse)
        if path.suffix == ".parquet"
    ]
    assert len(parquet_files) == len(metric.inputFiles())


def test_review_delivery_overwrites_only_its_own_partition(spark, delivered):
    for cid in ("8", "9"):
        store_reviews(
            make_df(spark, REVIEWS, [(cid, None, "2021-05-23")]), delivered, "../late"
        )
    reviews = spark.table(define_review_table(spark, delivered))
    assert collect_sorted_rows(reviews.select("cid")) == [("7",), ("7",), ("9",)]


def test_unreadable_reviews_leave_metric_table_unchanged(spark, delivered, tmp_path):
    expected = [(7, 3, 0, 0, MAY_24), (7, 3, 1, 1, MAY_23)]
    for _ in range(2):
        assert collect_sorted_rows(load_metric(spark, delivered)) == expected
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_metric(
            spark, delivered, write_file(tmp_path / "reviews.parquet", "not Parquet")
        )
    assert collect_sorted_rows(spark.table(delivered.table(METRIC_TABLE))) == expected


def test_rejects_purchases_outside_date_partitions(spark, delivered):
    unpartitioned_path = date_folder(delivered.stage_purchases, MAY_23)
    table = delivered.table(METRIC_TABLE)
    with pytest.raises(DataQualityError, match="insert_date= folders"):
        load_metric_from_files(
            spark, unpartitioned_path, delivered.stage_reviews, table
        )
    with pytest.raises(DataQualityError, match="insert_date= folders"):
        scan_file_lines(spark, unpartitioned_path)


def test_loading_late_file_rewrites_only_its_partition(spark, delivered):
    load_purchases(spark, delivered)
    files_before = read_all_files(date_folder(delivered.typed_purchases, MAY_24))
    write_file(
        f"{date_folder(delivered.stage_purchases, MAY_23)}/late.csv",
        "header",
        INVALID_LINE,
    )

    table = spark.table(load_purchases(spark, delivered, MAY_23, MAY_23))
    assert collect_sorted_rows(daily_purchase_totals(table)) == [
        (MAY_23, 2, 1, 1, 3),
        (MAY_24, 1, 1, 1, 3),
    ]
    assert (
        read_all_files(date_folder(delivered.typed_purchases, MAY_24)) == files_before
    )


def test_header_only_redelivery_clears_partition(spark, delivered):
    load_purchases(spark, delivered)
    stage_purchase_lines(make_file_lines_df(spark, (MAY_23, 1, ["header"])), delivered)
    assert collect_sorted_rows(spark.table(load_purchases(spark, delivered))) == [
        (*PARSED_ROW, MAY_24)
    ]


def test_load_prunes_partitions_outside_date_range(spark, delivered):
    write_file(f"{date_folder(delivered.stage_purchases, MAY_24)}/b.csv.gz", "not gzip")
    table = spark.table(load_purchases(spark, delivered, end=MAY_23))
    assert collect_sorted_rows(table) == [(*PARSED_ROW, MAY_23)]


def test_report_prunes_partitions_outside_date_range(spark, delivered):
    write_file(
        f"{date_folder(delivered.typed_purchases, '2021-05-25')}/a.parquet",
        "not Parquet",
    )
    table = spark.table(load_purchases(spark, delivered))
    assert len(collect_sorted_rows(daily_purchase_totals(table, MAY_23, MAY_24))) == 2


def test_redelivery_replaces_both_accepted_and_quarantined_rows(spark, lake):
    def load(may_23_line, may_24_line):
        files = [
            (MAY_23, 1, ["header", may_23_line, " "]),
            (MAY_24, 1, ["header", may_24_line]),
        ]
        return quarantine_purchases(make_file_lines_df(spark, *files), lake)

    assert load(VALID_LINE, INVALID_LINE) == LoadCounts(accepted=1, rejected=1)
    assert load(INVALID_LINE, VALID_LINE) == LoadCounts(accepted=1, rejected=1)
    assert collect_sorted_rows(spark.table(lake.table(PURCHASE_TABLE))) == [
        (*PARSED_ROW, MAY_24)
    ]
    assert collect_sorted_rows(read_quarantine(spark, lake)) == [
        (0, 2, MAY_23, "quantity", INVALID_LINE)
    ]


def test_strict_load_fails_before_any_write(spark, lake):
    with pytest.raises(DataQualityError, match="1 purchase lines"):
        quarantine_purchases(
            make_file_lines_df(spark, (MAY_23, 1, ["h", VALID_LINE, INVALID_LINE])),
            lake,
            strict=True,
        )
    assert read_all_files(lake.root) == {}
    valid_df = make_file_lines_df(spark, (MAY_23, 1, ["h", VALID_LINE]))
    assert quarantine_purchases(valid_df, lake, strict=True) == LoadCounts(
        accepted=1, rejected=0
    )
