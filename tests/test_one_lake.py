"""Consistency tests for uploads, daily and scheduled runs, backfills and repairs on one lake."""

import os
from dataclasses import replace

import pytest

from lakemetrics.errors import DataQualityError
from lakemetrics.lake import STAGE_LAYOUTS
from lakemetrics.plans.backfill import backfill, reconcile_stage, repair_lake
from lakemetrics.plans.catch_up import catch_up
from lakemetrics.plans.daily import run_daily_pipeline
from lakemetrics.plans.layouts import open_stage, publish_counts
from lakemetrics.plans.raw import land_uploads
from lakemetrics.plans.schedule import (
    PREVIOUS_DAY_INCOMPLETE,
    NO_SOURCE,
    RunResult,
    run_missed_days,
    run_scheduled_date,
)
from lakemetrics.plans.stage import SERVING_TABLE, read_stored_counts, with_run_metadata
from lakemetrics.plans.uploads import publish_uploads
from lakemetrics.schemas import LOAN_TRACKER
from lakemetrics.sources.folders import date_folder
from lakemetrics.sources.writers import write_csv
from tests.builders import (
    MAY_23,
    MAY_24,
    MAY_25,
    MAY_26,
    make_file_lines_df,
    read_all_files,
    make_df,
    write_file,
)
from tests.compare import collect_sorted_rows
from tests.test_sources import EDGE_CASE_STRINGS

HEADER, WIDE = "loan_id,loan_category", "W" * 101


def read_serving_rows(spark, lake) -> list[tuple]:
    return collect_sorted_rows(spark.table(lake.table(SERVING_TABLE)))


def held(spark, lake) -> list[tuple]:
    return collect_sorted_rows(
        with_run_metadata(read_stored_counts(spark, lake), lake).drop("run_no")
    )


@pytest.mark.parametrize("layout", STAGE_LAYOUTS)
def test_latest_load_overwrites_counts_without_duplicates(
    spark, lake, tmp_path, layout
):
    lake = replace(lake, stage_layout=layout)
    publish_uploads(make_file_lines_df(spark, (MAY_23, 1, [HEADER, "1,OLD"])), lake)
    extract_path = write_file(tmp_path / "in.csv", HEADER, "1,NEW", f"2,{WIDE}")
    run_daily_pipeline(spark, extract_path, lake, MAY_23)
    assert held(spark, lake) == [
        (MAY_23, "NEW", 1, 0, "daily"),
        (MAY_23, WIDE, 0, 1, "daily"),
    ]
    assert collect_sorted_rows(reconcile_stage(spark, lake)) == []

    backfill(spark, lake, MAY_23, MAY_23)
    assert held(spark, lake) == [
        (MAY_23, category, 1, 0, "backfill") for category in ("NEW", WIDE)
    ]

    land_uploads(make_file_lines_df(spark, (MAY_23, 2, [HEADER, "1,NEWEST"])), lake)
    assert repair_lake(spark, lake) == [MAY_23]
    assert read_serving_rows(spark, lake) == [("NEWEST", 1, "2021-05-23")]


@pytest.mark.parametrize("columns", [["loan_category"], ["a", "loan_category", "b"]])
def test_daily_run_and_backfill_parse_edge_cases_consistently(
    spark, lake, tmp_path, columns
):
    schema = ", ".join(f"{name} string" for name in columns)
    source_path = str(tmp_path / "in")
    write_csv(
        make_df(spark, schema, [(text,) * len(columns) for text in EDGE_CASE_STRINGS]),
        source_path,
    )
    run_daily_pipeline(spark, source_path, lake, MAY_23)
    assert collect_sorted_rows(reconcile_stage(spark, lake)) == []


def test_repair_rewrites_only_mismatched_dates_and_raises_if_any_remain(spark, lake):
    publish_uploads(
        make_file_lines_df(spark, *((d, 1, [HEADER, "1,A"]) for d in (MAY_23, MAY_24))),
        lake,
    )
    land_uploads(make_file_lines_df(spark, (MAY_24, 2, [HEADER])), lake)
    publish_counts(
        make_df(spark, LOAN_TRACKER, [("UNLANDED", 1, "2021-05-25")]),
        lake.stage_tracker,
    )
    files_before = read_all_files(date_folder(lake.stage_tracker, MAY_23))
    with pytest.raises(DataQualityError, match="counts of 2021-05-25 still differ"):
        repair_lake(spark, lake)
    assert read_serving_rows(spark, lake) == [("A", 1, "2021-05-23")]
    assert read_all_files(date_folder(lake.stage_tracker, MAY_23)) == files_before


def test_backfill_uses_per_file_headers_and_skips_dates_with_invalid_files(
    spark, lake, caplog
):
    files = [
        (MAY_23, HEADER, "1,A"),
        (MAY_23, "LOAN_CATEGORY,x", "A,1"),
        (MAY_23, HEADER, HEADER),
    ]
    for index, (day, *lines) in enumerate(
        [*files, (MAY_24, HEADER, "1,B"), (MAY_24, "x", "B")]
    ):
        write_file(f"{date_folder(lake.raw_loans, day)}/{index}.csv", *lines)
    assert backfill(spark, lake, MAY_23, MAY_24) == [MAY_23]
    assert read_serving_rows(spark, lake) == [
        ("A", 2, "2021-05-23"),
        ("loan_category", 1, "2021-05-23"),
    ]
    assert "skipped 2021-05-24" in caplog.text
    with pytest.raises(DataQualityError, match="2021-05-24"):
        backfill(spark, lake, MAY_23, MAY_24, strict=True)


def test_upload_with_missing_category_column_is_logged(spark, lake, caplog):
    assert publish_uploads(
        make_file_lines_df(spark, (MAY_23, 1, ["loan_id", "1"])), lake
    ) == [MAY_23]
    assert "2021-05-23 lacks loan_category" in caplog.text


def test_catch_up_recognises_dates_completed_by_daily_run(spark, lake, tmp_path):
    run_daily_pipeline(
        spark, write_file(tmp_path / "in.csv", HEADER, "1,A"), lake, MAY_23
    )
    uploads = make_file_lines_df(spark, (MAY_24, 1, [HEADER, "1,B"]))
    assert catch_up(uploads, lake, MAY_23).published == [MAY_24]


def test_scheduled_runs_append_to_legacy_stage_in_date_order(spark, lake, tmp_path):
    legacy_counts = make_df(spark, LOAN_TRACKER, [("OLD", 1, "2021-05-22")])
    open_stage(spark, replace(lake, stage_layout="bare")).replace(legacy_counts, [])
    files_before = read_all_files(lake.stage_tracker)
    source_dir = str(tmp_path / "in")
    archive_dir = tmp_path / "done"
    for day in (MAY_23, MAY_24, MAY_26):
        write_file(f"{date_folder(source_dir, day)}/a.csv", HEADER, "1,A")

    blocked_result = run_scheduled_date(spark, source_dir, lake, MAY_24)
    assert blocked_result == RunResult(1, [], MAY_24, PREVIOUS_DAY_INCOMPLETE)
    assert read_all_files(lake.stage_tracker) == files_before
    assert run_scheduled_date(spark, source_dir, lake, MAY_23) == RunResult(2, [MAY_23])
    result = run_missed_days(
        spark, source_dir, lake, MAY_26, archive_to=str(archive_dir)
    )
    assert result == RunResult(3, [MAY_24], MAY_25, NO_SOURCE)

    assert sorted(os.listdir(lake.stage_tracker)) == [
        "2021-05-22",
        "2021-05-23",
        "2021-05-24",
    ]
    assert files_before.items() <= read_all_files(lake.stage_tracker).items()
    assert [day for *_, day in read_serving_rows(spark, lake)] == [
        "2021-05-23",
        "2021-05-24",
        "2021-05-22",
    ]
    assert sorted(os.listdir(source_dir)) == [
        f"insert_date={day}" for day in (MAY_23, MAY_26)
    ]
    assert len(read_all_files(archive_dir)) == 1
