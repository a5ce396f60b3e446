"""Tests for the batch jobs that land, count and publish loans, including reruns and failure recovery."""

import os
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lakemetrics.errors import DataQualityError
from lakemetrics.plans.backfill import backfill, reconcile_stage
from lakemetrics.plans.catch_up import (
    MISSING_CATEGORY_COLUMN,
    NO_UPLOAD,
    HEADER_MISMATCH,
    CatchUpResult,
    catch_up,
    read_completed_counts,
)
from lakemetrics.plans.daily import run_daily_pipeline, track_loans
from lakemetrics.plans.loan_tables import export_sorted
from lakemetrics.plans.raw import land_uploads
from lakemetrics.plans.stage import (
    SERVING_TABLE,
    define_serving_table,
    migrate_stage,
    read_history,
    read_stage,
)
from lakemetrics.plans.uploads import publish_uploads
from lakemetrics.reports.dashboard.series import category_trend, latest_snapshot
from lakemetrics.schemas import LOAN_TRACKER
from lakemetrics.sources import datasets
from lakemetrics.sources.folders import Layout, date_folder
from lakemetrics.sources.readers import scan_parquet_history
from lakemetrics.sources.writers import land_snapshots, write_csv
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
from tests.compare import sort_rows, collect_sorted_rows

HEADER = "loan_id,loan_category"


def read_rows_in_file_order(folder) -> list[tuple]:
    tables = (
        pq.ParquetFile(path).read() for path in sorted(Path(folder).glob("part-*"))
    )
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


def read_serving_rows(spark, lake) -> list[tuple]:
    return collect_sorted_rows(spark.table(lake.table(SERVING_TABLE)))


def write_raw_loans(lake, day, *lines, layout=Layout.KEYED) -> None:
    write_file(f"{date_folder(lake.raw_loans, day, layout)}/loans.csv", *lines)


def test_track_loans_writes_counts_sorted_by_category(
    spark, awkward_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    extract_df = datasets.loan_extract(spark, awkward_dir)
    source = str(tmp_path / "in")
    write_csv(extract_df.repartition(3), source)
    for run_date in (MAY_23, MAY_24):
        track_loans(spark, source, str(tmp_path / "out"), run_date)

    stored_rows = read_rows_in_file_order(tmp_path / "out")
    assert stored_rows == sort_rows(stored_rows) and stored_rows[0][0] is None
    assert sum(count for _, count, _ in stored_rows) == extract_df.count()
    assert {day for _, _, day in stored_rows} == {"2021-05-24"}


def test_header_only_input_writes_empty_output_with_schema(spark, tmp_path):
    track_loans(
        spark, write_file(tmp_path / "in.csv", HEADER), str(tmp_path / "out"), MAY_23
    )
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.isEmpty() and output_df.columns == LOAN_TRACKER.names


@pytest.mark.parametrize(
    "headers",
    [
        ["loan_id,loan_type"],
        [HEADER, "loan_category,loan_id"],
        [HEADER, "id,loan_category"],
    ],
)
def test_invalid_headers_fail_job_and_preserve_existing_output(
    spark, tmp_path, headers
):
    for index, header in enumerate(headers):
        write_file(tmp_path / "in" / f"{index}.csv", header, "1,2")
    write_file(tmp_path / "out" / "earlier")
    with pytest.raises(Exception, match="lacks|header does not conform"):
        track_loans(spark, str(tmp_path / "in"), str(tmp_path / "out"), MAY_23)
    assert os.listdir(tmp_path / "out") == ["earlier"]


def test_track_loans_rejects_invalid_date_and_output_path_containing_input(
    spark, tmp_path
):
    source = write_file(tmp_path / "in.csv", HEADER, "1,A")
    with pytest.raises(ValueError, match="YYYY-MM-DD"):
        track_loans(spark, source, str(tmp_path / "out"), None)
    with pytest.raises(ValueError, match="destroy the input"):
        track_loans(spark, source, f"file://{tmp_path}/", MAY_23)
    assert os.listdir(tmp_path) == ["in.csv"]


@pytest.mark.parametrize("raw_format", ["csv", "parquet"])
def test_daily_rerun_overwrites_partition_counts_and_rejected_rows(
    spark, tmp_path, lake, raw_format
):
    lake = replace(lake, raw_format=raw_format)
    oversized_category = "W" * 101
    initial_source = write_file(
        tmp_path / "first.csv", HEADER, "1,A", "1,A", f"2,{oversized_category}"
    )
    for day in (MAY_23, MAY_24):
        run_daily_pipeline(spark, initial_source, lake, day)
    assert read_serving_rows(spark, lake) == [
        ("A", 2, "2021-05-23"),
        ("A", 2, "2021-05-24"),
    ]

    run_daily_pipeline(
        spark, write_file(tmp_path / "second.csv", HEADER.upper(), "1,B"), lake, MAY_24
    )
    assert read_serving_rows(spark, lake) == [
        ("A", 2, "2021-05-23"),
        ("B", 1, "2021-05-24"),
    ]
    rejected_df = scan_parquet_history(spark, lake.tracker_misfits, LOAN_TRACKER)
    assert collect_sorted_rows(rejected_df) == [(oversized_category, 1, "2021-05-23")]


def test_invalid_extract_leaves_lake_unchanged(spark, tmp_path, lake):
    run_daily_pipeline(
        spark, write_file(tmp_path / "good.csv", HEADER, "1,A"), lake, MAY_23
    )
    files_before = read_all_files(lake.root)
    with pytest.raises(DataQualityError, match="loan_category"):
        run_daily_pipeline(
            spark, write_file(tmp_path / "bad.csv", "loan_id", "1"), lake, MAY_23
        )
    assert read_all_files(lake.root) == files_before


def test_backfill_handles_schema_drift_and_respects_date_range(spark, lake):
    for day in (MAY_23, MAY_24, MAY_25):
        write_raw_loans(lake, day, HEADER, "1,OLD")
    backfill(spark, lake, MAY_23, MAY_25)
    files_before = read_all_files(date_folder(lake.stage_tracker, MAY_23))

    write_raw_loans(lake, MAY_23, "a header that would fail if it were read")
    write_raw_loans(lake, MAY_24, HEADER)
    write_raw_loans(lake, MAY_25, "Loan_Category,branch,loan_id", "NEW,x,1", "NEW,y,2")
    assert backfill(spark, lake, MAY_24, "2021-12-31") == [MAY_24, MAY_25]
    assert read_serving_rows(spark, lake) == [
        ("NEW", 2, "2021-05-25"),
        ("OLD", 1, "2021-05-23"),
    ]
    assert read_all_files(date_folder(lake.stage_tracker, MAY_23)) == files_before


def test_backfill_reads_bare_layout_unless_keyed_partition_exists(spark, lake):
    for day in (MAY_23, MAY_24):
        write_raw_loans(lake, day, HEADER, "1,OLD", layout=Layout.BARE)
    write_raw_loans(lake, MAY_24, HEADER, "1,NEW")
    assert backfill(spark, lake, MAY_23, MAY_26) == [MAY_23, MAY_24]
    assert read_serving_rows(spark, lake) == [
        ("NEW", 1, "2021-05-24"),
        ("OLD", 1, "2021-05-23"),
    ]


def test_backfill_only_missing_skips_published_partitions(spark, lake):
    write_raw_loans(lake, MAY_24, HEADER, "1,OLD")
    backfill(spark, lake, MAY_23, MAY_26)
    write_raw_loans(lake, MAY_23, HEADER, "1,A")
    write_raw_loans(lake, MAY_24, HEADER, "1,NEW")
    write_raw_loans(lake, MAY_26, HEADER)

    assert backfill(spark, lake, MAY_23, MAY_26, only_missing=True) == [MAY_23, MAY_26]
    files_before = read_all_files(lake.root)
    assert backfill(spark, lake, MAY_23, MAY_26, only_missing=True) == []
    assert read_all_files(lake.root) == files_before
    assert read_serving_rows(spark, lake) == [
        ("A", 1, "2021-05-23"),
        ("OLD", 1, "2021-05-24"),
    ]


def test_dashboard_reads_backfilled_stage(spark, awkward_dir, lake):
    land_snapshots(datasets.loan_snapshots(spark, awkward_dir), lake.raw_loans)
    backfill(spark, lake, MAY_23, MAY_26)
    stored_rows = read_rows_in_file_order(date_folder(lake.stage_tracker, MAY_26))
    assert stored_rows == sort_rows(stored_rows)

    history_df = read_history(spark, lake)
    trend = category_trend(history_df, MAY_24, MAY_25).collect()
    assert trend == sort_rows(trend) and {row["insert_date"] for row in trend} == {
        MAY_24,
        MAY_25,
    }
    assert category_trend(history_df).count() == history_df.count()
    assert collect_sorted_rows(latest_snapshot(history_df)) == [
        (*row, MAY_26) for row in stored_rows
    ]
    assert collect_sorted_rows(latest_snapshot(history_df, "2021-05-22")) == []


def test_only_newer_upload_overwrites_partition(spark, lake):
    def publish(hour, *records):
        return publish_uploads(
            make_file_lines_df(spark, (MAY_23, hour, [HEADER, *records])), lake
        )

    assert publish(5, "1,A") == [MAY_23]
    assert publish(4, "1,OUTDATED") == []
    assert read_serving_rows(spark, lake) == [("A", 1, "2021-05-23")]
    assert publish(6) == [MAY_23]
    assert read_serving_rows(spark, lake) == []


def test_reconcile_detects_unpublished_corrections_without_writing(spark, lake):
    publish_uploads(
        make_file_lines_df(spark, (MAY_23, 1, [HEADER, "1,A", "2,", "3,B"])), lake
    )
    land_uploads(
        make_file_lines_df(spark, (MAY_23, 2, [HEADER, "1,A", "2,", "3,"])), lake
    )
    files_before = read_all_files(lake.root)
    differences = collect_sorted_rows(reconcile_stage(spark, lake))
    assert differences == [(MAY_23, None, 1, 2, 1), (MAY_23, "B", 1, 0, -1)]
    assert read_all_files(lake.root) == files_before


def test_upload_supersedes_daily_extract_for_same_date(spark, lake):
    assert collect_sorted_rows(reconcile_stage(spark, lake)) == []
    for day in (MAY_23, MAY_24):
        write_raw_loans(lake, day, HEADER, "1,A")
    backfill(spark, lake, MAY_23, MAY_24)
    assert collect_sorted_rows(reconcile_stage(spark, lake)) == []

    land_uploads(
        make_file_lines_df(spark, (MAY_24, 1, ["loan_category", "A", "A"])), lake
    )
    assert collect_sorted_rows(reconcile_stage(spark, lake)) == [(MAY_24, "A", 1, 2, 1)]
    backfill(spark, lake, MAY_23, MAY_24)
    assert read_serving_rows(spark, lake) == [
        ("A", 1, "2021-05-23"),
        ("A", 2, "2021-05-24"),
    ]


def test_catch_up_stops_at_each_invalid_upload_and_resumes_from_that_date(spark, lake):
    files = [
        (MAY_23, 1, [HEADER, "1,A"]),
        (MAY_24, 1, ["loan_id", "1"]),
        (MAY_25, 1, [HEADER, "1,C"]),
        (MAY_25, 1, [HEADER.upper(), "1,C"]),
    ]

    def run_catch_up():
        return catch_up(make_file_lines_df(spark, *files), lake, MAY_23)

    assert run_catch_up() == CatchUpResult(1, [MAY_23], MAY_24, MISSING_CATEGORY_COLUMN)
    files += [(MAY_23, 2, [HEADER, "1,TOO LATE"]), (MAY_24, 2, [HEADER])]
    assert run_catch_up() == CatchUpResult(2, [MAY_24], MAY_25, HEADER_MISMATCH)
    assert read_serving_rows(spark, lake) == [("A", 1, "2021-05-23")]
    files += [(MAY_25, 2, [HEADER, "1,D"])]
    assert run_catch_up() == CatchUpResult(3, [MAY_25], MAY_26, NO_UPLOAD)
    completed_counts = collect_sorted_rows(read_completed_counts(spark, lake))
    assert completed_counts == [("A", 1, "2021-05-23", 1), ("D", 1, "2021-05-25", 3)]


def test_catch_up_discards_partial_output_from_failed_run(spark, lake, monkeypatch):
    def simulate_failure(*_):
        raise OSError("stopped")

    files = [(day, 1, [HEADER, "1,HALF DONE"]) for day in (MAY_23, MAY_24)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr("lakemetrics.plans.stage.serve_dates", simulate_failure)
        catch_up(make_file_lines_df(spark, *files), lake, MAY_23)
    assert collect_sorted_rows(read_completed_counts(spark, lake)) == []

    files += [(MAY_23, 2, [HEADER, "1,A"]), (MAY_24, 2, ["loan_id"])]
    assert catch_up(make_file_lines_df(spark, *files), lake, MAY_23).published == [
        MAY_23
    ]
    assert collect_sorted_rows(read_stage(spark, lake)) == [("A", 1, "2021-05-23")]

    # Partial output is discarded only once, so data another job later publishes for the date is kept.
    publish_uploads(make_file_lines_df(spark, (MAY_24, 3, [HEADER, "1,B"])), lake)
    assert catch_up(make_file_lines_df(spark, *files), lake, MAY_23).published == []
    assert read_serving_rows(spark, lake) == [
        ("A", 1, "2021-05-23"),
        ("B", 1, "2021-05-24"),
    ]


def test_mixed_stage_layouts_block_serving_and_writes(spark, lake, tmp_path):
    for layout in Layout:
        Path(date_folder(lake.stage_tracker, MAY_23, layout)).mkdir(parents=True)
    with pytest.raises(ValueError, match="migrate"):
        define_serving_table(spark, lake)
    with pytest.raises(ValueError, match="migrate"):
        run_daily_pipeline(
            spark, write_file(tmp_path / "in.csv", HEADER, "1,A"), lake, MAY_24
        )
    assert read_all_files(lake.root) == {}


def test_migration_keeps_latest_duplicate_and_leaves_source_unchanged(spark, tmp_path):
    old_stage_dir = tmp_path / "old"
    for count in (9, 2):
        counts_df = make_df(spark, LOAN_TRACKER, [(None, count, "2021-05-23")])
        counts_df.write.parquet(str(old_stage_dir / "2021-05-23"), mode="append")
    counts_df.drop("insert_date").write.parquet(
        str(old_stage_dir / "insert_date=2021-05-24")
    )
    files_before = read_all_files(old_stage_dir)

    assert collect_sorted_rows(
        migrate_stage(spark, str(old_stage_dir), str(tmp_path / "old2"))
    ) == [
        (None, 2, "2021-05-23", "bare", 2),
        (None, 2, "2021-05-24", "keyed", 1),
    ]
    with pytest.raises(ValueError, match="overlap"):
        migrate_stage(spark, str(old_stage_dir), str(old_stage_dir / "new"))
    assert read_all_files(old_stage_dir) == files_before


def test_export_preserves_sort_order_across_files(
    spark, awkward_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    export_sorted(datasets.loan_extract(spark, awkward_dir), str(tmp_path))
    stored_rows = read_rows_in_file_order(tmp_path)
    assert len(list(tmp_path.glob("part-*"))) > 1
    assert stored_rows == [
        (n, *row) for n, row in enumerate(sort_rows(row[1:] for row in stored_rows), 1)
    ]
