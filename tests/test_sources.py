"""Tests for readers and writers. The dirty and corrupt input files are synthetic."""

import gzip
from datetime import datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from lakemetrics.operators.tracker import category_tracker
from lakemetrics.schemas import LOAN_TRACKER, PURCHASE_FIELDS, REVIEWS
from lakemetrics.sources.folders import Layout, date_folder, list_stored_dates
from lakemetrics.sources.lines import scan_file_lines
from lakemetrics.sources.readers import (
    scan_csv,
    scan_delimited,
    scan_parquet_history,
    scan_reviews,
    scan_snapshot,
)
from lakemetrics.sources.scratch import (
    reliable_checkpoint,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from lakemetrics.sources.writers import (
    land_snapshot,
    land_text,
    publish_partition,
    overwrite_bare_date_folders,
    write_parquet,
)
from tests.builders import MAY_23, MAY_24, read_all_files, make_df, write_file
from tests.compare import sort_rows, collect_sorted_rows

DIRTY_CSV_LINES = [
    *(
        "loan_id,loan_category,amount",
        "1,HOME,10",
        "2,HOME,20",
        "3,home,5",
        "4, HOME,7",
        "5,,1",
    ),
    *('6,"",2', '7,"CAR, USED","1,000"', "8", "9,AUTO,3,extra", "", "2,HOME,20"),
]
DIRTY_CSV_COUNTS = [
    (None, 3),
    (" HOME", 1),
    ("AUTO", 1),
    ("CAR, USED", 1),
    ("HOME", 3),
    ("home", 1),
]
EDGE_CASE_STRINGS = [
    "".join(text) for size in range(4) for text in product('a\\", #\t', repeat=size)
]


def test_dirty_csv_counts_match_before_and_after_landing(spark, tmp_path, lake):
    extract = scan_csv(spark, write_file(tmp_path / "loans.csv", *DIRTY_CSV_LINES))
    land_snapshot(extract, lake.raw_loans, MAY_23)
    for df in (extract, scan_snapshot(spark, lake.raw_loans, MAY_23)):
        assert {sql_type for _, sql_type in df.dtypes} == {"string"}
        counts = category_tracker(df, MAY_23).collect()
        assert counts == [(*count, "2021-05-23") for count in DIRTY_CSV_COUNTS]


@pytest.mark.parametrize("width", [1, 3])
def test_landing_round_trips_edge_case_strings(spark, lake, width):
    schema = ", ".join(f"`column {n}.x` string" for n in range(width))
    land_snapshot(
        make_df(spark, schema, [(v,) * width for v in EDGE_CASE_STRINGS]),
        lake.raw_loans,
        MAY_23,
    )
    landed_rows = collect_sorted_rows(scan_snapshot(spark, lake.raw_loans, MAY_23))
    assert landed_rows == sort_rows(
        (text or None,) * width for text in EDGE_CASE_STRINGS
    )


@pytest.mark.parametrize("text", ["two\nlines", "two\rlines"])
def test_multiline_value_is_rejected_in_csv_but_preserved_in_parquet(spark, lake, text):
    extract = make_df(spark, "remarks string", [(text,)])
    with pytest.raises(Exception, match="remarks has a line break"):
        land_snapshot(extract, lake.raw_loans, MAY_23)
    land_snapshot(extract, lake.raw_loans, MAY_23, "parquet")
    assert collect_sorted_rows(
        scan_snapshot(spark, lake.raw_loans, MAY_23, "parquet")
    ) == [(text,)]


def test_failed_landing_preserves_previous_snapshot(spark, lake):
    land_snapshot(spark.range(3), lake.raw_loans, MAY_23)
    files_before = read_all_files(lake.raw_loans)
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        land_snapshot(
            spark.range(50).select(1 / (F.col("id") - 49)), lake.raw_loans, MAY_23
        )
    assert files_before.items() <= read_all_files(lake.raw_loans).items()
    assert scan_snapshot(spark, lake.raw_loans, MAY_23).count() == 3


@pytest.mark.parametrize("layout", Layout)
def test_scan_snapshot_reads_only_requested_partition(spark, tmp_path, layout):
    for day in (MAY_23, MAY_24):
        write_file(
            f"{date_folder(str(tmp_path), day, layout)}/a.csv", "loan_id", str(day.day)
        )
    df = scan_snapshot(spark, str(tmp_path), "2021-05-24", layout=layout)
    assert collect_sorted_rows(df) == [("24",)]
    assert len(df.inputFiles()) == 1


def test_publish_overwrites_or_clears_only_target_partition(spark, lake):
    def publish_and_read(day, *categories):
        counts = make_df(
            spark, LOAN_TRACKER, [(category, 1) for category in categories]
        )
        publish_partition(counts, lake.stage_tracker, day)
        return collect_sorted_rows(
            scan_parquet_history(spark, lake.stage_tracker, LOAN_TRACKER)
        )

    first_day_rows = publish_and_read(MAY_23, "A")
    files_before = read_all_files(date_folder(lake.stage_tracker, MAY_23))
    publish_and_read(MAY_24, "B", "C")
    assert publish_and_read(MAY_24, "D") == [*first_day_rows, ("D", 1, "2021-05-24")]
    assert publish_and_read(MAY_24) == first_day_rows
    assert read_all_files(date_folder(lake.stage_tracker, MAY_23)) == files_before


def test_write_parquet_uses_static_overwrite_despite_session_config(
    spark, tmp_path, configure
):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    for part in (1, 2):
        write_parquet(
            spark.range(1).withColumn("part", F.lit(part)), str(tmp_path), ["part"]
        )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [(0, 2)]


def test_bare_date_folders_are_archived_when_overwritten_or_cleared(spark, lake):
    old_rows = [("A", 1, "2021-05-23"), ("A", 2, "2021-05-24")]
    root = lake.stage_tracker
    overwrite_bare_date_folders(
        make_df(spark, LOAN_TRACKER, old_rows), root, lake.retired
    )
    new_rows = [("B", 1, "2021-05-24")]
    overwrite_bare_date_folders(
        make_df(spark, LOAN_TRACKER, new_rows), root, lake.retired, [MAY_23]
    )
    assert list_stored_dates(spark, root, Layout.BARE) == [MAY_23, MAY_24]
    assert list_stored_dates(spark, root, Layout.KEYED) == []
    assert (
        collect_sorted_rows(
            scan_parquet_history(spark, root, LOAN_TRACKER, Layout.BARE)
        )
        == new_rows
    )
    assert (
        collect_sorted_rows(
            scan_parquet_history(spark, lake.retired, LOAN_TRACKER, Layout.BARE)
        )
        == old_rows
    )


def test_scan_reviews_reads_folders_recursively(spark, tmp_path):
    for folder in ("a", "b/c", "insert_date=1999-01-01"):
        write_parquet(
            make_df(spark, REVIEWS, [("7", True, "soon")]), str(tmp_path / folder)
        )
    assert (
        collect_sorted_rows(scan_reviews(spark, str(tmp_path)))
        == [("7", True, "soon")] * 3
    )


def test_scan_delimited_parses_by_position_and_keeps_malformed_rows(spark, tmp_path):
    lines = ["i1,a,mug,two,soon,1.2345,7,X,extra", 'i2,a,"mug, red",3', "  "]
    path = write_file(tmp_path / "purchases.csv", "any header", *lines)
    assert collect_sorted_rows(scan_delimited(spark, path, PURCHASE_FIELDS)) == [
        ("i1", "a", "mug", None, None, Decimal("1.235"), 7, "X"),
        ("i2", "a", '"mug', None, None, None, None, None),
    ]


def test_scan_delimited_skips_only_first_line_and_space_only_lines(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "40",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    data_lines = ["\t", "header", "\x01", *(f"line {n}" for n in range(20))]
    for index, header in enumerate(["header", "", "\t"]):
        write_file(tmp_path / f"{index}.csv", header, *data_lines, "  ")
        write_file(tmp_path / f"short{index}.csv", header)
    df = scan_delimited(spark, str(tmp_path), PURCHASE_FIELDS).select("invoiceno")
    assert collect_sorted_rows(df) == sort_rows(zip(data_lines * 3))
    assert df.filter("invoiceno = 'header'").count() == 3


def test_scan_delimited_supports_custom_delimiter_and_timestamp_format(spark, tmp_path):
    path = write_file(
        tmp_path / "purchases.txt", "i1||||3/14/2021 2:26|2", "i2||||never|3"
    )
    df = scan_delimited(spark, path, PURCHASE_FIELDS, "|", False, "M/d/yyyy H:mm")
    assert collect_sorted_rows(df.select("invoiceno", "invoicedate", "unitprice")) == [
        ("i1", datetime(2021, 3, 14, 2, 26), 2),
        ("i2", None, 3),
    ]


def test_land_text_writes_lines_verbatim_with_one_header_per_file(spark, tmp_path):
    lines_df = make_df(
        spark,
        "insert_date date, line_text string",
        [(MAY_23, t) for t in EDGE_CASE_STRINGS],
    )
    land_text(lines_df.repartition(3), str(tmp_path), "a,b")
    files = [path.read_text("utf-8").splitlines() for path in tmp_path.glob("*/part-*")]
    assert [file[0] for file in files] == ["a,b"] * 3
    assert sorted(line for file in files for line in file[1:]) == sorted(
        filter(None, EDGE_CASE_STRINGS)
    )


def test_line_numbers_are_contiguous_across_file_splits(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    lines = ["x" * (n % 7 * n) for n in range(40)] + ["y" * 1500, "", "last"]
    upload_dir = (
        tmp_path / "insert_date=2021-03-13" / "uploaded_at=2021-03-14 02%3A30%3A00"
    )
    write_file(upload_dir / "a.csv", *lines)
    (upload_dir / "b.csv.gz").write_bytes(gzip.compress("\r\n".join(lines).encode()))

    df = scan_file_lines(spark, str(tmp_path))
    assert collect_sorted_rows(df.select("line_no", "line_text")) == sorted(
        [*enumerate(lines, 1)] * 2
    )
    assert collect_sorted_rows(df.select("uploaded_at").distinct()) == [
        (datetime(2021, 3, 14, 2, 30),)
    ]
    assert df.select("file_id").distinct().count() == 2


def test_only_latest_skips_reading_superseded_uploads(spark, tmp_path):
    partition_dir = tmp_path / "insert_date=2021-05-23"
    write_file(
        partition_dir / "uploaded_at=2021-05-24 09%3A00%3A00" / "a.csv.gz", "not gzip"
    )
    write_file(
        partition_dir / "uploaded_at=2021-05-24 10%3A00%3A00" / "a.csv", "latest"
    )
    assert (
        scan_file_lines(spark, str(tmp_path), only_latest=True).first().line_text
        == "latest"
    )


def test_materialize_writes_to_shared_folder(spark):
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    shared_dir = get_shared_folder(spark).removeprefix("file:")
    assert (
        configured_dir is None or configured_dir.removeprefix("file://") in shared_dir
    )
    assert all(shared_dir in file for file in materialize(spark.range(3)).inputFiles())


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark):
    def check_files_exist(df):
        return [Path(urlparse(file).path).exists() for file in df.inputFiles()]

    before_df = materialize(spark.range(1).coalesce(1))
    with scratch_scope(spark):
        scoped_df = materialize(before_df)
        assert collect_sorted_rows(scoped_df) == [(0,)]
    after_df = materialize(before_df)
    assert [
        *check_files_exist(before_df),
        *check_files_exist(scoped_df),
        *check_files_exist(after_df),
    ] == [True, False, True]


def test_scratch_scope_cleans_up_its_checkpoints(spark):
    reliable_checkpoint(spark.range(3))
    checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    checkpoints_before = set(checkpoint_dir.glob("rdd-*"))
    with scratch_scope(spark):
        assert reliable_checkpoint(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("rdd-*")) == checkpoints_before != set()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_a_cluster(master):
    mock_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=mock_context, conf={}))
