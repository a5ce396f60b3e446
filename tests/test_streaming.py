"""Tests that streaming results match batch results across restarts and micro-batch replays."""

import time
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lakemetrics.errors import DataQualityError
from lakemetrics.operators.behavior import customer_behavior_metric
from lakemetrics.operators.tracker import compute_daily_counts
from lakemetrics.schemas import FILE_LINES, LOAN_SNAPSHOTS, PURCHASES, REVIEWS
from lakemetrics.sources import datasets
from lakemetrics.sources.readers import scan_parquet_history
from lakemetrics.sources.versioned import VersionedTable
from lakemetrics.streaming.intake import DeduplicatedPurchases, ingest_incremental
from lakemetrics.streaming.metrics import LiveBehaviorMetric, LiveHourlyRevenue
from lakemetrics.streaming.runner import read_inbox
from lakemetrics.streaming.trackers import LiveTracker, LiveUploadTracker
from tests.builders import MAY_23, MAY_24, make_file_lines_df, make_loans_df, write_file
from tests.compare import assert_matches_sql, collect_sorted_rows


class ParquetStreamSource:
    def __init__(self, spark, path: Path, schema):
        path.mkdir()
        self.path = str(path)
        self.stream = read_inbox(spark, self.path, schema)

    def deliver(self, df) -> None:
        df.coalesce(1).write.parquet(self.path, mode="append")


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "table")


@pytest.fixture
def progress(tmp_path) -> str:
    return str(tmp_path / "progress")


@pytest.fixture
def replayed(monkeypatch):
    """Fail a query between the sink write and the checkpoint commit, then restart it."""

    def run_with_replay(start_query, sink_class=VersionedTable, method_name="merge"):
        original_write = getattr(sink_class, method_name)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise OSError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(sink_class, method_name, write_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped"):
                start_query().awaitTermination()
        start_query().awaitTermination()

    return run_with_replay


def test_ingests_each_loan_file_exactly_once(spark, tmp_path, root, progress):
    header = ",".join(LOAN_SNAPSHOTS.names)
    inbox = tmp_path / "inbox"

    def ingest():
        ingest_incremental(
            spark, str(inbox), LOAN_SNAPSHOTS, root, progress
        ).awaitTermination()
        return collect_sorted_rows(scan_parquet_history(spark, root, LOAN_SNAPSHOTS))

    initial_rows = [(MAY_24, 1, ' a,"b"')] * 2
    write_file(inbox / "a.csv", header, *['1,," a,\\"b\\"",,,,2021-05-24'] * 2)
    assert ingest() == collect_sorted_rows(make_loans_df(spark, *initial_rows))
    write_file(inbox / "late" / "b.csv", header, '2,,"",,,,2021-05-23')
    assert (
        ingest()
        == ingest()
        == collect_sorted_rows(make_loans_df(spark, *initial_rows, (MAY_23, 2, None)))
    )
    assert len(list(inbox.rglob("*.csv"))) == 2


def test_completed_run_archives_all_inbox_files(spark, tmp_path, root, progress):
    inbox = tmp_path / "inbox"
    archive = tmp_path / "archive"
    for name in ("a.csv", "late/b.csv"):
        write_file(inbox / name, ",".join(LOAN_SNAPSHOTS.names), "1,,,,,,2021-05-23")
        ingest_incremental(
            spark, str(inbox), LOAN_SNAPSHOTS, root, progress, str(archive)
        )
        assert not list(inbox.rglob("*.csv")) and list(archive.rglob(name))
    assert spark.read.parquet(root).count() == 2

    reused_path = Path(
        write_file(inbox / "a.csv", ",".join(LOAN_SNAPSHOTS.names), "2,,,,,,2021-05-24")
    )
    with pytest.raises(DataQualityError, match="new names"):
        ingest_incremental(
            spark, str(inbox), LOAN_SNAPSHOTS, root, progress, str(archive)
        )
    assert reused_path.exists()


def test_failed_run_leaves_files_in_inbox(spark, tmp_path, root, progress):
    file = Path(
        write_file(tmp_path / "inbox" / "a.csv", "a,b,c,d,e,f,g", "1,,,,,,2021-05-23")
    )
    with pytest.raises(StreamingQueryException):
        ingest_incremental(
            spark, str(file.parent), LOAN_SNAPSHOTS, root, progress, f"{root}.done"
        )
    assert file.exists()


def test_backlog_ingestion_respects_max_batch_bytes(spark, tmp_path, root, progress):
    inbox, days = tmp_path / "inbox", (MAY_23, MAY_24)
    for n in range(6):
        lines = (f"{n},,,,,,{day}" for day in days)
        file_stat = Path(
            write_file(inbox / f"{n}.csv", ",".join(LOAN_SNAPSHOTS.names), *lines)
        ).stat()
    options = {"max_batch_bytes": 2 * file_stat.st_size, "mixed_dates": True}
    query = ingest_incremental(
        spark, str(inbox), LOAN_SNAPSHOTS, root, progress, **options
    )
    query.awaitTermination()
    assert [batch.numInputRows for batch in query.recentProgress] == [4, 4, 4]
    stored_df = spark.read.parquet(root).select("loan_id", "insert_date")
    assert collect_sorted_rows(stored_df) == [
        (n, day) for n in range(6) for day in days
    ]
    assert len(stored_df.inputFiles()) == 3 * len(days)


def test_streaming_counts_match_batch_counts(
    spark, awkward_dir, tmp_path, root, progress, replayed
):
    snapshots = datasets.loan_snapshots(spark, awkward_dir)
    source = ParquetStreamSource(spark, tmp_path / "in", LOAN_SNAPSHOTS)
    tracker = LiveTracker(spark, root)
    for batch_df in snapshots.randomSplit([1.0, 1.0], seed=1):
        source.deliver(batch_df)
        replayed(lambda: tracker.follow(source.stream, progress))
    counts = tracker.read()
    assert collect_sorted_rows(counts) == collect_sorted_rows(
        compute_daily_counts(snapshots).to(counts.schema)
    )


def test_query_with_trigger_interval_stays_active(spark, tmp_path, root, progress):
    source = ParquetStreamSource(spark, tmp_path / "in", LOAN_SNAPSHOTS)
    tracker = LiveTracker(spark, root)
    query = tracker.follow(source.stream, progress, interval="100 milliseconds")
    try:
        for expected_count in (1, 2):
            source.deliver(make_loans_df(spark, (MAY_23, 1, "A")))
            deadline = time.monotonic() + 120
            while collect_sorted_rows(tracker.read()) != [
                ("A", expected_count, "2021-05-23")
            ]:
                assert query.isActive and time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        query.stop()


def test_keeps_latest_upload_regardless_of_arrival_order(
    spark, tmp_path, root, progress
):
    source = ParquetStreamSource(spark, tmp_path / "in", FILE_LINES)
    tracker = LiveUploadTracker(spark, root)

    def ingest_upload(hour, *lines):
        source.deliver(make_file_lines_df(spark, (MAY_23, hour, lines)))
        tracker.follow(source.stream, progress).awaitTermination()
        return collect_sorted_rows(tracker.read())

    ingest_upload(2, "loan_category", "REPLACED")
    ingest_upload(5, "loan_category", "A")
    ingest_upload(1, "loan_category", "OUTDATED")
    assert ingest_upload(5, "id,LOAN_CATEGORY", "1,A") == [
        ("A", 2, MAY_23, datetime(2021, 5, 23, 5))
    ]
    assert ingest_upload(9, "loan_category") == []
    assert ingest_upload(5, "loan_category", "A") == []


def test_deduplicates_purchases_across_batches(
    spark, awkward_dir, tmp_path, root, progress, replayed
):
    purchases = datasets.purchases(spark, awkward_dir)
    source = ParquetStreamSource(spark, tmp_path / "in", PURCHASES)
    deduplicated = DeduplicatedPurchases(spark, root)
    for batch_df in purchases.randomSplit([1.0, 1.0], seed=1):
        source.deliver(batch_df)
        replayed(
            lambda: deduplicated.follow(source.stream, progress),
            DeduplicatedPurchases,
            "append",
        )

    stored_df = deduplicated.read()
    assert collect_sorted_rows(stored_df.drop("insert_date")) == collect_sorted_rows(
        purchases.drop("insert_date").distinct()
    )
    assert set(collect_sorted_rows(stored_df)) <= set(collect_sorted_rows(purchases))


def test_future_event_time_does_not_drop_late_purchases(
    spark, awkward_dir, tmp_path, root, progress, replayed
):
    purchases = datasets.purchases(spark, awkward_dir)
    is_future = F.year("invoicedate") > 2050
    source = ParquetStreamSource(spark, tmp_path / "in", PURCHASES)
    revenue = LiveHourlyRevenue(spark, root)
    remaining_df = purchases.filter(~is_future.eqNullSafe(True))
    for batch_df in (
        purchases.filter(is_future),
        *remaining_df.randomSplit([1.0, 1.0], seed=1),
    ):
        source.deliver(batch_df)
        replayed(lambda: revenue.follow(source.stream, progress))

    expected_sql = """
        SELECT date_trunc('hour', invoicedate) AS hour_start, country, count(*) AS line_count,
               coalesce(sum(quantity * unitprice), 0)::DECIMAL(38, 3) AS spend
        FROM user_purchase WHERE invoicedate IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(revenue.read(), expected_sql, awkward_dir)


def test_behavior_metric_is_independent_of_stream_arrival_order(
    spark, awkward_dir, tmp_path, root, progress, replayed
):
    tables = datasets.purchases(spark, awkward_dir), datasets.reviews(
        spark, awkward_dir
    )
    purchase_source = ParquetStreamSource(spark, tmp_path / "purchases", PURCHASES)
    review_source = ParquetStreamSource(spark, tmp_path / "reviews", REVIEWS)
    metric = LiveBehaviorMetric(spark, root)
    early_df, late_df = tables[0].randomSplit([1.0, 1.0], seed=1)
    for source, batch_df in (
        (purchase_source, early_df),
        (review_source, tables[1]),
        (purchase_source, late_df),
    ):
        source.deliver(batch_df)
        replayed(
            lambda: metric.follow(
                purchase_source.stream, review_source.stream, progress
            )
        )
        assert metric.read().isEmpty() == (batch_df is early_df)
    sql_df = spark.sql(f"SELECT * FROM parquet.`{root}/metric`")
    assert (
        collect_sorted_rows(metric.read())
        == collect_sorted_rows(sql_df)
        == collect_sorted_rows(customer_behavior_metric(*tables))
    )
    assert collect_sorted_rows(metric.read_all_buyers()) == collect_sorted_rows(
        customer_behavior_metric(*tables, "left")
    )
