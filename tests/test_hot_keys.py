"""Test job correctness and task balance under skew, with a third of the rows on one hot key.

The jobs run in a subprocess without the library's preferred settings. Per-task shuffle read
metrics come from its Spark event log.
"""

import json
import subprocess
import sys
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from lakemetrics.queries import QUERIES
from tests.awkward import write_tables
from tests.builders import MAY_23
from tests.compare import collect_sorted_rows

JOB_NAMES = ["loan_change_feed", "products_bought_together", "linked_borrower_groups"]
N_ROWS = 60_000
N_HOT_KEY_ROWS = N_ROWS // 3


def make_skewed_rows() -> tuple[list[tuple], list[tuple]]:
    """Generate snapshots and purchases where one loan and one invoice each have a third of the rows.

    Each row of the hot loan has a different borrower.
    """
    snapshots, purchases = [], []
    for n in range(N_ROWS):
        is_hot = n % 3 == 0
        day = MAY_23 + timedelta(n % 4)
        loan, borrower = (0, -1 - n) if is_hot else (1 + n // 6, n // 4)
        snapshots.append((loan, borrower, "A", None, Decimal(n // 5), None, day))
        invoice, product = ("hot", n // 3) if is_hot else (str(n // 6), n * n % 2003)
        purchases.append((invoice, str(product), None, 1, None, None, None, None, day))
    return snapshots, purchases


def run_logged(folder: str) -> None:
    """Run the jobs with event logging. The only tuning scales Spark's default sizes down to the data."""
    settings = {
        "spark.master": "local[4]",
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": f"{folder}/scratch",
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": f"{folder}/events",
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.autoBroadcastJoinThreshold": "100",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.files.maxPartitionBytes": "1m",
    }
    spark = SparkSession.builder.config(map=settings).getOrCreate()
    for table in ("loan_snapshots", "user_purchase"):
        df = spark.read.parquet(f"{folder}/{table}.parquet").repartition(32)
        df.write.parquet(f"{folder}/dealt/{table}.parquet")
    for name in JOB_NAMES:
        spark.sparkContext.setLocalProperty("query", name)
        QUERIES[name](spark, f"{folder}/dealt").write.parquet(
            f"{folder}/results/{name}"
        )
    spark.stop()


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    folder, (snapshots, purchases) = tmp_path_factory.mktemp("hot"), make_skewed_rows()
    write_tables(folder, loan_snapshots=snapshots, user_purchase=purchases)
    (folder / "events").mkdir()
    code = f"from {__name__} import run_logged; run_logged({str(folder)!r})"
    repo_root = Path(__file__).parents[1]
    subprocess.run([sys.executable, "-c", code], cwd=repo_root, check=True, timeout=600)
    return folder


@pytest.fixture(scope="module")
def most_rows_in_a_task(folder) -> dict[str, int]:
    query_by_stage = {}
    max_rows_by_query = defaultdict(int)
    [event_log] = (folder / "events").glob("local-*")
    for event in map(json.loads, event_log.read_text("utf-8").splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            query_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"].get(
                "query"
            )
        elif event["Event"] == "SparkListenerTaskEnd":
            name = query_by_stage[event["Stage ID"]]
            shuffle_metrics = event["Task Metrics"]["Shuffle Read Metrics"]
            max_rows_by_query[name] = max(
                max_rows_by_query[name], shuffle_metrics["Total Records Read"]
            )
    return max_rows_by_query


@pytest.mark.parametrize("name", JOB_NAMES)
def test_task_shuffle_read_is_below_half_of_hot_key_rows(most_rows_in_a_task, name):
    assert 0 < most_rows_in_a_task[name] < N_HOT_KEY_ROWS / 2


def test_hot_invoice_is_counted_in_every_frequent_pair(spark, folder):
    baskets = defaultdict(set)
    for invoice, product, *_ in make_skewed_rows()[1]:
        baskets[invoice].add(product)
    assert baskets.pop("hot") >= set().union(*baskets.values())
    non_hot_pair_counts = Counter(
        pair for basket in baskets.values() for pair in combinations(sorted(basket), 2)
    )
    actual = collect_sorted_rows(
        spark.read.parquet(f"{folder}/results/products_bought_together")
    )
    assert [row[:3] for row in actual] == sorted(
        (*pair, n + 1) for pair, n in non_hot_pair_counts.items() if n >= 2
    )


def test_hot_loan_borrowers_form_one_connected_component(spark, folder):
    """Apart from the hot loan, each group has three borrowers sharing two loans."""
    borrowers = sorted({borrower for _, borrower, *_ in make_skewed_rows()[0]})
    expected = [
        (b, borrowers[0], N_HOT_KEY_ROWS, 1) if b < 0 else (b, b - b % 3, 3, 2)
        for b in borrowers
    ]
    assert (
        collect_sorted_rows(
            spark.read.parquet(f"{folder}/results/linked_borrower_groups")
        )
        == expected
    )
