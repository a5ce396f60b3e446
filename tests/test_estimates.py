"""Test that sketches and samples match exact results within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from lakemetrics.queries import QUERIES
from lakemetrics.reports.quality.snapshots import loan_audit_sample
from lakemetrics.schemas import LOAN_SNAPSHOTS, PURCHASES, replace_varchar_with_string
from lakemetrics.sources import datasets
from tests.compare import collect_sorted_rows, run_duckdb


@pytest.fixture(scope="module")
def crowded_dir(spark, tmp_path_factory) -> str:
    """Write data with far more distinct borrowers, amounts and products than a sketch tracks exactly."""
    folder = tmp_path_factory.mktemp("crowded")
    df = spark.range(0, 400_000, numPartitions=4).selectExpr(
        "id AS loan_id",
        "pmod(xxhash64(id), 150000) AS customerid",
        "if(id % 5 = 0, NULL, 'HOME') AS loan_category",
        "cast(exp(rand(1) * 12) - 50 AS decimal(14, 2)) AS amount",
        "cast(floor(exp(rand(2) * 14)) AS string) AS stockcode",
        "1 AS quantity",
        "date_add(DATE '2021-05-30', cast(id % 3 AS int)) AS insert_date",
    )
    for name, schema in (
        ("loan_snapshots", LOAN_SNAPSHOTS),
        ("user_purchase", PURCHASES),
    ):
        df.to(replace_varchar_with_string(schema)).write.parquet(
            str(folder / f"{name}.parquet")
        )
    return str(folder)


@pytest.fixture(params=["sample", "awkward", "empty", "crowded"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def index_by_key(result, n_key_columns: int) -> dict:
    rows = collect_sorted_rows(result)
    by_key = {row[:n_key_columns]: row[n_key_columns:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def test_borrower_estimates_are_within_five_percent(spark, data_dir):
    sql = """
        SELECT kind, date_trunc(kind, insert_date)::DATE, loan_category,
               count(*), count(DISTINCT customerid)
        FROM (SELECT *, unnest(['day', 'week', 'month']) AS kind FROM loan_snapshots)
        WHERE customerid IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(run_duckdb(sql, data_dir), 3)
    estimated = index_by_key(QUERIES["approx_distinct_borrowers"](spark, data_dir), 3)
    assert estimated.keys() == exact.keys()
    for key, (row_count, borrower_count) in exact.items():
        assert estimated[key] == (
            row_count,
            pytest.approx(borrower_count, rel=0.05, abs=2),
        )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    sql = """SELECT insert_date, loan_category, list(amount ORDER BY amount)
             FROM loan_snapshots WHERE amount IS NOT NULL GROUP BY ALL"""
    exact = index_by_key(run_duckdb(sql, data_dir), 2)
    estimated = index_by_key(QUERIES["approx_amount_quantiles"](spark, data_dir), 2)
    assert estimated.keys() == exact.keys()
    for key, (count, *quantiles) in estimated.items():
        [amounts], tolerance = exact[key], 0.005 * count + 1
        assert count == len(amounts) and quantiles == sorted(quantiles)
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, amount) + 1
            max_rank = bisect_right(amounts, amount)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * count <= max_rank + tolerance
            )


def test_frequent_products_are_reported_and_rare_products_excluded(spark, data_dir):
    sql = """
        SELECT week, stockcode, count(*), (sum(count(*)) OVER (PARTITION BY week))::BIGINT
        FROM (SELECT *, date_trunc('week', insert_date)::DATE AS week FROM user_purchase)
        WHERE stockcode IS NOT NULL AND quantity > 0 GROUP BY week, stockcode"""
    exact = index_by_key(run_duckdb(sql, data_dir), 2)
    reported = index_by_key(QUERIES["approx_frequent_products"](spark, data_dir), 2)
    assert reported.keys() >= {
        key for key, (n, week_total) in exact.items() if n >= 0.005 * week_total
    }
    for key, (estimate, reported_total) in reported.items():
        line_count, week_total = exact[key]
        assert reported_total == week_total and line_count >= 0.003 * week_total
        assert abs(estimate - line_count) <= 0.001 * week_total


def test_audit_sample_draws_up_to_twenty_loans_per_stratum(spark, data_dir):
    sql = """SELECT insert_date, loan_category, list(DISTINCT loan_id)
             FROM loan_snapshots WHERE loan_id IS NOT NULL GROUP BY ALL"""
    strata = index_by_key(run_duckdb(sql, data_dir), 2)
    sample_df = QUERIES["loan_audit_sample"](spark, data_dir)
    groups = sample_df.groupBy("insert_date", "loan_category", "stratum_size")
    samples_by_stratum = index_by_key(groups.agg(F.collect_list("loan_id")), 2)
    assert samples_by_stratum.keys() == strata.keys()
    for key, (size, loan_ids) in samples_by_stratum.items():
        assert size == len(strata[key][0]) and set(loan_ids) <= set(strata[key][0])
        assert len(loan_ids) == len(set(loan_ids)) == min(size, 20)


def test_audit_sample_is_unbiased_and_deterministic_per_seed(spark, sample_dir):
    snapshots_df = datasets.loan_snapshots(spark, sample_dir)
    sample = collect_sorted_rows(loan_audit_sample(snapshots_df))
    assert (
        collect_sorted_rows(
            loan_audit_sample(snapshots_df.union(snapshots_df).repartition(5))
        )
        == sample
    )
    assert collect_sorted_rows(loan_audit_sample(snapshots_df, seed=1)) != sample

    sql = "SELECT insert_date, loan_category, median(loan_id) FROM loan_snapshots GROUP BY ALL"
    medians = index_by_key(run_duckdb(sql, sample_dir), 2)
    below_median = [
        loan_id < medians[day, category][0]
        for day, category, loan_id, size in sample
        if size >= 100
    ]
    assert 0.45 < sum(below_median) / len(below_median) < 0.55
