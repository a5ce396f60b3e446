"""Helpers for comparing Spark results with reference SQL run by DuckDB on the same data."""

import inspect
import math
import re
from collections.abc import Callable, Iterable
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DATA_FOLDERS = ["sample", "awkward", "empty"]


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def _sort_key(row: tuple) -> list:
    """Build a sort key that compares floats last, so rounding errors do not reorder rows."""
    values = sorted(row, key=lambda value: isinstance(value, float))
    return [(value is not None, type(value).__name__, value) for value in values]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(map(tuple, rows), key=_sort_key)


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the result's rows as tuples, sorted with nulls first."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    for row, expected_row in zip(actual, expected):
        assert row == expected_row or all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column types and rows match the SQL result, ignoring row order."""
    actual = result.toArrow()
    expected = run_duckdb(sql, data_dir)
    columns = [
        [(field.name, str(field.type)) for field in t.schema]
        for t in (actual, expected)
    ]
    assert columns[0] == columns[1], f"{columns[0]} != {columns[1]}"
    assert_same_rows(collect_sorted_rows(actual), collect_sorted_rows(expected))


def read_reference_sql(query: Callable, name: str) -> str:
    return Path(inspect.getfile(query)).with_name(f"{name}.sql").read_text("utf-8")


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. This is the final adaptive plan if ``df`` has been collected."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def compare_queries_in_parallel(
    request, spark: SparkSession, queries: dict[str, Callable]
) -> dict[tuple[str, str], Future]:
    """Compare each selected (data, name) case in a test module with its query's reference SQL.

    Small queries are dominated by single-threaded planning, so the cases run concurrently.
    """

    def check_query(data_dir: str, name: str) -> None:
        sql = read_reference_sql(queries[name], name)
        result = queries[name](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result)
        )
        assert_matches_sql(result, sql, data_dir)

    cases = [
        (item.callspec.params["data"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module and request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            (data, name): pool.submit(
                check_query, request.getfixturevalue(f"{data}_dir"), name
            )
            for data, name in cases
        }
