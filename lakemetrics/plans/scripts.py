"""Run user-supplied SQL scripts against the lake's tables."""

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from lakemetrics.sources import datasets
from lakemetrics.sources.catalog import ensure_namespace
from lakemetrics.sources.scratch import create_scratch_lake, make_unique_name

_COMMENT = r"--[^\n]*|/\*.*?\*/"
_QUOTED = r"""\b[rR]'[^']*'|\b[rR]"[^"]*"|'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`"""
_STATEMENT = re.compile(rf"(?:{_COMMENT}|{_QUOTED}|[^;])++", re.DOTALL)
_EMPTY_STATEMENT = re.compile(rf"(?:{_COMMENT}|\s)*+", re.DOTALL)

# Rebuilds :target with the total and :category row counts per date and branch.
BRANCH_CATEGORY_SCRIPT = """
DROP TABLE IF EXISTS IDENTIFIER(:target);

CREATE TABLE IDENTIFIER(:target) USING parquet AS
SELECT insert_date, branch, count(*) AS row_count,
       count_if(loan_category = :category) AS category_count
FROM IDENTIFIER(:snapshots)
GROUP BY insert_date, branch;

SELECT * FROM IDENTIFIER(:target);
"""


def split_statements(script: str) -> list[str]:
    """Split a SQL script on semicolons outside quotes and comments.

    Nested comments and BEGIN ... END blocks are not supported.
    """
    statements = _STATEMENT.findall(script)
    return [stmt.strip() for stmt in statements if not _EMPTY_STATEMENT.fullmatch(stmt)]


def run_sql(
    spark: SparkSession, query: str, args: Mapping[str, Any] | None = None
) -> DataFrame:
    """Run one or more statements in order, and return the result of the last.

    Each statement completes before the next starts, and a failure aborts the script. ``args`` are
    bound to ``:name`` parameter markers as values, never as SQL; use ``IDENTIFIER(:name)`` for
    table names.
    """
    statements = split_statements(query)
    if not statements:
        raise ValueError("there is no statement to run")
    params = dict(args or {})
    for statement in statements[:-1]:
        # Commands run eagerly, but queries (e.g. assert_true checks) are lazy and need an action.
        spark.sql(statement, params).write.format("noop").mode("append").save()
    return spark.sql(statements[-1], params)


def warehouse_sql_script_query(
    spark: SparkSession, data_dir: str, category: str = "CAR, USED"
) -> DataFrame:
    """Run the branch script twice and return daily total and category loan counts per branch."""
    lake = create_scratch_lake(spark)
    view_name = make_unique_name("loan_snapshots")
    ensure_namespace(spark, lake.namespace, lake.warehouse)
    datasets.loan_snapshots(spark, data_dir).createTempView(view_name)
    args = {
        "snapshots": view_name,
        "target": lake.table("branch_counts"),
        "category": category,
    }
    try:
        run_sql(spark, BRANCH_CATEGORY_SCRIPT, args)
        return run_sql(spark, BRANCH_CATEGORY_SCRIPT, args)
    finally:
        spark.catalog.dropTempView(view_name)
