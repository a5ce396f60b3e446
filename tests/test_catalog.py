"""Tests for catalog table definitions and SQL script execution."""

import pytest
from pyspark.sql import functions as F

from lakemetrics.plans.scripts import run_sql, split_statements
from lakemetrics.schemas import LOAN_TRACKER
from lakemetrics.sources.catalog import (
    describe_tables,
    ensure_namespace,
    register_external_table,
    register_partitions,
    replace_managed_table,
)
from lakemetrics.sources.writers import publish_partition, write_parquet
from tests.builders import MAY_23, MAY_24, MAY_25, read_all_files, make_df
from tests.compare import collect_sorted_rows


@pytest.fixture
def table(spark, lake) -> str:
    ensure_namespace(spark, lake.namespace, lake.warehouse)
    return lake.table("counts")


@pytest.fixture
def counts(spark):
    return make_df(spark, LOAN_TRACKER, [("HOME", 2, "2021-05-23")])


def test_redefining_external_table_preserves_files(spark, lake, counts, tmp_path):
    location = str(tmp_path / "it's 100% here")
    write_parquet(counts, location)
    files_before = read_all_files(location)
    for _ in range(2):
        register_external_table(
            spark, lake.table("t"), LOAN_TRACKER, "parquet", location
        )
    assert collect_sorted_rows(spark.table(lake.table("t"))) == collect_sorted_rows(
        counts
    )
    assert read_all_files(location) == files_before


def test_partitions_become_visible_after_registration(
    spark, lake, table, counts, tmp_path
):
    root = lake.stage_tracker
    custom_location = str(tmp_path / "else where")
    publish_partition(counts, root, MAY_23)
    register_external_table(
        spark, table, LOAN_TRACKER, "parquet", root, ["insert_date"]
    )
    publish_partition(counts, root, MAY_24)
    write_parquet(counts.drop("insert_date"), custom_location)
    assert spark.table(table).count() == 1

    for _ in range(2):
        register_partitions(spark, table)
        register_partitions(spark, table, {MAY_25: custom_location})
    assert collect_sorted_rows(spark.table(table)) == [
        ("HOME", 2, str(d)) for d in (MAY_23, MAY_24, MAY_25)
    ]
    assert collect_sorted_rows(describe_tables(spark, [table])) == [
        ("counts", "external", 3, "insert_date", 3)
    ]


def test_managed_table_is_loaded_by_column_name_and_fully_replaced(
    spark, table, counts
):
    for _ in range(2):
        replace_managed_table(
            spark, table, LOAN_TRACKER, counts.select(counts.columns[::-1])
        )
    assert collect_sorted_rows(spark.table(table)) == collect_sorted_rows(counts)
    replace_managed_table(spark, table, LOAN_TRACKER)
    assert collect_sorted_rows(describe_tables(spark, [table])) == [
        ("counts", "managed", 3, None, 0)
    ]


def test_managed_table_is_unchanged_after_invalid_input_or_redefinition(
    spark, lake, table, counts
):
    replace_managed_table(spark, table, LOAN_TRACKER, counts)
    invalid_cast_df = counts.withColumn("count", F.col("loan_category").cast("bigint"))
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        replace_managed_table(spark, table, LOAN_TRACKER, invalid_cast_df)
    oversized_category_df = counts.withColumn("loan_category", F.lit("w" * 101))
    with pytest.raises(Exception, match="loan_category"):
        replace_managed_table(spark, table, LOAN_TRACKER, oversized_category_df)
    with pytest.raises(ValueError, match="managed"):
        register_external_table(
            spark, table, LOAN_TRACKER, "parquet", lake.stage_tracker
        )
    assert collect_sorted_rows(spark.table(table)) == collect_sorted_rows(counts)


def test_split_statements_ignores_semicolons_in_quotes_and_comments():
    statements = [
        "SELECT 'a;\\';', \"b;\", `c;`",
        "SELECT r'\\' -- it's; here\n, 2",
        "/* ; */ END",
    ]
    assert split_statements(";\n".join(statements) + ";; -- done;") == statements


# Synthetic values that would alter the statement if they were interpolated into the SQL text.
@pytest.mark.parametrize(
    "value", ["x'; DROP TABLE t; --", "\\", ":table", "${spark.app.name}"]
)
def test_parameter_binding_prevents_sql_injection(spark, table, value):
    script = """CREATE TABLE IDENTIFIER(:table) USING parquet AS SELECT :value AS v;
                SELECT * FROM IDENTIFIER(:table)"""
    assert collect_sorted_rows(
        run_sql(spark, script, {"table": table, "value": value})
    ) == [(value,)]


@pytest.mark.parametrize(
    "failing", ["DROP TABLE no_such_table", "SELECT assert_true(1 = 2)"]
)
def test_failed_statement_aborts_script(spark, table, failing):
    script = f"""CREATE TABLE IDENTIFIER(:t) (n INT) USING parquet;
                 INSERT INTO IDENTIFIER(:t) VALUES (1);
                 {failing};
                 INSERT INTO IDENTIFIER(:t) VALUES (2)"""
    with pytest.raises(Exception, match="no_such_table|not true"):
        run_sql(spark, script, {"t": table})
    assert collect_sorted_rows(spark.table(table)) == [(1,)]
