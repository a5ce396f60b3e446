"""Namespaces, external tables and managed tables in the session's catalog."""

import json
from collections.abc import Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakemetrics.errors import DataQualityError
from lakemetrics.functions.dates import DateLike, as_date
from lakemetrics.functions.text import quote_identifier
from lakemetrics.operators.conform import fits_widths
from lakemetrics.schemas import replace_varchar_with_string
from lakemetrics.sources.files import Folder


def _format_column_ddl(schema: StructType) -> str:
    return ", ".join(
        f"{quote_identifier(f.name)} {f.dataType.simpleString()}" for f in schema
    )


def ensure_namespace(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a namespace if it does not exist. ``location`` is the root for its managed tables."""
    statement = "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)"
    args = {"name": name}
    if location is not None:
        statement += " LOCATION :location"
        args["location"] = Folder(spark, location).uri()
    spark.sql(statement, args)


def _drop_table(spark: SparkSession, table: str) -> None:
    if namespace := table.rpartition(".")[0]:
        ensure_namespace(spark, namespace)
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:table)", {"table": table})


def register_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    fmt: str,
    location: str,
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Create or replace an external table over existing files without modifying them.

    Creates the namespace if needed and registers existing partitions. Raises ``ValueError`` if a
    managed table has the same name, since dropping it would delete its data.
    """
    if (
        spark.catalog.tableExists(name)
        and spark.catalog.getTable(name).tableType == "MANAGED"
    ):
        raise ValueError(
            f"{name} is a managed table; redefining it would delete its data"
        )
    folder = Folder(spark, location)
    folder.create()

    statement = f"CREATE TABLE IDENTIFIER(:name) ({_format_column_ddl(schema)}) USING {quote_identifier(fmt)}"
    args = {"name": name, "location": folder.uri()}
    if options:
        clauses = (
            f"{quote_identifier(key)} = :option_{index}"
            for index, key in enumerate(options)
        )
        statement += f" OPTIONS ({', '.join(clauses)})"
        args |= {
            f"option_{index}": value for index, value in enumerate(options.values())
        }
    if partition_by:
        statement += (
            f" PARTITIONED BY ({', '.join(map(quote_identifier, partition_by))})"
        )

    _drop_table(spark, name)
    spark.sql(f"{statement} LOCATION :location", args)
    if partition_by:
        register_partitions(spark, name)


def register_partitions(
    spark: SparkSession,
    name: str,
    locations: Mapping[DateLike, str] | None = None,
    relocate: bool = False,
) -> None:
    """Register a table's ``insert_date`` partitions in the catalog. Idempotent.

    ``locations`` maps dates to arbitrary partition paths. If omitted, new partitions are
    discovered under the table's location. Already registered partitions keep their location
    unless ``relocate`` is set.
    """
    if locations is None:
        spark.catalog.recoverPartitions(name)
    elif locations:
        statement = "ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS"
        args = {"name": name}
        for index, (day, location) in enumerate(locations.items()):
            statement += (
                f" PARTITION (insert_date = '{as_date(day)}') LOCATION :folder_{index}"
            )
            args[f"folder_{index}"] = Folder(spark, location).uri()
        spark.sql(statement, args)
        for index, day in enumerate(locations if relocate else ()):
            clause = f"PARTITION (insert_date = '{as_date(day)}') SET LOCATION :folder_{index}"
            spark.sql(f"ALTER TABLE IDENTIFIER(:name) {clause}", args)
        spark.catalog.refreshTable(name)


def replace_managed_table(
    spark: SparkSession, name: str, schema: StructType, df: DataFrame | None = None
) -> None:
    """Drop and recreate a managed table, and load ``df`` into it by column name.

    The rows are written once, to a new versioned folder in the namespace's location, and validated
    before the old table is dropped. Invalid input therefore leaves the table unchanged, and a
    later process can restore it with ``attach_managed_table``.
    """
    attach_managed_table(spark, name, schema)
    loads = _get_loads_folder(spark, name)
    file_schema = replace_varchar_with_string(schema)
    with loads.staging() as staging_dir:
        path = f"{loads.path}/{staging_dir}/rows"
        if df is None:
            Folder(spark, path).create()
        else:
            df.select(*map(quote_identifier, schema.names)).to(
                file_schema
            ).write.parquet(path)
            staged_df = spark.read.schema(file_schema).parquet(path)
            if not staged_df.filter(~fits_widths(schema)).isEmpty():
                raise DataQualityError(
                    f"some text is too wide for {name} ({_format_column_ddl(schema)})"
                )
        loads.move(
            f"{staging_dir}/rows", f"{max(map(int, loads.names()), default=0) + 1:08d}"
        )
    _drop_table(spark, name)
    attach_managed_table(spark, name, schema)


def attach_managed_table(spark: SparkSession, name: str, schema: StructType) -> None:
    """Point a managed table at its latest loaded version, if any, without modifying data files.

    This restores a table that is missing from the catalog, as happens in every new process with
    Spark's default in-memory catalog.
    """
    loads = _get_loads_folder(spark, name)
    if versions := loads.names():
        args = {"name": name, "location": f"{loads.uri()}/{versions[-1]}"}
        columns = _format_column_ddl(schema)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({columns}) USING parquet",
            args,
        )
        spark.sql("ALTER TABLE IDENTIFIER(:name) SET LOCATION :location", args)
        spark.catalog.refreshTable(name)


def _get_loads_folder(spark: SparkSession, name: str) -> Folder:
    namespace, _, table = name.rpartition(".")
    namespace = namespace or spark.catalog.currentDatabase()
    ensure_namespace(spark, namespace)
    namespace_location = unquote(spark.catalog.getDatabase(namespace).locationUri)
    return Folder(spark, f"{namespace_location}/{table.strip('`').lower()}.loads")


def describe_tables(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """Return one row per table with its type, column count, partition columns and row count."""

    def describe_table(name: str) -> DataFrame:
        statement = "DESCRIBE TABLE EXTENDED IDENTIFIER(:name) AS JSON"
        metadata = json.loads(spark.sql(statement, {"name": name}).first()[0])
        partition_columns = ", ".join(metadata.get("partition_columns", []))
        return spark.table(name).select(
            F.lit(metadata["table_name"]).alias("table_name"),
            F.lit(metadata["type"].lower()).alias("table_kind"),
            F.lit(len(metadata["columns"])).alias("column_count"),
            F.lit(partition_columns or None).cast("string").alias("partition_column"),
            F.count("*").alias("row_count"),
        )

    return reduce(DataFrame.unionByName, map(describe_table, names))
