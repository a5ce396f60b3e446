"""Erase former customers from the lake's tables without changing loan counts or revenue.

Their loans and purchases are retained with a null customer ID. Their reviews and behaviour metric
rows are deleted. Only partitions that reference a former customer are rewritten.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakemetrics.errors import DataQualityError
from lakemetrics.functions.dates import DateLike, as_date
from lakemetrics.lake import Lake
from lakemetrics.operators.behavior import with_review_keys
from lakemetrics.operators.joins import join_null_safe, materialize_lookup
from lakemetrics.operators.uploads import read_records
from lakemetrics.plans.purchases import load_purchases
from lakemetrics.plans.raw import read_uploads
from lakemetrics.plans.warehouse import attach_lake, get_metric_table_name
from lakemetrics.schemas import BEHAVIOR_METRIC, REVIEWS, replace_varchar_with_string
from lakemetrics.sources.catalog import attach_managed_table, replace_managed_table
from lakemetrics.sources.files import Folder
from lakemetrics.sources.folders import Layout, list_stored_dates
from lakemetrics.sources.scratch import materialize
from lakemetrics.sources.snapshots import CsvSnapshots
from lakemetrics.sources.writers import replace_folders

log = logging.getLogger(__name__)

_CHANGE_FEED_TABLE = "loan_changes"
_GROUP_KEYS = ["table_name", "insert_date"]
_CUSTOMER_COUNTS_SCHEMA = (
    "table_name string, insert_date date, customer bigint, count bigint"
)


def _partition_folder_name() -> Column:
    return F.concat(F.lit(Layout.KEYED.prefix), F.col("insert_date").cast("string"))


@dataclass(frozen=True)
class _DatePartitionedTable:
    """A table of ``insert_date=`` folders, whose rows stay when their customer is erased."""

    name: str
    root: str
    fmt: str = "parquet"

    folder_columns = ("insert_date",)

    def holds_rows(self, spark: SparkSession) -> bool:
        """Return whether partitions exist. Raise on other entries, which cannot be rewritten."""
        names = Folder(spark, self.root).names()
        prefix = f"{self.folder_columns[0]}="
        if not all(name.startswith(prefix) for name in names):
            raise DataQualityError(f"{self.root} has files outside {prefix} folders")
        return bool(names)

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        """Read the rows under ``root``, adding ``_folder``, ``_date`` and ``_customer`` columns."""
        if self.fmt == "csv":
            snapshots = CsvSnapshots(spark, root, list_stored_dates(spark, root))
            df = snapshots.records(snapshots.columns() or ["customerid"])
        else:
            df = spark.read.parquet(root, mergeSchema=True)
        has_customer_id = "customerid" in map(str.lower, df.columns)
        raw_id = F.col("customerid") if has_customer_id else F.lit(None)
        day = F.col("insert_date")
        customer_id = raw_id.try_cast("bigint")
        return df.withColumns(
            {
                "_folder": _partition_folder_name(),
                "_date": day,
                "_customer": customer_id,
            }
        )

    def folders_naming(self, former: DataFrame, former_counts: DataFrame) -> DataFrame:
        """Return each ``_folder`` with a former customer, possibly with duplicates.

        ``former_counts`` holds the former customers' row counts per date in this table.
        """
        return former_counts.select(_partition_folder_name().alias("_folder"))

    def clean(self, df: DataFrame) -> DataFrame:
        """Erase the customer from rows flagged as ``_former``."""
        return df.withColumn(
            "customerid", F.when(F.isnull("_former"), F.col("customerid"))
        )


class _ReviewTable(_DatePartitionedTable):
    """The review partitions written by ``store_reviews``. Erasure deletes the customer's rows."""

    folder_columns = ("delivery", "week")

    def read(self, spark: SparkSession, root: str) -> DataFrame:
        schema = (
            replace_varchar_with_string(REVIEWS)
            .add("delivery", StringType())
            .add("week", StringType())
        )
        # This runs per row, so avoid a regex, which would be tried at every position in the path.
        relative_path = F.substring_index("_metadata.file_path", "/", -3)
        folder = F.url_decode(F.substring_index(relative_path, "/", 2))
        df = spark.read.schema(schema).parquet(root).withColumn("_folder", folder)
        renames = {"review_date": "_date", "customerid": "_customer"}
        return with_review_keys(df).withColumnsRenamed(renames)

    def folders_naming(self, former: DataFrame, former_counts: DataFrame) -> DataFrame:
        # Scan the table, since the delivery partition cannot be derived from the review date.
        df = self.read(former.sparkSession, self.root)
        return df.join(former.toDF("_customer"), "_customer", "left_semi").select(
            "_folder"
        )

    def clean(self, df: DataFrame) -> DataFrame:
        return df.filter(F.isnull("_former"))


def erase_former_customers(
    spark: SparkSession, lake: Lake, cutoff: DateLike
) -> DataFrame:
    """Erase the customers who have no loan, purchase or review dated ``cutoff`` or later.

    Returns one row per table and date, with ``erased_rows`` and the post-erasure ``row_count``,
    ``anonymous_rows`` and distinct ``customers``. The job fails if a table still references a
    former customer. It is safe to rerun, even after an interruption.

    Verbatim copies of source deliveries are not modified. Their folders are logged, and must be
    expired by the lake's owner.
    """
    tables = [
        _DatePartitionedTable("loan_snapshots", lake.raw_loans, lake.raw_format),
        _DatePartitionedTable("archived_loan_snapshots", lake.archived_loans),
        _DatePartitionedTable(_CHANGE_FEED_TABLE, lake.change_feed),
        _DatePartitionedTable("user_purchase", lake.typed_purchases),
        _ReviewTable("classified_movie_review", lake.stage_reviews),
    ]
    for table in tables:
        _restore_missing_folders(spark, lake, table)
    if list_stored_dates(spark, lake.stage_purchases):
        # Load pending staged purchases so their buyers are not misclassified as former customers.
        load_purchases(spark, lake, only_new=True)
    tables = [table for table in tables if table.holds_rows(spark)]

    before = _count_customer_rows(spark, tables)
    former = materialize_lookup(
        _find_former_customers(spark, lake, before, as_date(cutoff))
    )
    to_erase = materialize(before.join(former, "customer", "left_semi"))
    affected = {name for (name,) in to_erase.select("table_name").distinct().collect()}

    # Erase from the metric first: once the other tables are clean, a retry cannot identify the
    # former customers.
    _erase_from_metric(spark, lake, former)
    for table in tables:
        if table.name in affected:
            _rewrite_folders(
                spark,
                lake,
                table,
                _find_affected_folders(table, former, to_erase),
                former,
            )
    attach_lake(spark, lake)

    after = _count_customer_rows(spark, tables) if affected else before
    if not after.join(former, "customer", "left_semi").isEmpty():
        raise RuntimeError("a table still names a former customer")
    _warn_about_raw_copies(spark, lake)
    return _build_erasure_report(before, to_erase, after)


def _count_customer_rows(
    spark: SparkSession, tables: list[_DatePartitionedTable]
) -> DataFrame:
    """Count rows per table, date and customer, including rows with a null customer."""
    groupings = (
        table.read(spark, table.root).groupBy(F.lit(table.name), "_date", "_customer")
        for table in tables
    )
    empty = spark.createDataFrame([], _CUSTOMER_COUNTS_SCHEMA).limit(0)
    return materialize(
        reduce(DataFrame.union, (grouped.count() for grouped in groupings), empty)
    )


def _find_former_customers(
    spark: SparkSession, lake: Lake, seen: DataFrame, cutoff: date
) -> DataFrame:
    """Return customers in ``seen`` with no table or upload activity on or after ``cutoff``."""
    # Ignore change feed dates: a delete is dated after the loan's last snapshot and does not
    # indicate customer activity.
    day = F.when(F.col("table_name") != _CHANGE_FEED_TABLE, F.col("insert_date"))
    last_seen = (
        seen.filter(F.isnotnull("customer"))
        .groupBy("customer")
        .agg(F.max(day).alias("last"))
    )
    former = last_seen.filter(F.isnull("last") | (F.col("last") < cutoff)).select(
        "customer"
    )
    if recent := [
        day for day in list_stored_dates(spark, lake.raw_uploads) if day >= cutoff
    ]:
        uploaded = read_records(read_uploads(spark, lake, recent), ["customerid"])
        borrowers = uploaded.select(
            F.col("customerid").try_cast("bigint").alias("customer")
        )
        return former.join(borrowers.distinct(), "customer", "left_anti")
    return former


def _erase_from_metric(spark: SparkSession, lake: Lake, former: DataFrame) -> None:
    name = get_metric_table_name(spark, lake)
    former_ids = former.toDF("customerid")
    attach_managed_table(spark, name, BEHAVIOR_METRIC)

    def has_former_customers() -> bool:
        return (
            not spark.table(name).join(former_ids, "customerid", "left_semi").isEmpty()
        )

    if spark.catalog.tableExists(name) and has_former_customers():
        retained = spark.table(name).join(former_ids, "customerid", "left_anti")
        replace_managed_table(spark, name, BEHAVIOR_METRIC, retained)
        if has_former_customers():
            raise RuntimeError(f"{name} still names a former customer")


def _find_affected_folders(
    table: _DatePartitionedTable, former: DataFrame, to_erase: DataFrame
) -> list[str]:
    affected = table.folders_naming(
        former, to_erase.filter(F.col("table_name") == table.name)
    )
    return [folder for (folder,) in affected.distinct().collect() if folder is not None]


def _rewrite_folders(
    spark: SparkSession,
    lake: Lake,
    table: _DatePartitionedTable,
    folders: list[str],
    former: DataFrame,
) -> None:
    """Rewrite partitions via a temporary copy, since Spark's partition overwrite is not atomic."""

    def write_partitions(df: DataFrame, root: str) -> None:
        output = df.drop("_folder", "_date", "_customer", "_former")
        replace_folders(output, root, table.folder_columns, folders, table.fmt)

    df = table.read(spark, table.root).filter(F.col("_folder").isin(folders))
    former_flags = former.toDF("_customer").withColumn("_former", F.lit(True))
    temp_root = Folder(spark, f"{lake.erasure_drafts}/{table.name}")
    with temp_root.draft() as temp_path:
        write_partitions(
            table.clean(df.join(former_flags, "_customer", "left")), temp_path
        )
        write_partitions(table.read(spark, temp_path), table.root)


def _restore_missing_folders(
    spark: SparkSession, lake: Lake, table: _DatePartitionedTable
) -> None:
    """Restore partitions lost in an interrupted overwrite from their temporary copies."""
    temp_root = Folder(spark, f"{lake.erasure_drafts}/{table.name}")
    target = Folder(spark, table.root)
    for name in temp_root.names():
        temp_folder = Folder(spark, f"{temp_root.path}/{name}")
        for folder in {file.rpartition("/")[0] for file in temp_folder.files()}:
            if not target.has(folder):
                temp_folder.move(folder, folder, into=target)
        temp_root.move(name, name, into=Folder(spark, lake.retired))


def _warn_about_raw_copies(spark: SparkSession, lake: Lake) -> None:
    roots = [
        lake.raw_uploads,
        lake.stage_purchases,
        lake.rejected_purchases,
        lake.retired,
    ]
    for root in filter(lambda root: Folder(spark, root).names(), roots):
        log.warning(
            "%s holds deliveries verbatim, which may still name former customers", root
        )


def _build_erasure_report(
    before: DataFrame, erased: DataFrame, after: DataFrame
) -> DataFrame:
    erased_counts = erased.groupBy(_GROUP_KEYS).agg(F.sum("count").alias("erased_rows"))
    remaining_counts = after.groupBy(_GROUP_KEYS).agg(
        F.sum("count").alias("row_count"),
        F.sum(F.when(F.isnull("customer"), F.col("count"))).alias("anonymous_rows"),
        # Customers are already unique per table and date, so no distinct count is needed.
        F.count("customer").alias("customers"),
    )
    groups = join_null_safe(
        before.select(_GROUP_KEYS).distinct(), erased_counts, _GROUP_KEYS, "left"
    )
    return join_null_safe(groups, remaining_counts, _GROUP_KEYS, "left").fillna(0)
