"""Tables maintained by upserts that handle late-arriving and duplicate deliveries.

Each merge unions the existing and incoming rows and aggregates once. It commits atomically, so an
interrupted merge leaves the table unchanged and is safe to retry.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
)

from lakemetrics.functions.money import SPEND_TYPE, as_spend, line_value
from lakemetrics.functions.rows import nulls_last
from lakemetrics.operators.calendar import latest_date
from lakemetrics.operators.loans import RECORD_COLUMNS
from lakemetrics.schemas import build_schema
from lakemetrics.sources.versioned import VersionedTable

CURRENT_LOANS_SCHEMA = build_schema(
    loan_id=LongType(),
    loan_category=StringType(),
    amount=DecimalType(14, 2),
    customerid=LongType(),
    first_seen=DateType(),
    last_seen=DateType(),
    is_open=BooleanType(),
)

# ``first_merge`` and ``last_merge`` are the commit numbers of a row's insert and latest change.
CUSTOMER_SPEND_SCHEMA = build_schema(
    customerid=LongType(),
    sale_date=DateType(),
    line_count=LongType(),
    spend=SPEND_TYPE,
    last_delivery=DateType(),
    first_merge=IntegerType(),
    last_merge=IntegerType(),
)


class CurrentLoans:
    """The latest known state of every loan. Removed loans are soft-deleted via ``is_open``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = VersionedTable(spark, root, CURRENT_LOANS_SCHEMA)

    def merge(self, snapshots: DataFrame) -> None:
        """Upsert snapshots from any dates. The merge is idempotent and order-independent.

        A full snapshot updates every open loan, so the whole table is rewritten.
        """
        incoming_df = snapshots.filter(F.isnotnull("loan_id"))
        existing_df = self.read().drop("is_open")
        # Deduplicate records that are unchanged across snapshots before any sorting.
        deduplicated_df = incoming_df.groupBy("loan_id", *RECORD_COLUMNS).agg(
            F.min("insert_date").alias("first_seen"),
            F.max("insert_date").alias("last_seen"),
        )
        combined_df = deduplicated_df.unionByName(existing_df)
        latest_snapshot_date = latest_date(
            incoming_df.select("insert_date").union(existing_df.select("last_seen"))
        )
        merged_df = (
            combined_df.withColumn("age", -F.unix_date("last_seen"))
            .groupBy("loan_id")
            .agg(
                F.min(nulls_last("age", *RECORD_COLUMNS)).alias("newest"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
            )
            .select("*", "newest.*")
            .withColumn("is_open", F.col("last_seen") == latest_snapshot_date)
        )
        self.table.replace(merged_df)

    def read(self) -> DataFrame:
        """Return the latest record for each loan."""
        return self.table.read()


class CustomerSpend:
    """Spend per customer and sale date. Late-arriving lines update their original sale date."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.table = VersionedTable(
            spark, root, CUSTOMER_SPEND_SCHEMA, "sale_date", grain="week"
        )

    def merge(self, purchases: DataFrame, delivery_id: str) -> None:
        """Merge a delivery of purchases, unless ``delivery_id`` has already been applied.

        Only the affected weekly partitions are read and rewritten. Guest purchases (null
        ``customerid``) are excluded, and a null ``invoicedate`` falls back to the delivery date.
        """
        if self.table.has_applied(delivery_id):
            return
        merge_number = F.lit(self.table.commit_count() + 1)
        incoming_df = purchases.filter(F.isnotnull("customerid")).select(
            "customerid",
            F.coalesce(F.col("invoicedate").cast("date"), "insert_date").alias(
                "sale_date"
            ),
            F.lit(1).alias("line_count"),
            line_value().alias("spend"),
            F.col("insert_date").alias("last_delivery"),
            merge_number.alias("first_merge"),
            merge_number.alias("last_merge"),
        )
        merged_df = (
            incoming_df.unionByName(self.table.read(self.table.periods_in(incoming_df)))
            .groupBy("customerid", "sale_date")
            .agg(
                F.sum("line_count").alias("line_count"),
                as_spend(F.sum("spend")).alias("spend"),
                F.max("last_delivery").alias("last_delivery"),
                F.min("first_merge").alias("first_merge"),
                F.max("last_merge").alias("last_merge"),
            )
        )
        self.table.replace(merged_df, label=delivery_id)

    def read(self) -> DataFrame:
        """Return all rows with the latest merge's ``merge_action``: inserted, updated or kept."""
        latest_merge = self.table.commit_count()
        merge_action = (
            F.when(F.col("first_merge") == latest_merge, "inserted")
            .when(F.col("last_merge") == latest_merge, "updated")
            .otherwise("kept")
        )
        df = self.table.read().withColumn("merge_action", merge_action)
        return df.drop("first_merge", "last_merge")
