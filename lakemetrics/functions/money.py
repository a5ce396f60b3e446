"""Monetary aggregates that use exact decimal arithmetic, never floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

SPEND_TYPE = DecimalType(38, 3)
BALANCE_TYPE = DecimalType(38, 2)


def line_value() -> Column:
    """Compute quantity times unit price: negative for returned items, null if either is null."""
    return F.col("quantity") * F.col("unitprice")


def as_spend(total: Column) -> Column:
    """Cast a sum of line values to ``SPEND_TYPE`` for reporting, replacing null with 0."""
    return F.coalesce(total, F.lit(0)).cast(SPEND_TYPE)


def total_spend() -> Column:
    """Aggregate purchase lines into net spend."""
    return as_spend(F.sum(line_value()))


def total_balance() -> Column:
    """Aggregate loan amounts into a total balance, treating nulls as 0."""
    return F.coalesce(F.sum("amount"), F.lit(0)).cast(BALANCE_TYPE)
