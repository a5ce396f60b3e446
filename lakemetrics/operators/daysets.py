"""Encode sets of dates as bitmasks, with one bigint per 64-day block.

Full snapshots repeat the same loans every day. Encoding a key's dates as a bitmask replaces up to
64 rows with one, so every shuffle after the first moves only a fraction of the rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_DAYS = 64


def _day_offset() -> Column:
    return F.pmod(F.unix_date("insert_date"), F.lit(BLOCK_DAYS))


def _with_block(df: DataFrame) -> DataFrame:
    return df.withColumn("block", F.date_sub("insert_date", _day_offset()))


def encode_day_masks(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Encode each key's ``insert_date`` values as a ``days`` bitmask of offsets from ``block``."""
    day_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _day_offset())
    return _with_block(df).groupBy(*keys, "block").agg(F.bit_or(day_bit).alias("days"))


def explode_day_masks(day_masks: DataFrame) -> DataFrame:
    """Explode each bitmask into one row per ``insert_date`` it contains."""
    return (
        day_masks.withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)))
        )
        .filter(F.bit_get("days", "offset") == 1)
        .withColumn("insert_date", F.date_add("block", "offset"))
        .drop("block", "days", "offset")
    )


def distinct_by(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return the distinct (key, columns, insert_date) rows, partitioned by ``key`` only.

    Rows are repartitioned while bitmask-encoded, so this costs one full shuffle rather than two.
    """
    # Set the partition count explicitly, since AQE would size partitions for the encoded rows.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return explode_day_masks(
        encode_day_masks(df, [key, *columns]).repartition(num_partitions, key)
    )


def join_on_day(df: DataFrame, day_masks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join ``df`` to ``day_masks`` on ``keys`` where the bitmask contains the row's date."""
    joined = _with_block(df).join(day_masks, [*keys, "block"])
    return joined.filter(F.bit_get("days", _day_offset()) == 1).drop("block", "days")


def count_per_day(
    day_masks: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return exact distinct counts of non-null ``value_col`` per key and date, omitting zeros."""
    # Most values share the same bitmask, so explode each distinct bitmask only once per group.
    mask_counts = (
        day_masks.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col, "block")
        .agg(F.bit_or("days").alias("days"))
        .groupBy(*keys, "block", "days")
        .count()
    )
    return (
        explode_day_masks(mask_counts)
        .groupBy(*keys, "insert_date")
        .agg(F.sum("count").alias(output_col))
    )
