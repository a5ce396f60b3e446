"""Compute exact co-occurrence counts for frequent item pairs, with baskets of any size.

Pair generation is quadratic in basket size. For a minimum support of m baskets, three
optimisations limit the cost without dropping any qualifying pair:

* Items in fewer than m baskets cannot be part of a frequent pair and are pruned.
* Each item is excluded from its m - 1 largest baskets above the block size. A pair that shares m
  baskets still co-occurs in the smallest one, and its excluded baskets are then checked by lookup,
  so the largest baskets generate no candidates. This is prefix filtering (Chaudhuri, Ganti and
  Kaushik, "A primitive operator for similarity joins in data cleaning", 2006).
* Each basket's remaining items are split into blocks. A task generates pairs from one or two
  blocks at a time and aggregates them map-side, so only the counts are shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakemetrics.sources.scratch import materialize

BLOCK_SIZE = 64


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return the item pairs that co-occur in at least ``min_baskets`` baskets.

    ``basket_items`` must hold distinct (basket, item) rows and is scanned several times. The result
    has ``item_a`` < ``item_b``, ``pair_baskets``, and item counts ``baskets_a`` and ``baskets_b``.
    """
    if min_baskets < 1:
        raise ValueError("min_baskets must be at least 1")
    large_basket_sizes = (
        basket_items.groupBy("basket").count().filter(F.col("count") > block_size)
    )
    large_basket_items = materialize(
        basket_items.join(materialize(large_basket_sizes), "basket")
    )
    items = materialize(_frequent_items(basket_items, large_basket_items, min_baskets))

    def apply_prefix_filter(df: DataFrame) -> DataFrame:
        return df.join(items, "item").filter(
            ~F.array_contains("withheld", F.col("basket"))
        )

    block_counts = (
        apply_prefix_filter(large_basket_items)
        .groupBy("basket")
        .agg(F.ceil(F.count("*") / block_size).alias("blocks"))
    )
    candidates = _count_pairs_by_block(
        apply_prefix_filter(basket_items), materialize(block_counts)
    )
    for side in "ab":
        renamed = items.withColumnsRenamed(
            {name: f"{name}_{side}" for name in items.columns}
        )
        candidates = candidates.join(renamed, f"item_{side}")
    return _add_withheld_baskets(candidates, large_basket_items, min_baskets)


def _frequent_items(
    basket_items: DataFrame, large_basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Return frequent items with their support (``baskets``) and exclusions (``withheld``)."""
    size_window = Window.partitionBy("item").orderBy(F.desc("count"), "basket")
    excluded_baskets = (
        large_basket_items.withColumn("rank", F.row_number().over(size_window))
        .filter(F.col("rank") < min_baskets)
        .groupBy("item")
        .agg(F.collect_list("basket").alias("withheld"))
    )
    return (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
        .join(excluded_baskets, "item", "left")
        .withColumn("withheld", F.coalesce("withheld", F.array()))
    )


def _count_pairs_by_block(
    basket_items: DataFrame, block_counts: DataFrame
) -> DataFrame:
    """Count pair co-occurrences (``met``) within and across the blocks of each basket."""
    blocks = materialize(
        basket_items.join(block_counts, "basket", "left")
        .fillna({"blocks": 1})
        .withColumn("block", F.pmod(F.xxhash64("item"), "blocks"))
        # Stop the aggregate reusing the join's partitioning, which puts a whole basket in one task.
        .repartition("basket", "block")
        .groupBy("basket", "block", "blocks")
        .agg(F.collect_list("item").alias("items"))
    )
    within_block = blocks.select(
        "items", F.posexplode("items").alias("index", "item")
    ).select("item", F.slice("items", 1, F.col("index")).alias("partners"))
    split_baskets = blocks.filter(F.col("blocks") > 1)
    cross_block = (
        split_baskets.filter(F.col("block") > 0)
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("block") - 1)))
        .withColumnRenamed("items", "partners")
        .join(split_baskets, ["basket", "block"])
        .hint("rebalance")
        .select(F.explode("items").alias("item"), "partners")
    )
    return (
        within_block.union(cross_block)
        .select("item", F.explode("partners").alias("partner"))
        .groupBy(
            F.least("item", "partner").alias("item_a"),
            F.greatest("item", "partner").alias("item_b"),
        )
        .agg(F.count("*").alias("met"))
    )


def _add_withheld_baskets(
    candidates: DataFrame, large_basket_items: DataFrame, min_baskets: int
) -> DataFrame:
    """Add each candidate pair's co-occurrences in the baskets excluded by prefix filtering."""
    upper_bound = F.col("met") + F.least(F.size("withheld_a"), F.size("withheld_b"))
    is_excluded_for_a = F.array_contains("withheld_a", F.col("basket"))
    return (
        candidates.filter(upper_bound >= min_baskets)
        .withColumn(
            "basket", F.explode_outer(F.array_union("withheld_a", "withheld_b"))
        )
        .withColumn(
            "item",
            F.when(is_excluded_for_a, F.col("item_b")).otherwise(F.col("item_a")),
        )
        .join(
            large_basket_items.select("basket", "item", F.lit(1).alias("found")),
            ["basket", "item"],
            "left",
        )
        .groupBy("item_a", "item_b", "baskets_a", "baskets_b")
        .agg((F.max("met") + F.count("found")).alias("pair_baskets"))
        .filter(F.col("pair_baskets") >= min_baskets)
    )
