"""Compare generic operators with brute-force results, exercising their large-scale code paths."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, VarcharType

from lakemetrics.errors import DataQualityError
from lakemetrics.operators.asof import asof_join
from lakemetrics.operators.behavior import customer_behavior_metric
from lakemetrics.operators.components import connected_components
from lakemetrics.operators.conform import conform_schema
from lakemetrics.operators.cooccurrence import frequent_pairs
from lakemetrics.operators.daysets import count_per_day, encode_day_masks
from lakemetrics.operators.positions import with_row_number
from lakemetrics.operators.spelling import build_one_edit_edges, word_id
from lakemetrics.operators.tracker import category_tracker
from lakemetrics.schemas import REVIEWS, build_schema
from lakemetrics.sources import datasets
from tests.builders import MAY_23, make_df
from tests.compare import sort_rows, collect_sorted_rows

PRICE_SCHEMA = build_schema(name=VarcharType(3), price=DecimalType(8, 3))


def find_connected_components(edges) -> set[frozenset]:
    """Return the connected components that have more than one node."""
    components = {}
    for a, b in edges:
        merged = components.get(a, frozenset([a])) | components.get(b, frozenset([b]))
        components |= dict.fromkeys(merged, merged)
    return {component for component in components.values() if len(component) > 1}


@pytest.mark.parametrize("partitions", [1, 7])
def test_counts_are_sorted_and_correct_regardless_of_partitioning(
    spark, awkward_dir, partitions
):
    extract = datasets.loan_extract(spark, awkward_dir)
    counts = Counter(
        category for (category,) in collect_sorted_rows(extract.select("loan_category"))
    )
    tracker = category_tracker(extract.repartition(partitions), MAY_23)
    assert tracker.collect() == sort_rows(
        (*item, "2021-05-23") for item in counts.items()
    )


def test_conform_schema_casts_string_or_typed_input_and_drops_extra_columns(spark):
    for sql_type, price in (
        ("string", " 1.2345 "),
        ("decimal(9,4)", Decimal("1.2345")),
    ):
        df = make_df(
            spark, f"PRICE {sql_type}, other int, name string", [(price, 1, " a ")]
        )
        assert collect_sorted_rows(conform_schema(df, PRICE_SCHEMA)) == [
            (" a ", Decimal("1.235"))
        ]


@pytest.mark.parametrize(
    ("row", "column"), [(("wide", "1"), "name"), (("a", "100000"), "price")]
)
def test_invalid_value_raises_with_column_name_or_becomes_null(spark, row, column):
    df = make_df(spark, "name string, price string", [row])
    with pytest.raises(Exception, match=f"column {column}"):
        conform_schema(df, PRICE_SCHEMA).collect()
    permissive_row = conform_schema(
        df, PRICE_SCHEMA, on_error="null", count_as="bad"
    ).first()
    assert (permissive_row[column], permissive_row["bad"]) == (None, 1)


def test_conform_schema_raises_on_missing_column(spark):
    with pytest.raises(DataQualityError, match="price"):
        conform_schema(make_df(spark, "name string", []), PRICE_SCHEMA)


def test_behavior_metric_avoids_fan_out_between_purchases_and_reviews(spark):
    purchase_rows = [(7, 2, "1.5"), (7, -1, "0.25"), (None, 1, "9"), (8, None, "1")]
    purchases = make_df(
        spark,
        "customerid bigint, quantity int, unitprice decimal(8,3), insert_date date",
        [
            (customer_id, quantity, Decimal(price), MAY_23)
            for customer_id, quantity, price in purchase_rows
        ],
    )
    review_rows = [("7", True), ("7", False), ("007", None), ("x", True), ("9", True)]
    reviews = make_df(spark, REVIEWS, [(*row, "2021-05-23") for row in review_rows])

    matched_row = (7, Decimal("2.75"), 1, 3, MAY_23)
    assert collect_sorted_rows(customer_behavior_metric(purchases, reviews)) == [
        matched_row
    ]
    all_buyers = customer_behavior_metric(purchases, reviews, how="left")
    assert collect_sorted_rows(all_buyers) == [matched_row, (8, None, 0, 0, MAY_23)]


def test_daily_distinct_counts_across_bitmask_and_epoch_boundaries(spark):
    days = [
        date(1969, 10, 1) + timedelta(n) for n in (*range(0, 200, 3), *range(60, 170))
    ]
    rows = [(day, n % 5 or None) for n, day in enumerate(days * 3)]
    day_masks = encode_day_masks(
        make_df(spark, "insert_date date, id int", rows), ["id"]
    )
    expected = Counter(day for day, entity_id in set(rows) if entity_id is not None)
    assert collect_sorted_rows(count_per_day(day_masks, [], "id", "ids")) == sorted(
        expected.items()
    )


def test_row_numbers_are_exact_and_hot_key_is_split_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    key = F.when(F.col("id") % 2 == 0, 500).when(
        F.col("id") % 7 > 0, F.col("id") * 37 % 1000
    )
    df = spark.range(0, 4000, numPartitions=16).select(key.alias("key"))
    numbered_df = with_row_number(df, ["key"])

    assert numbered_df.collect() == [
        (n, *row) for n, row in enumerate(collect_sorted_rows(df), 1)
    ]
    partition_sizes = (
        numbered_df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_sizes.agg(F.max("count")).first()[0] < 1000


@pytest.mark.parametrize("edges_per_chunk", [16, 10_000])
def test_connected_components_on_path_star_and_random_graphs(
    spark, configure, edges_per_chunk
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "16"})
    randrange = random.Random(1).randrange
    edges = [(n, n + 1) for n in range(600)] + [(-1, -n) for n in range(1, 300)]
    edges += [(randrange(1000, 1500), randrange(1000, 1500)) for _ in range(250)] * 2

    degenerate_edges = [(None, 5), (9999, 9999)]
    components = connected_components(
        make_df(spark, "a long, b long", edges + degenerate_edges), edges_per_chunk
    )
    component_nodes = [
        row[1]
        for row in components.groupBy("component").agg(F.collect_list("node")).collect()
    ]
    assert sorted(map(sorted, component_nodes)) == sorted(
        map(sorted, find_connected_components(edges))
    )


def is_one_edit_apart(a: str, b: str) -> bool:
    shorter, longer = sorted((a, b), key=len)
    if len(shorter) == len(longer):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


@pytest.mark.parametrize("piece_length", [1, 3, 1024])
def test_one_edit_edges_yield_same_components_as_brute_force(spark, piece_length):
    rng = random.Random(2)
    words = {"".join(rng.choices("ab📎É_", k=rng.randrange(4, 7))) for _ in range(250)}
    words |= {
        "",
        "x",
        "xy",
        "pqr",
        "qpr",
        "z" * 3000,
        "z" * 2999 + "y",
        "y" + "z" * 2998 + "xx",
    }
    words_df = make_df(spark, "word string", [(word,) for word in words])

    words_by_id = dict(
        collect_sorted_rows(words_df.select(word_id(F.col("word")), "word"))
    )
    edges = [
        (words_by_id[a], words_by_id[b])
        for a, b in collect_sorted_rows(build_one_edit_edges(words_df, piece_length))
    ]
    assert find_connected_components(edges) == find_connected_components(
        p for p in combinations(words, 2) if is_one_edit_apart(*p)
    )


def test_asof_join_matches_latest_row_at_or_before_timestamp_across_days(spark):
    randrange = random.Random(3).randrange

    def generate_events(count):
        start = datetime(1969, 12, 20)
        return [
            (randrange(5), start + timedelta(hours=6 * randrange(120)))
            for _ in range(count)
        ]

    left = generate_events(150) + [(9, datetime(2021, 1, 1))]
    right = set(generate_events(100))
    expected = [
        (key, time, max((t for k, t in right if k == key and t <= time), default=None))
        for key, time in left
    ]
    input_dfs = (
        make_df(spark, "key int, at timestamp_ntz", list(rows))
        for rows in (left, right)
    )
    joined_df = asof_join(*input_dfs, ["key"], "at").select(
        "key", "at", F.col("match.at").alias("found")
    )
    assert collect_sorted_rows(joined_df) == sort_rows(expected)


@pytest.mark.parametrize(
    ("min_baskets", "block_size"), [(1, 3), (3, 1), (3, 4), (5, 7)]
)
def test_frequent_pairs_are_exact_regardless_of_block_size(
    spark, min_baskets, block_size
):
    rng = random.Random(4)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 30, 30, *[1, 2, 3, 5, 9] * 8]
    ]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )

    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    pairs = frequent_pairs(
        make_df(spark, "basket int, item int", basket_items), min_baskets, block_size
    )
    assert collect_sorted_rows(pairs) == sort_rows(
        (a, b, item_counts[a], item_counts[b], n)
        for (a, b), n in pair_counts.items()
        if n >= min_baskets
    )


def test_frequent_pairs_avoids_row_explosion_on_large_baskets(spark):
    """Every item is frequent, so self-joining either large basket would give five billion pairs."""
    items = spark.range(100_000).select(F.col("id").alias("item"))
    small_basket_id = F.greatest("item", F.lit(1))
    basket_items = items.select(
        F.explode(F.array(F.lit(-1), F.lit(-2), small_basket_id)), "item"
    )
    assert collect_sorted_rows(
        frequent_pairs(basket_items.toDF("basket", "item"), 3)
    ) == [(0, 1, 3, 3, 3)]
