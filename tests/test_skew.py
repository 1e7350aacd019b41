"""Tests that hot keys and heavy duplication are spread across tasks without changing results."""

import re
from collections import Counter

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from stallbook import Marketplace, queries
from stallbook.definitions import get_sql_definition
from stallbook.operators import salting
from stallbook.operators.duplicates import flag_all_duplicates
from stallbook.operators.joins import (
    skew_safe_left_join,
    lookup_join,
    join_small_lookup,
)
from stallbook.operators.salting import hot_keys
from stallbook.session import has_deterministic_order
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    write_tables,
)

NUM_DUPLICATES = 100_000
NUM_ROWS = 60_000


@pytest.fixture
def cluster_like(spark, monkeypatch) -> SparkSession:
    """Return a session that treats small tables as large: no auto-broadcast or salting bypass."""
    monkeypatch.setattr(salting, "SMALL_INPUT_BYTES", 0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture
def many_keys_are_hot(monkeypatch) -> None:
    """Sample every row and lower the hot key threshold to three rows."""
    monkeypatch.setattr(salting, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(salting, "MIN_HOT_ROWS", 3)


@pytest.mark.parametrize(
    ("hot_key", "join"),
    [
        (0, lambda skewed_df, counts_df: lookup_join(skewed_df, counts_df, "key")),
        (None, lambda skewed_df, counts_df: lookup_join(skewed_df, counts_df, "key")),
        (
            0,
            lambda skewed_df, counts_df: lookup_join(
                skewed_df, counts_df, "key", "left_semi"
            ),
        ),
        (
            0,
            lambda skewed_df, counts_df: skew_safe_left_join(
                counts_df, skewed_df, "key"
            ),
        ),
        (
            0,
            lambda skewed_df, counts_df: skew_safe_left_join(
                counts_df, skewed_df, "key", hot_keys(skewed_df, "key")
            ),
        ),
        (None, lambda skewed_df, counts_df: flag_all_duplicates(skewed_df, ["key"])),
    ],
    ids=["left", "null_key", "semi", "hot_right_side", "told_of_hot_key", "flagging"],
)
def test_hot_key_is_distributed_across_partitions(cluster_like, hot_key, join):
    cluster_like.conf.set("spark.sql.shuffle.partitions", "32")
    cluster_like.conf.set("spark.sql.adaptive.enabled", "false")
    ids_df = cluster_like.range(NUM_ROWS, numPartitions=32)
    skewed_df = ids_df.select(
        when(col("id") % 3 > 0, col("id")).otherwise(hot_key).alias("key")
    )
    joined_df = join(skewed_df, ids_df.groupBy(col("id").alias("key")).count())
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    rows_per_task = Counter(row.task for row in rows)
    assert (
        rows_per_task.total() >= NUM_ROWS
        and max(rows_per_task.values()) < NUM_ROWS / 10
    )


@pytest.mark.parametrize(("left_copies", "right_copies"), [(3000, 40), (40, 3000)])
def test_hot_key_on_both_sides_is_salted_without_replicating_left_side(
    cluster_like, many_keys_are_hot, left_copies, right_copies
):
    cluster_like.conf.set("spark.sql.shuffle.partitions", "32")
    cluster_like.conf.set("spark.sql.adaptive.enabled", "false")

    def make_skewed_df(num_hot_rows: int, value_column: str):
        key = greatest(col("id") - num_hot_rows + 1, lit(0))
        return (
            cluster_like.range(3 * num_hot_rows, numPartitions=1)
            .select(key, key)
            .toDF("key", value_column)
        )

    left_df = make_skewed_df(left_copies, "item")
    right_df = make_skewed_df(right_copies, "product")
    joined_df = skew_safe_left_join(left_df, right_df, "key")
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        collect_rows(left_df.join(right_df, "key", "left"))
    )
    assert max(Counter(row.task for row in rows).values()) <= len(rows) / 10
    salt_explode_nodes = re.findall(
        r"Generate explode\(sequence.*_salt.*", get_physical_plan(joined_df)
    )
    assert salt_explode_nodes and not any(
        "item#" in node for node in salt_explode_nodes
    )


def test_row_order_is_deterministic_only_before_shuffle(spark, sample):
    items_df = (
        Marketplace.open(spark, sample)["order_items"]
        .filter("price > 0")
        .select("order_id")
    )
    assert has_deterministic_order(items_df) and not has_deterministic_order(
        items_df.distinct()
    )


def test_salted_joins_match_unsalted_joins(cluster_like, many_keys_are_hot):
    def make_df(keys: list, schema: str):
        return cluster_like.createDataFrame(
            [(key, i) for i, key in enumerate(keys)], schema
        )

    left_df = make_df(
        [1] * 5 + [2] * 4 + [3, 4, 5] + [6] * 3 + [None] * 3, "k int, x int"
    )
    right_df = make_df(
        [1] * 3 + [2] + [3] * 6 + [4] + [2**40] * 3 + [None] * 3, "k bigint, y int"
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        expected = collect_rows(left_df.join(right_df, "k", how))
        assert_same_rows(
            collect_rows(lookup_join(left_df, right_df, "k", how)), expected
        )
    expected = collect_rows(left_df.join(right_df, "k", "left"))
    assert_same_rows(
        collect_rows(skew_safe_left_join(left_df, right_df, "k")), expected
    )


def test_broadcast_join_skips_hot_key_sampling(spark, monkeypatch):
    monkeypatch.setattr(salting, "hot_keys", lambda *_: pytest.fail("sampled"))
    assert "Broadcast" in get_physical_plan(
        lookup_join(spark.range(10**9), spark.range(100), "id")
    )


def test_lookup_table_is_broadcast_only_when_small(cluster_like):
    for num_lookup_rows, expect_broadcast in ((100, True), (1_000_000, False)):
        joined_df = join_small_lookup(
            cluster_like.range(5), cluster_like.range(num_lookup_rows), "id"
        )
        assert ("Broadcast" in get_physical_plan(joined_df)) == expect_broadcast


@pytest.mark.parametrize(
    "query",
    [
        queries.items_with_reviews,
        queries.category_performance,
        queries.seller_scorecard,
        queries.focus_kpis,
        queries.leaders_and_laggards,
        queries.flag_multi_reviews,
        queries.flag_duplicate_products,
        queries.linked_review_groups,
        queries.refresh_changed_months,
        queries.build_delivery_distances,
    ],
)
def test_salted_query_matches_sql_definition(
    cluster_like, many_keys_are_hot, messy, query
):
    assert_matches_sql(query(cluster_like, messy), messy, get_sql_definition(query))


def test_duplicates_in_every_table_are_counted_without_join_explosion(spark, tmp_path):
    """Naive joins of these tables would produce 10^15 rows."""
    single_row_tables = {
        "market_orders": [{"order_id": "o", "customer_id": "c"}],
        "customers": [
            {"customer_id": "c", "customer_unique_id": "u", "customer_state": "VL"}
        ],
        "order_items": [
            {"order_id": "o", "product_id": "p", "price": "2", "freight_value": "1"}
        ],
        "products": [{"product_id": "p"}],
    }
    base_market = Marketplace.open(spark, write_tables(tmp_path, **single_row_tables))
    duplicate_index = explode(sequence(lit(1), lit(NUM_DUPLICATES)))
    market = base_market.with_tables(
        **{
            name: base_market[name].withColumn("copy", duplicate_index).drop("copy")
            for name in single_row_tables
        }
    )
    assert collect_rows(queries.top_states(spark, market)) == [
        ("VL", 1, 3 * NUM_DUPLICATES**3)
    ]
    assert collect_rows(queries.customer_lifetime_value(spark, market)) == [
        ("u", 1, 1, 3 * NUM_DUPLICATES**3)
    ]
    assert (
        queries.category_revenue(spark, market).first().units_sold == NUM_DUPLICATES**2
    )
    assert (
        queries.join_cardinality_checks(spark, market).first().rows_after
        == NUM_DUPLICATES**2
    )
