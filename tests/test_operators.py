"""Test the generic operators against brute-force reference implementations."""

import random
from collections import Counter
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from stallbook.functions.numbers import rounded_mean
from stallbook.operators.components import connected_components
from stallbook.operators.distributions import box_stats, histogram
from stallbook.operators.duplicates import (
    flag_all_duplicates,
    flag_duplicates_except_first,
    count_duplicate_rows,
)
from stallbook.operators.ordering import exact_quantiles, with_descending_rank
from stallbook.operators.profiling import profile_columns
from tests.support import assert_same_rows, collect_rows

RNG = random.Random(7)
SAMPLE_DISTRIBUTIONS = {
    "single": [3.5],
    "constant": [2.0] * 50,
    "mostly_zero": [0.0] * 70 + [RNG.gauss(0, 1) for _ in range(60)],
    "one_bucket": [1e9 + RNG.random() for _ in range(201)],
    "all_sizes": [
        RNG.choice([-1, 1]) * 10 ** RNG.uniform(-300, 300) for _ in range(400)
    ],
    "cents": [RNG.randrange(5000) / 100 for _ in range(1002)],
}


def test_quantiles_are_exact_for_any_distribution(spark):
    rows = [
        (name, value)
        for name, values in SAMPLE_DISTRIBUTIONS.items()
        for value in values
    ]
    rows += [("cents", None), ("cents", float("nan")), (None, 1.0)]
    df = spark.createDataFrame(rows, "name string, value double")
    probabilities = {
        "lowest": 0.0,
        "tenth": 0.1,
        "median": 0.5,
        "upper": 0.75,
        "highest": 1.0,
    }
    actual = {
        name: quantiles
        for name, *quantiles in collect_rows(
            exact_quantiles(df, "value", probabilities, ["name"])
        )
    }
    assert actual.pop(None) == [1.0] * 5
    for name, values in SAMPLE_DISTRIBUTIONS.items():
        np.testing.assert_allclose(
            actual[name], np.quantile(values, [*probabilities.values()]), rtol=1e-13
        )


def test_descending_rank_is_one_plus_count_of_greater_values(spark):
    values = [value for values in SAMPLE_DISTRIBUTIONS.values() for value in values]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "value double")
    expected = [(value, 1 + sum(other > value for other in values)) for value in values]
    ranked = collect_rows(with_descending_rank(df, "value", "rank"))
    assert Counter(ranked) == Counter([*expected, (None, None)])


def test_rounded_mean_avoids_double_rounding(spark):
    just_below_half_a_cent = rounded_mean(lit(Decimal("49999999.99")), lit(10**10))
    half_a_cent = rounded_mean(lit(Decimal("50000000.00")), lit(10**10))
    df = spark.range(1).select(
        just_below_half_a_cent, half_a_cent, rounded_mean("id", "id")
    )
    assert collect_rows(df) == [(0, Decimal("0.01"), None)]


@pytest.mark.parametrize(
    ("values", "bins"), [([1, 2, 3, 4], 3), ([5, 5], 4), ([-7, -7, 0, 1, 9, 9, 33], 8)]
)
def test_histogram_matches_numpy(spark, values, bins):
    df = spark.createDataFrame([(value,) for value in [*values, None]], "days int")
    counts, edges = np.histogram(values, bins)
    expected = zip(
        range(1, bins + 1), edges.tolist(), edges[1:].tolist(), counts.tolist()
    )
    assert collect_rows(histogram(df, "days", bins)) == list(expected)


def test_box_stats_value_on_iqr_fence_is_not_an_outlier(spark):
    df = spark.createDataFrame(
        [(value,) for value in (-5, 0, 2, 3, 4, 5, 6, 12, 13)], "days int"
    )
    assert collect_rows(box_stats(df, "days")) == [(9, 2.0, 4.0, 6.0, 0, 12, 1, 1)]


def test_duplicate_detection_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, 1), (1, None), (1, None)], "a int, b int")
    assert df.agg(count_duplicate_rows(["a", "b"])).first()[0] == 1
    flagged = collect_rows(flag_all_duplicates(df, ["a", "b"]))
    assert_same_rows(flagged, [(1, 1, False), (1, None, True), (1, None, True)])


def test_flag_duplicates_except_first_respects_order_by(spark):
    rows = [
        ("k", "z", 1),
        ("k", "z", 1),
        ("k", "a", 2),
        (None, None, None),
        (None, "b", 3),
    ]
    df = spark.createDataFrame(rows, "key string, `odd.name` string, arrival int")
    expected_flags = [False, True, True, False, True]
    assert_same_rows(
        collect_rows(flag_duplicates_except_first(df, ["key"], order_by=["arrival"])),
        [(*row, flag) for row, flag in zip(rows, expected_flags)],
    )


def test_flag_duplicates_except_first_spreads_skewed_key_across_partitions(spark):
    group_sizes = {"hot": 1001, "one_chunk": 10, "just_over": 11, "alone": 1}
    df = spark.createDataFrame(
        [(name,) for name in Counter(group_sizes).elements()], "name string"
    )
    rows = collect_rows(
        flag_duplicates_except_first(df, copies_per_chunk=10).withColumn(
            "task", spark_partition_id()
        )
    )
    assert Counter(name for name, _, _ in rows) == group_sizes
    assert sorted(name for name, is_duplicate, _ in rows if not is_duplicate) == sorted(
        group_sizes
    )
    assert (
        max(Counter(partition_id for _, _, partition_id in rows).values())
        < group_sizes["hot"] / 3
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [(node, node + 1) for node in range(300)] + list(
        zip(shuffled_nodes, shuffled_nodes[1:])
    )
    edges += [(2500, node) for node in range(2400, 2600)]
    edges += [
        (rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(220)
    ]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]

    edges_df = spark.createDataFrame([*edges, *edges[:9], (5000, None)], "a int, b int")
    assert_same_rows(collect_rows(connected_components(edges_df, "a", "b")), expected)


def test_profile_counts_nan_but_not_empty_string_as_missing(spark):
    df = spark.createDataFrame(
        [("", float("nan")), (None, None), (" ", 1.0)], "`a.b` string, x double"
    )
    assert collect_rows(profile_columns({"t": df})) == [
        ("t", "a.b", 1, "string", 3, 2, 2, 1),
        ("t", "x", 2, "double", 3, 2, 1, 2),
    ]
