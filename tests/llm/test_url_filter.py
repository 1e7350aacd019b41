"""Test URL filtering with policy rules and mined association rules. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from stallbook.llm.queries import URL_POLICY
from stallbook.llm.url_filter import (
    MINED_RULES_SCHEMA,
    RuleMiningConfig,
    classify_urls,
    mine_rules,
)
from tests.llm.corpus import COLLIDING_COLUMN_NAMES, random_text, table
from tests.support import assert_same_rows, collect_rows


def create_labelled_urls_df(spark, rows):
    return table(spark, "url string, unwanted boolean", rows)


def create_rules_df(spark, rules=URL_POLICY):
    return table(spark, "host string, path string, verdict string", rules)


def create_pages_df(spark, urls):
    return table(spark, "url string, host string", [(url, "stale") for url in urls])


def test_longest_matching_policy_rule_takes_precedence(spark):
    expected = [
        (
            "http://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://net/", "net", "/", "net/", "block"),
        ("http://example.net", "example.net", "", None, "allow"),
        ("http://planet/", "planet", "/", None, "allow"),
        ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "x://É.example.com/de/a://b",
            "É.example.com",
            "/de/a://b",
            "example.com/de/",
            "block",
        ),
        ("http://x.org?to=http://y.net/", "x.org", "", None, "allow"),
        (
            f"http://{'a.' * 20_000}org/fr/",
            f"{'a.' * 20_000}org",
            "/fr/",
            "org/fr/",
            "allow",
        ),
        ("example.net/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    rules_df = create_rules_df(
        spark, [*URL_POLICY, *URL_POLICY, (None, "/", "block"), ("org", None, None)]
    )
    empty_mined_rules_df = spark.createDataFrame([], MINED_RULES_SCHEMA)
    classified_df = classify_urls(
        create_pages_df(spark, [row[0] for row in expected]),
        rules_df,
        empty_mined_rules_df,
    )
    assert_same_rows(
        collect_rows(classified_df, "url", "host", "path", "rule", "verdict"), expected
    )
    assert set(COLLIDING_COLUMN_NAMES) < set(classified_df.columns)


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(spark):
    labels_by_url = {
        "http://free.test/prize": True,
        "http://free.test/news": False,
        "http://shop.test/prize": False,
        "http://lotto.test/news": True,
        "http://shop.test/news": False,
    }
    rows = [
        (f"{url}/{n}", unwanted)
        for url, unwanted in labels_by_url.items()
        for n in range(8)
    ]
    rows += [("http://rare.test/news", True)] * 9 + [
        ("http://lotto.test/x", None),
        (None, False),
    ]
    mined_rules_df = mine_rules(create_labelled_urls_df(spark, rows))
    assert_same_rows(
        collect_rows(mined_rules_df, "needed", "support", "confidence"),
        [(["host:free", "path:prize"], 8 / 42, 1.0), (["host:lotto"], 8 / 42, 1.0)],
    )
    expected = [
        ("https://m.free.other/big-PRIZE", "block", "host:free & path:prize"),
        ("https://prize.other/free", "allow", None),
        ("https://lotto.org/fr/", "allow", "host:lotto"),
    ]
    classified_df = classify_urls(
        create_pages_df(spark, [row[0] for row in expected]),
        create_rules_df(spark),
        mined_rules_df,
    )
    assert_same_rows(
        collect_rows(classified_df, "url", "verdict", "mined_rule"), expected
    )


def test_frequent_long_url_does_not_enumerate_all_token_subsets(spark):
    path = random_text(1, 60).replace(" ", "/")
    rows = [
        (f"http://a.test/{path if n % 3 == 0 else 'fine'}/{n}", n % 3 == 0)
        for n in range(30)
    ]
    expected = [([f"path:{word}"],) for word in set(path.split("/"))]
    assert_same_rows(
        collect_rows(mine_rules(create_labelled_urls_df(spark, rows)), "needed"),
        expected,
    )


@pytest.mark.parametrize("basket_tokens", [0, 6, 12])
def test_mined_rules_match_brute_force_for_any_url_length(spark, basket_tokens):
    rng = random.Random(8)
    baskets = [
        sorted(rng.sample("abcdefghijkl", rng.randint(1, 9))) for _ in range(160)
    ]
    labels = [
        any({*itemset} <= {*basket} for itemset in ("a", "bc", "def"))
        for basket in baskets
    ]
    url_counts, unwanted_counts = Counter(), Counter()
    for basket, unwanted in zip(baskets, labels):
        subsets = [
            subset for size in (1, 2, 3) for subset in combinations(basket, size)
        ]
        url_counts.update(subsets)
        unwanted_counts.update(subsets * unwanted)
    rules = [
        rule
        for rule in unwanted_counts
        if unwanted_counts[rule] >= 12
        and unwanted_counts[rule] / url_counts[rule] >= 0.9
    ]
    expected = [
        (
            [f"path:{token}" for token in rule],
            unwanted_counts[rule] / len(baskets),
            unwanted_counts[rule] / url_counts[rule],
        )
        for rule in rules
        if not any({*other} < {*rule} for other in rules)
    ]
    assert {len(antecedent) for antecedent, _, _ in expected} == {1, 2, 3}

    urls = [f"http://{n}/{'/'.join(basket)}" for n, basket in enumerate(baskets)]
    config = RuleMiningConfig(min_urls=12, min_lift=1, basket_tokens=basket_tokens)
    mined_rules_df = mine_rules(
        create_labelled_urls_df(spark, zip(urls, labels)), config
    )
    assert_same_rows(
        collect_rows(mined_rules_df, "needed", "support", "confidence"), expected
    )


def test_empty_input_returns_no_rules_or_rows(spark):
    mined_rules_df = mine_rules(create_labelled_urls_df(spark, []))
    assert (
        mined_rules_df.isEmpty()
        and classify_urls(
            create_pages_df(spark, []), create_rules_df(spark, []), mined_rules_df
        ).isEmpty()
    )
