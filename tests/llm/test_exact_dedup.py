"""Tests for exact deduplication and its Bloom filters."""

import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from stallbook.llm.bloom import MAX_FILTER_WORDS, BloomFilter, probe_bloom_filter
from stallbook.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    sha256_hex,
    create_documents_df,
    collect_documents,
    edge_case_documents,
    random_text,
)
from tests.support import assert_same_rows, get_physical_plan, collect_rows

ROWS = [
    *((n, random_text(n if n % 3 else 0, 5)) for n in range(300)),
    (400, "Case"),
    (401, "case"),
    (402, "case "),
    *edge_case_documents(),
]


def expected_duplicate_groups() -> dict[str, list[tuple]]:
    """Group ``ROWS`` by text, with the row that deduplication retains last in each group."""
    rows_by_text = defaultdict(list)
    for row in sorted(ROWS, key=lambda row: (row[0] is not None, row[0] or 0)):
        rows_by_text[row[1] or ""].append(row)
    return rows_by_text


@pytest.mark.parametrize(
    "filter_words", [MAX_FILTER_WORDS, 1], ids=["roomy", "overfull"]
)
def test_find_exact_duplicates_matches_reference_grouping(spark, filter_words):
    expected = [
        (doc_id, rows[-1][0], len(rows), position == len(rows), sha256_hex(text))
        for text, rows in expected_duplicate_groups().items()
        for position, (doc_id, _) in enumerate(rows, 1)
    ]
    result_df = find_exact_duplicates(
        create_documents_df(spark, ROWS), max_filter_words=filter_words
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_keeps_one_row_per_text_without_python_udfs(spark):
    deduplicated_df = drop_exact_duplicates(create_documents_df(spark, ROWS))
    assert_same_rows(
        collect_documents(deduplicated_df),
        [rows[-1] for rows in expected_duplicate_groups().values()],
    )
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(deduplicated_df))
    assert get_physical_plan(deduplicated_df).count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize(
    "filter_words", [MAX_FILTER_WORDS, 512], ids=["whole", "folded"]
)
def test_bloom_filter_matches_all_duplicates_with_few_false_positives(
    spark, filter_words
):
    df = spark.range(20_000).union(spark.range(200))
    hash_col = xxhash64("id")
    candidates_df, unique_df = BloomFilter.of_repeats(df, hash_col, filter_words).split(
        df, hash_col
    )
    candidate_ids = [row.id for row in candidates_df.collect()]
    assert (
        sum(row_id < 200 for row_id in candidate_ids) == 400
        and len(candidate_ids) < 1000
    )
    assert "hashpartitioning" not in get_physical_plan(unique_df)


def test_bloom_filter_results_match_between_spark_and_numpy(spark):
    hashes_df = spark.range(5000).select(xxhash64("id").alias("value"))
    bloom = BloomFilter.of(hashes_df.limit(500), col("value"), 101)
    hashes = hashes_df.toArrow()["value"].to_numpy()
    spark_matches = (
        bloom.split(hashes_df, col("value"))[0].toArrow()["value"].to_numpy()
    )
    assert len(spark_matches) >= 500 and np.array_equal(
        hashes[probe_bloom_filter(bloom.to_array(), hashes)], spark_matches
    )


def test_empty_input_returns_empty_result(spark):
    assert find_exact_duplicates(create_documents_df(spark, [])).isEmpty()
