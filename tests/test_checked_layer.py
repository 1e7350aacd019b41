"""Test that the checked layer shuffles few full rows and is unaffected by hash collisions."""

import random
from contextlib import suppress
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, xxhash64

from stallbook import Marketplace, Warehouse, queries
from stallbook.definitions import get_sql_definition
from stallbook.operators import salting, screening
from stallbook.plans.cleaning import ReconciliationError
from stallbook.sources.warehouse import Layer
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    write_tables,
)


def get_scratch_file_sizes(spark) -> dict[Path, int]:
    """Return the size of every shuffle, spill and checkpoint file in the session."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    sizes = {}
    for folder in (
        *block_manager.localDirsString(),
        spark.conf.get("spark.checkpoint.dir"),
    ):
        for path in Path(folder).rglob("*"):
            # Spark may concurrently delete files left by an earlier job.
            with suppress(FileNotFoundError):
                sizes[path] = path.stat().st_size if path.is_file() else 0
    return sizes


def test_valid_rows_are_not_shuffled_or_materialized_twice(spark, tmp_path):
    # Use long, random synthetic comments so that the data does not compress.
    rng = random.Random(3)
    reviews = [
        {
            "review_id": f"r{n}",
            "order_id": "o" if n else "lost",
            "review_comment_message": rng.randbytes(1000).hex(),
        }
        for n in range(2000)
    ]
    folder = write_tables(
        tmp_path / "in",
        market_orders=[{"order_id": "o"}],
        order_reviews=reviews + reviews[:3],
    )
    existing_files = get_scratch_file_sizes(spark)
    audit_df = queries.build_checked_layer(spark, folder, tmp_path / "out")
    scratch_bytes = sum(
        size
        for path, size in get_scratch_file_sizes(spark).items()
        if path not in existing_files
    )
    assert_matches_sql(
        audit_df, folder, get_sql_definition(queries.build_checked_layer)
    )
    assert 0 < scratch_bytes < Path(folder, "order_reviews.parquet").stat().st_size / 10


def test_hash_collisions_do_not_drop_distinct_rows(spark, tmp_path):
    reviews = [
        {"review_id": "r", "review_comment_title": "good"},
        {"review_id": "r", "review_comment_message": "good"},
    ]
    marketplace = Marketplace.open(
        spark, write_tables(tmp_path / "in", order_reviews=reviews)
    )
    seller_rows = [("s", {"size": size}) for size in ("small", "large", "large")]
    sellers_df = spark.createDataFrame(
        seller_rows, "seller_id string, tags map<string, string>"
    )
    for df in (marketplace["order_reviews"], sellers_df):
        assert df.select(screening.row_hash(df)).distinct().count() == 1

    warehouse = Warehouse.open(spark, tmp_path / "out")
    audit_df = queries.build_checked_layer(
        spark, marketplace.with_tables(sellers=sellers_df), warehouse
    )
    assert_same_rows(
        collect_rows(audit_df, "table_name", "outcome", "row_count"),
        [("order_reviews", "kept", 2), ("sellers", "kept", 2), ("sellers", "copy", 1)],
    )
    assert_same_rows(collect_rows(warehouse.checked().read("sellers")), seller_rows[:2])


def test_saturated_bloom_filter_and_hot_keys_do_not_change_results(
    spark, messy, monkeypatch
):
    monkeypatch.setattr(screening, "SCREEN_WORDS", 1)
    monkeypatch.setattr(salting, "SMALL_INPUT_BYTES", 0)
    monkeypatch.setattr(salting, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(salting, "MIN_HOT_ROWS", 3)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    audit_df = queries.build_checked_layer(session, messy)
    assert_matches_sql(audit_df, messy, get_sql_definition(queries.build_checked_layer))


@pytest.mark.parametrize("wrong_id", ["'a'", "order_id || '?'"], ids=["copy", "orphan"])
def test_corrupted_output_table_fails_reconciliation(
    spark, tmp_path, monkeypatch, wrong_id
):
    # Inject corruption that leaves the row counts and amount totals unchanged.
    def replace_with_corrupted_ids(layer, name, df, original_replace=Layer.replace):
        if name == "order_payments":
            df = df.withColumn("order_id", expr(wrong_id))
        return original_replace(layer, name, df)

    orders = [{"order_id": "a"}, {"order_id": "b"}]
    folder = write_tables(tmp_path / "in", market_orders=orders, order_payments=orders)
    monkeypatch.setattr(Layer, "replace", replace_with_corrupted_ids)
    with pytest.raises(ReconciliationError):
        queries.build_checked_layer(spark, folder, tmp_path / "out")


def test_bloom_filter_is_bounded_with_no_false_negatives_or_shuffle(spark, monkeypatch):
    monkeypatch.setattr(screening, "SCREEN_WORDS", 256)
    df = spark.range(20_000)
    hash_col = xxhash64("id")
    hashes_df = df.filter("id < 1000").select(hash_col.alias(screening.HASH_COLUMN))
    bloom_filter = screening.build_bloom_filters({"ids": hashes_df})["ids"]
    candidates_df, unmatched_df = screening.split_by_bloom_filter(
        df, bloom_filter, hash_col
    )
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()]
        for split_df in (candidates_df, unmatched_df)
    )
    assert bloom_filter.count() <= 256 and sorted(
        candidate_ids + unmatched_ids
    ) == list(range(20_000))
    assert min(unmatched_ids) >= 1000 and len(candidate_ids) < 1200
    assert "hashpartitioning" not in get_physical_plan(unmatched_df)
