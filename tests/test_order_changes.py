"""Test order upserts: out-of-order batches, crash recovery and partition-level overwrites."""

import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from stallbook import Marketplace, queries
from stallbook.definitions import get_sql_definition
from stallbook.sources.partitioned_table import PartitionedTable
from tests.support import assert_matches_sql, collect_rows, write_tables

JOBS = [queries.upsert_order_updates, queries.refresh_changed_months]


@pytest.fixture
def moving_order(tmp_path) -> str:
    """Write tables where order b moves from February to March to April. Only a is in January."""
    purchase_col = "order_purchase_timestamp"
    return write_tables(
        tmp_path / "tables",
        market_orders=[
            {"order_id": "a", purchase_col: "2018-01-05"},
            {"order_id": "b", purchase_col: "2018-02-05"},
        ],
        order_updates=[
            {
                "update_id": 1,
                "changed_at": "2018-06-01",
                "order_id": "b",
                purchase_col: "2018-03-05",
            },
            {
                "update_id": 2,
                "changed_at": "2018-06-01",
                "order_id": "b",
                purchase_col: "2018-04-05",
            },
        ],
        order_payments=[{"order_id": "b", "payment_value": "8"}],
    )


def with_updates(spark, folder: str, condition) -> Marketplace:
    market = Marketplace.open(spark, folder)
    return market.with_tables(order_updates=market["order_updates"].filter(condition))


def list_data_files(output: Path, month: str = "*") -> set[Path]:
    return set(output.glob(f"*/*.parquet/*={month}/*.parquet"))


def test_upsert_is_idempotent_and_independent_of_batch_order(spark, messy, tmp_path):
    for batch in (2, 0, 1):
        market = with_updates(spark, messy, col("update_id") % 3 == batch)
        merged_df = queries.upsert_order_updates(spark, market, tmp_path)
    assert_matches_sql(
        merged_df, messy, get_sql_definition(queries.upsert_order_updates)
    )

    files_before = list_data_files(tmp_path)
    queries.upsert_order_updates(spark, messy, tmp_path)
    assert list_data_files(tmp_path) == files_before


def test_refresh_without_changes_rewrites_no_partitions(spark, messy, tmp_path):
    queries.refresh_changed_months(spark, messy, tmp_path)
    files_before = list_data_files(tmp_path)
    queries.refresh_changed_months(spark, messy, tmp_path)
    assert files_before and list_data_files(tmp_path) == files_before


@pytest.mark.parametrize("job", JOBS)
def test_order_moves_between_partitions_without_rewriting_others(
    spark, moving_order, tmp_path, job
):
    output = tmp_path / "out"
    job(spark, with_updates(spark, moving_order, "false"), output)
    january_files = list_data_files(output, "2018-01-01")
    job(spark, with_updates(spark, moving_order, "update_id = 1"), output)
    for _ in range(2):
        assert_matches_sql(
            job(spark, moving_order, output), moving_order, get_sql_definition(job)
        )
    assert january_files and list_data_files(output, "2018-01-01") == january_files


@pytest.mark.parametrize("job", JOBS)
def test_interrupted_overwrite_recovers_without_data_loss(
    spark, messy, tmp_path, monkeypatch, job
):
    job(spark, with_updates(spark, messy, "false"), tmp_path)

    def corrupt_partition_and_interrupt(*_):
        for file in list_data_files(tmp_path, "2018-02-01"):
            file.write_bytes(b"")
        raise InterruptedError

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(PartitionedTable, "_write", corrupt_partition_and_interrupt)
        job(spark, messy, tmp_path)
    assert_matches_sql(job(spark, messy, tmp_path), messy, get_sql_definition(job))


def test_null_partition_can_be_read_and_cleared_independently(spark, tmp_path):
    january = datetime.date(2018, 1, 1)
    table = PartitionedTable(spark, str(tmp_path), "rows", "month")
    table.create(spark.createDataFrame([(january, 1), (None, 2)], "month date, n int"))
    assert collect_rows(table.read([None])) == [(None, 2)]
    table.replace([None], table.read([]))
    assert collect_rows(table.read()) == [(january, 1)]
