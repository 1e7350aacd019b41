"""Tests that streams match batch results regardless of ordering, batching, replays or restarts."""

import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException, StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit

from stallbook import Pace, queries
from stallbook.definitions import get_sql_definition
from stallbook.schemas import SCHEMAS
from stallbook.streaming import arrivals, jobs
from stallbook.streaming.running_totals import RunningTotals
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    read_rows,
    collect_rows,
    write_tables,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def prepare_stream_source(
    tables_dir: str, streamed_table: str, source_dir: Path
) -> Path:
    """Symlink the static tables into source_dir and return the streamed table's empty directory."""
    landing_dir = source_dir / f"{streamed_table}.parquet"
    landing_dir.mkdir(parents=True)
    for name in SCHEMAS.keys() - {streamed_table}:
        (source_dir / f"{name}.parquet").symlink_to(f"{tables_dir}/{name}.parquet")
    return landing_dir


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (queries.stream_daily_orders, "market_orders"),
        (queries.stream_monthly_sales, "order_payments"),
        (queries.stream_order_status, "order_updates"),
        (queries.stream_negative_reviews, "order_reviews"),
    ],
)
def test_stream_recovers_from_failure_and_deduplicates_redelivered_rows(
    spark, messy, tmp_path, monkeypatch, job, streamed
):
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "output"
    landing_dir = prepare_stream_source(messy, streamed, source_dir)
    rows = read_rows(messy, streamed)
    random.Random(11).shuffle(rows)

    def write_input_file(name: str, file_rows: list[dict]) -> None:
        pq.write_table(
            create_arrow_table(streamed, file_rows), landing_dir / f"{name}.parquet"
        )

    def fail_after_second_batch(stream_df, process_batch, *args):
        def process_and_fail(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if batch_id == 1:
                raise InterruptedError

        arrivals.for_new_rows(stream_df, process_and_fail, *args)

    assert job(spark, source_dir, output_dir).isEmpty()

    write_input_file("first", rows[0::3])
    write_input_file("second", rows[1::3])
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(jobs, "for_new_rows", fail_after_second_batch)
        job(spark, source_dir, output_dir, ONE_FILE_PER_BATCH)

    write_input_file("third_with_first_again", rows[2::3] + rows[0::3])
    assert_matches_sql(
        job(spark, source_dir, output_dir, ONE_FILE_PER_BATCH),
        messy,
        get_sql_definition(job),
    )
    assert_matches_sql(
        job(spark, source_dir, output_dir), messy, get_sql_definition(job)
    )

    (table_path,) = output_dir.glob("analytics/*.parquet")
    stored_df = spark.read.parquet(str(table_path)).drop(
        "last_update_id", "batch_id", "bucket"
    )
    assert_matches_sql(stored_df, messy, get_sql_definition(job))


def test_status_batch_rewrites_only_affected_partitions(spark, messy, tmp_path):
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "output"
    landing_dir = prepare_stream_source(messy, "order_updates", source_dir)
    rows = read_rows(messy, "order_updates")
    files_per_run = []
    for name, file_rows in (("many", rows), ("one", [{**rows[0], "update_id": 10**9}])):
        pq.write_table(
            create_arrow_table("order_updates", file_rows),
            landing_dir / f"{name}.parquet",
        )
        queries.stream_order_status(spark, source_dir, output_dir, buckets=4)
        files_per_run.append(
            set(output_dir.glob("analytics/order_status.parquet/*/*.parquet"))
        )
    assert (len(files_per_run[0]), len(files_per_run[0] & files_per_run[1])) == (4, 3)


@pytest.mark.parametrize(
    ("job", "streamed", "fixed"),
    [
        (queries.stream_monthly_sales, "order_payments", "market_orders"),
        (queries.stream_negative_reviews, "order_reviews", "order_items"),
    ],
)
def test_micro_batches_do_not_reread_static_table(
    spark, messy, tmp_path, monkeypatch, job, streamed, fixed
):
    tables = {name: read_rows(messy, name) for name in (streamed, fixed)}
    source_dir = write_tables(tmp_path / "in", **tables)

    def truncate_static_table_and_start(*args):
        Path(source_dir, f"{fixed}.parquet").write_bytes(b"")
        arrivals.for_new_rows(*args)

    monkeypatch.setattr(jobs, "for_new_rows", truncate_static_table_and_start)
    assert_matches_sql(
        job(spark, source_dir, tmp_path / "out"), messy, get_sql_definition(job)
    )


def test_file_with_old_modification_time_is_not_skipped(spark, messy, tmp_path):
    job = queries.stream_order_status
    source_dir = tmp_path / "source"
    output_dir = tmp_path / "output"
    landing_dir = prepare_stream_source(messy, "order_updates", source_dir)
    rows = read_rows(messy, "order_updates")
    pq.write_table(
        create_arrow_table("order_updates", rows[0::2]), landing_dir / "fresh.parquet"
    )
    job(spark, source_dir, output_dir)

    pq.write_table(
        create_arrow_table("order_updates", rows[1::2]),
        landing_dir / "restored.parquet",
    )
    one_year_ago = time.time() - 365 * 86_400
    os.utime(landing_dir / "restored.parquet", (one_year_ago, one_year_ago))
    assert_matches_sql(
        job(spark, source_dir, output_dir), messy, get_sql_definition(job)
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, messy, tmp_path):
    job = queries.stream_daily_orders
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, messy, tmp_path, Pace(every="1 second"))
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [streaming_query] = spark.streams.active
        streaming_query.processAllAvailable()
        terminated_early = future.done()
        streaming_query.stop()
    assert not terminated_early
    assert_matches_sql(future.result(), messy, get_sql_definition(job))


def test_state_store_uses_disk_without_changing_session_config(spark, messy, tmp_path):
    queries.stream_order_status(spark, messy, tmp_path)
    assert list(tmp_path.rglob("*.changelog"))
    assert all(spark.conf.get(key, None) is None for key in arrivals.STATE_STORE_CONFIG)


def test_running_totals_compact_and_ignore_replayed_batches(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("id").agg(F.sum("n").alias("n"))

    totals = RunningTotals(
        spark, str(tmp_path), "id bigint, n bigint", sum_by_key, compact_every=2
    )
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 5):
        totals.add(spark.range(batch_id + 1).withColumn("n", lit(1)), batch_id)
        assert dict(collect_rows(totals.read())) == {
            key: batch_id + 1 - key for key in range(batch_id + 1)
        }
    assert len(list(tmp_path.glob("part_*"))) == 4


def test_running_totals_exclude_uncommitted_batch(spark, tmp_path):
    totals = RunningTotals(spark, str(tmp_path), "id bigint", lambda df: df.distinct())
    totals.add(spark.range(2), 0)
    with pytest.raises(PySparkException, match="stopped"):
        totals.add(
            spark.range(5).filter(assert_true(col("id") < 4, "stopped").isNull()), 1
        )
    assert totals.read().count() == 2
