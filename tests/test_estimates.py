"""Test that approximate results stay within their stated error bounds."""

import numpy as np
import pytest

from stallbook import queries
from stallbook.dashboard.summaries import roll_up_sketches
from tests.support import assert_same_rows, collect_rows, run_sql

DELIVERY_SECONDS_SQL = "epoch(order_delivered_customer_date - {}) FROM market_orders"
MEASURES = {
    "price": "price FROM order_items",
    "freight_value": "freight_value FROM order_items",
    "payment_value": "payment_value FROM order_payments",
    "delivery_delay": DELIVERY_SECONDS_SQL.format("order_estimated_delivery_date"),
    "purchase_to_delivery": DELIVERY_SECONDS_SQL.format("order_purchase_timestamp"),
}


@pytest.fixture(params=["large_sample", "messy", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_quartiles_are_within_rank_error(spark, folder):
    rows = collect_rows(queries.approx_quartiles(spark, folder))
    assert_same_rows(
        (row[:2] for row in rows), ((m, p) for m in MEASURES for p in (25, 50, 75))
    )
    for measure, percentile, count, estimate in rows:
        measure_rows = run_sql(folder, f"SELECT {MEASURES[measure]}").fetchall()
        values = np.array(
            [float(value) for (value,) in measure_rows if value is not None]
        )
        assert count == len(values)
        if count == 0:
            assert estimate is None
            continue
        assert (values < estimate - 1e-7).sum() <= (
            percentile / 100 + 0.0001
        ) * count + 1
        assert (values <= estimate + 1e-7).sum() >= (
            percentile / 100 - 0.0001
        ) * count - 1


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    rows = collect_rows(queries.approx_distinct_keys(spark, folder))
    assert len(rows) == 10
    for table, column, non_null_count, estimate in rows:
        sql = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        [(count, distinct_count)] = run_sql(folder, sql).fetchall()
        assert (non_null_count, estimate) == (
            count,
            pytest.approx(distinct_count, rel=0.03),
        )


def test_customer_rollup_is_within_tolerance_and_reproducible_from_sketches(
    spark, folder, tmp_path
):
    sql = """
        WITH orders AS (
            SELECT *, unnest(['month', 'quarter', 'year']) AS grain,
                date_trunc(grain, order_purchase_timestamp)::DATE AS period_start
            FROM market_orders JOIN customers USING (customer_id)
            WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
        )
        SELECT grain, period_start, customer_state,
            count(DISTINCT order_id), count(DISTINCT customer_unique_id)
        FROM orders
        GROUP BY grain, period_start, ROLLUP (customer_state)
        HAVING customer_state IS NOT NULL OR grouping(customer_state) = 1"""
    exact_counts = {row[:3]: row[3:] for row in run_sql(folder, sql).fetchall()}

    rows = collect_rows(queries.approx_customer_rollup(spark, folder, tmp_path))
    assert_same_rows((row[:3] for row in rows), exact_counts)
    for *key, orders, estimate in rows:
        exact_orders, exact_customers = exact_counts[tuple(key)]
        assert (orders, estimate) == (
            exact_orders,
            pytest.approx(exact_customers, rel=0.03, abs=1),
        )

    sketches_df = spark.table("analytics.monthly_customer_sketches")
    assert_same_rows(
        (row[:4] for row in collect_rows(roll_up_sketches(sketches_df))),
        (r[:4] for r in rows),
    )
