"""Small hand-computed test cases for metric definitions that are easy to get wrong."""

import datetime
from decimal import Decimal

import pytest

from stallbook import Slicers, queries
from tests.support import collect_rows, write_tables


@pytest.fixture(scope="module")
def deliveries(tmp_path_factory) -> str:
    """Six delivered orders, all with an estimated delivery at a midnight skipped by DST."""
    delivery_times = {
        "a": "2017-10-13 12:00",
        "b": "2017-10-14 18:00",
        "c": "2017-10-15 00:00",
        "d": "2017-10-15 15:00",
        "e": "2017-10-17 00:30",
        "f": None,
    }
    orders = [
        {
            "order_id": order_id,
            "order_status": "delivered",
            "order_estimated_delivery_date": "2017-10-15 00:00",
            "order_delivered_customer_date": delivered_at,
        }
        for order_id, delivered_at in delivery_times.items()
    ]
    return write_tables(tmp_path_factory.mktemp("deliveries"), market_orders=orders)


@pytest.fixture(scope="module")
def fan_out(tmp_path_factory) -> str:
    """Order a has two items and two reviews, b has one item and no review, c has only a review."""
    items = [("a", 1, "10", "1"), ("a", 2, "20", "2"), ("b", 1, "30", "3")]
    item_columns = ("order_id", "order_item_id", "price", "freight_value")
    return write_tables(
        tmp_path_factory.mktemp("fan_out"),
        market_orders=[
            {
                "order_id": order_id,
                "order_status": "delivered",
                "order_purchase_timestamp": "2018-01-05",
            }
            for order_id in "abc"
        ],
        order_items=[dict(zip(item_columns, item), product_id="p") for item in items],
        order_reviews=[
            {"review_id": f"r{score}", "order_id": order_id, "review_score": score}
            for order_id, score in [("a", 5), ("a", 3), ("c", 1)]
        ],
        products=[{"product_id": "p", "product_category_name": "redes"}],
        category_translation=[
            {
                "product_category_name": "redes",
                "product_category_name_english": "hammocks",
            }
        ],
    )


def test_delivery_detail_truncates_days_and_counts_any_delay_as_late(spark, deliveries):
    detail_df = queries.delivery_detail(spark, deliveries)
    assert sorted(
        collect_rows(detail_df, "order_id", "delay_days", "delivery_status")
    ) == [
        ("a", -1, "On Time"),
        ("b", 0, "On Time"),
        ("c", 0, "On Time"),
        ("d", 0, "Late"),
        ("e", 2, "Late"),
    ]


def test_on_time_deliveries_floors_days_and_allows_delays_under_one_day(
    spark, deliveries
):
    on_time_rows = collect_rows(
        queries.on_time_deliveries(spark, deliveries), "order_id", "delivery_delay_days"
    )
    assert sorted(on_time_rows) == [("a", -2), ("b", -1), ("c", 0), ("d", 0)]


def test_null_delivery_date_is_neither_on_time_nor_late(spark, deliveries):
    values = [
        value for _, value in collect_rows(queries.delivery_stats(spark, deliveries))
    ]
    assert values == ["6", "3", "2", "0.20", "0"]
    kpis = queries.kpi_cards(spark, deliveries).first()
    assert (kpis.on_time_pct, kpis.avg_late_delay_days) == (50.0, 1.0)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.category_revenue, ("hammocks", 3, 60, 6, 66)),
        (queries.weighted_category_revenue, ("top", 1, "hammocks", 68)),
        (queries.category_reviews, ("hammocks", 2, 4, 3, 5)),
        (queries.category_performance, ("hammocks", 2, 5, 90, 18, Decimal("3.2"), 2)),
        (queries.status_distribution, ("delivered", 4, Decimal("133.33"), 66)),
        (queries.seasonal_revenue, (1, 2, 66, 22)),
    ],
)
def test_query_aggregates_at_expected_grain(spark, fan_out, query, expected):
    assert expected in collect_rows(query(spark, fan_out))


def test_average_order_value_excludes_orders_without_items(spark, fan_out):
    summary = dict(collect_rows(queries.business_summary(spark, fan_out)))
    assert (summary["Total Orders"], summary["Average Order Value"]) == ("3", "33.00")


def test_split_payment_counts_toward_both_types_and_rounds_half_up(spark, tmp_path):
    payment_amounts = [
        ("card", "1.00"),
        ("card", "1.01"),
        ("voucher", "-1.00"),
        ("voucher", "-1.01"),
    ]
    payments = [
        {
            "order_id": "a",
            "payment_sequential": i,
            "payment_type": payment_type,
            "payment_value": amount,
        }
        for i, (payment_type, amount) in enumerate(payment_amounts)
    ]
    result_df = queries.payment_types(
        spark, write_tables(tmp_path, order_payments=payments)
    )
    assert collect_rows(result_df, "avg_value", "pct_of_orders") == [
        (Decimal("1.01"), 100),
        (Decimal("-1.01"), 100),
    ]


def test_mom_change_uses_previous_calendar_month_even_if_filtered_out(spark, tmp_path):
    sales_by_day = {"2018-01-09": "100", "2018-02-09": "150", "2018-04-09": "90"}
    input_dir = write_tables(
        tmp_path,
        market_orders=[
            {"order_id": day, "order_purchase_timestamp": day} for day in sales_by_day
        ],
        order_payments=[
            {"order_id": day, "payment_value": amount}
            for day, amount in sales_by_day.items()
        ],
    )
    columns = ("month", "sales_variance", "sales_mom_label")
    february_row = (datetime.date(2018, 2, 1), 50, "+50.0%")
    assert collect_rows(queries.executive_page(spark, input_dir), *columns) == [
        (datetime.date(2018, 1, 1), None, "n/a"),
        february_row,
        (datetime.date(2018, 4, 1), None, "n/a"),
    ]
    filtered_df = queries.executive_page(spark, input_dir, Slicers(months=["2018-02"]))
    assert collect_rows(filtered_df, *columns) == [february_row]


def test_null_key_excludes_orphans_only_from_certain_orphan_count(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        market_orders=[{"order_id": "1"}, {"order_id": "2"}],
        order_reviews=[{"review_id": "r", "order_id": "1"}, {"review_id": "s"}],
    )
    row = (
        queries.orphan_key_counts(spark, input_dir)
        .filter("to_table = 'order_reviews'")
        .first()
    )
    assert (row.shared_keys, row.orphan_keys, row.certain_orphan_keys) == (1, 1, 0)
