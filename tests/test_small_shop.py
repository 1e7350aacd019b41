"""Tests against hand-computed results on a tiny synthetic dataset with ties, nulls and duplicates."""

import datetime
import json
from collections import Counter
from decimal import Decimal

import pytest

from stallbook import Slicers, Warehouse, queries
from stallbook.schemas import SCHEMAS
from tests.support import assert_same_rows, collect_rows, write_tables

JANUARY = datetime.date(2018, 1, 1)
FEBRUARY = datetime.date(2018, 2, 1)


def make_rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write the test dataset and return its directory.

    Customer u places orders a and b, customer v places c, and d has no customer or timestamp.
    The first row of every table except products and category_translation is duplicated.
    """
    first_order = ("a", "c1", "delivered", "2018-01-31", "2018-02-09", "2018-02-05")
    return write_tables(
        tmp_path_factory.mktemp("shop"),
        market_orders=make_rows(
            "order_id customer_id order_status order_purchase_timestamp"
            " order_delivered_customer_date order_estimated_delivery_date",
            *[first_order] * 2,
            ("b", "c2", "canceled", "2018-02-01"),
            ("c", "c3", "delivered", "2018-02-03", "2018-02-05", "2018-02-05"),
            ("d",),
        ),
        customers=make_rows(
            "customer_id customer_unique_id customer_city customer_state",
            *[("c1", "u", "vale", "VL")] * 2,
            ("c2", "u", "Vale", "VL"),
            ("c3", "v", "Vale", None),
        ),
        order_items=make_rows(
            "order_id order_item_id product_id seller_id price freight_value",
            *[("a", 1, "cup", "s1", "10", "0")] * 2,
            ("b", 1, "mat", "s2", "5", "0"),
            ("b", 2, "mat", "s2", "15", "0"),
            ("c", 1, "odd", "s1", None, "0"),
            ("c", 2, "odd", None, "20", "0"),
        ),
        order_payments=make_rows(
            "order_id payment_sequential payment_type payment_installments payment_value",
            *[("a", 1, "credit_card", 3, "10")] * 2,
            ("b", 1, "credit_card", 1, "19"),
            ("b", 2, None, None, "1.01"),
            ("d", 1, "voucher", 0, None),
        ),
        order_reviews=make_rows(
            "review_id order_id review_score",
            *[("r1", "a", 5)] * 2,
            ("r2", "c", 1),
            ("r3", "b", None),
            ("r4", None, None),
        ),
        sellers=make_rows(
            "seller_id seller_state", *[("s1", "VL")] * 2, ("s2", None), ("s3", "QR")
        ),
        products=make_rows(
            "product_id product_category_name", ("cup", "x"), ("mat", "y"), ("odd",)
        ),
        category_translation=make_rows(
            "product_category_name product_category_name_english",
            ("x", "cups"),
            ("y", "Mats"),
        ),
    )


EXPECTED_OVERVIEW = [
    ("orders", "Total Orders", "4"),
    ("orders", "total delivered orders", "2"),
    ("orders", "Total Canceled Orders", "1"),
    ("orders", "Date Range (First Order)", "2018-01-31"),
    ("orders", "Date Range (Last Order)", "2018-02-03"),
    ("customers", "Total Customers", "3"),
    ("customers", "Unique Customers", "2"),
    ("customers", "Total States", "1"),
    ("customers", "Total Cities", "2"),
    ("products", "Total Products", "3"),
    ("products", "Product Categories", "2"),
    ("order_items", "Total Order Items", "6"),
    ("order_items", "Unique Orders with Items", "3"),
    ("order_items", "Unique Sellers", "2"),
    ("reviews", "Total Reviews", "5"),
    ("reviews", "Unique Orders with Reviews", "3"),
    ("reviews", "Average Review Score", "3.67"),
]


def read_previews(spark, output_dir) -> list[tuple]:
    return collect_rows(
        Warehouse.open(spark, output_dir).report("overview").read("previews")
    )


def test_overview(spark, shop, tmp_path):
    assert_same_rows(
        collect_rows(queries.data_overview_report(spark, shop, tmp_path)),
        EXPECTED_OVERVIEW,
    )
    previews = read_previews(spark, tmp_path)
    assert all(
        list(json.loads(record)) == SCHEMAS[name].names for name, record in previews
    )
    expected_counts = Counter(
        market_orders=5, customers=4, products=3, order_items=6, order_reviews=5
    )
    assert Counter(name for name, _ in previews) == expected_counts


def test_overview_of_empty_tables_has_zero_counts_and_null_dates_and_mean(
    spark, empty, tmp_path
):
    expected = [
        (*labels, "0" if value.isdigit() else None)
        for *labels, value in EXPECTED_OVERVIEW
    ]
    assert_same_rows(
        collect_rows(queries.data_overview_report(spark, empty, tmp_path)), expected
    )
    assert read_previews(spark, tmp_path) == []


def test_overview_previews_are_limited_to_ten_rows(spark, messy, tmp_path):
    queries.data_overview_report(spark, messy, tmp_path)
    assert (
        list(Counter(name for name, _ in read_previews(spark, tmp_path)).values())
        == [10] * 5
    )


def test_slicer_cube(spark, shop):
    order_a_metrics = (20, 1, 1, 1)
    order_b_metrics = (Decimal("20.01"), 1, 0, 1)
    expected = [
        (None, None, None, Decimal("40.01"), 4, 2, 2),
        (None, "VL", None, Decimal("40.01"), 2, 1, 1),
        ("2018-02", None, None, Decimal("20.01"), 2, 1, 2),
        ("2018-01", None, None, *order_a_metrics),
        ("2018-01", "VL", None, *order_a_metrics),
        ("2018-02", "VL", None, *order_b_metrics),
        *(
            (month, state, "cups", *order_a_metrics)
            for month in ("2018-01", None)
            for state in ("VL", None)
        ),
        *(
            (month, state, "Mats", *order_b_metrics)
            for month in ("2018-02", None)
            for state in ("VL", None)
        ),
    ]
    assert_same_rows(collect_rows(queries.slicer_cube(spark, shop)), expected)


def test_cohort_retention(spark, shop):
    expected = [
        (JANUARY, 0, 1, 1, 100.0),
        (JANUARY, 1, 1, 1, 100.0),
        (FEBRUARY, 0, 1, 1, 100.0),
    ]
    assert_same_rows(collect_rows(queries.cohort_retention(spark, shop)), expected)


def test_order_spike_days(spark, shop):
    assert sorted(
        collect_rows(queries.order_spike_days(spark, shop, baseline_days=2))
    ) == [
        (datetime.date(2018, 1, 31), "Wednesday", 1, None, None),
        (datetime.date(2018, 2, 1), "Thursday", 1, None, None),
        (datetime.date(2018, 2, 2), "Friday", 0, 1.0, 0.0),
        (datetime.date(2018, 2, 3), "Saturday", 1, 0.5, 2.0),
    ]


def test_seller_scorecard(spark, shop):
    expected = [
        ("s1", "VL", 2, 20, 2, 1, 11 / 3, 1),
        ("s2", None, 1, 20, 0, 0, None, 1),
        ("s3", "QR", 0, 0, 0, 0, None, 3),
    ]
    assert_same_rows(collect_rows(queries.seller_scorecard(spark, shop)), expected)


def test_repeat_rate_by_review(spark, shop):
    expected = [("5", 1, 1, 100.0), ("3 or less", 1, 0, 0.0)]
    assert_same_rows(collect_rows(queries.repeat_rate_by_review(spark, shop)), expected)


def test_first_order_breaks_ties_by_smallest_id_and_ignores_null_timestamps(
    spark, tmp_path
):
    purchase_times = {"a": None, "b": "2018-01-01", "C": "2018-01-01"}
    input_dir = write_tables(
        tmp_path,
        market_orders=make_rows(
            "order_id order_purchase_timestamp customer_id",
            *((*row, "c") for row in purchase_times.items()),
        ),
        customers=make_rows("customer_id customer_unique_id", ("c", "u")),
        order_reviews=make_rows(
            "order_id review_score", ("a", 1), ("b", 5), ("C", 4), ("C", 5)
        ),
    )
    assert collect_rows(queries.repeat_rate_by_review(spark, input_dir)) == [
        ("4", 1, 1, 100.0)
    ]


def test_payment_reconciliation(spark, shop):
    assert sorted(collect_rows(queries.payment_reconciliation(spark, shop))) == [
        ("b", 20, Decimal("20.01"), 2, Decimal("0.01"), "overpaid"),
        ("c", 20, 0, 0, -20, "no_payment"),
        ("d", 0, 0, 1, 0, "no_items"),
    ]


def test_completion_by_payment(spark, shop):
    expected = [
        ("payment_type", "credit_card", 2, 1, 50.0),
        ("payment_type", "voucher", 1, 0, 0.0),
        ("payment_type", None, 1, 0, 0.0),
        ("installments", "multiple", 1, 1, 100.0),
        ("installments", "single", 2, 0, 0.0),
        ("installments", None, 1, 0, 0.0),
    ]
    assert_same_rows(collect_rows(queries.completion_by_payment(spark, shop)), expected)


def test_describe_text(spark, shop):
    expected = [
        ("market_orders", "order_id", 5, 4, "a", 2),
        ("market_orders", "customer_id", 4, 3, "c1", 2),
        ("market_orders", "order_status", 4, 2, "delivered", 3),
        ("market_orders", "order_purchase_timestamp", 4, 3, "2018-01-31 00:00:00", 2),
        ("market_orders", "order_approved_at", 0, 0, None, None),
        ("market_orders", "order_delivered_carrier_date", 0, 0, None, None),
        (
            "market_orders",
            "order_delivered_customer_date",
            3,
            2,
            "2018-02-09 00:00:00",
            2,
        ),
        (
            "market_orders",
            "order_estimated_delivery_date",
            3,
            1,
            "2018-02-05 00:00:00",
            3,
        ),
        ("customers", "customer_id", 4, 3, "c1", 2),
        ("customers", "customer_unique_id", 4, 2, "u", 3),
        ("customers", "customer_city", 4, 2, "Vale", 2),
        ("customers", "customer_state", 3, 1, "VL", 3),
    ]
    assert_same_rows(collect_rows(queries.describe_text(spark, shop)), expected)


def test_key_findings(spark, shop):
    result_df = queries.key_findings(spark, shop, top_categories=2, top_states=1)
    assert dict(collect_rows(result_df, "metric", "value")) == pytest.approx(
        {
            "leading_categories_pct": 200 / 3,
            "largest_category_pct": 100 / 3,
            "one_time_buyers_pct": 50,
            "repeat_buyers_pct": 50,
            "credit_card_pct": 50,
            "installments_pct": 100,
            # Duplicate order and customer rows fan out order "a" four times: 100 of 120.
            "leading_states_pct": 250 / 3,
            "states_under_one_pct": 0,
            "after_five_stars_pct": 100,
            "after_three_or_less_pct": 0,
        }
    )


@pytest.mark.parametrize(
    ("query", "figures"),
    [
        (queries.category_units_extremes, (2, Decimal("33.33"))),
        (queries.category_revenue_extremes, (2, 20, 0, 20)),
    ],
)
def test_tied_categories_rank_by_code_point_with_nulls_last(
    spark, shop, query, figures
):
    ranked_rows = [(1, "Mats"), (2, "cups"), (3, None)]
    expected = [
        (side, *row, *figures) for side in ("top", "bottom") for row in ranked_rows
    ]
    assert_same_rows(collect_rows(query(spark, shop)), expected)


def test_category_with_null_score_ranks_highest(spark, shop):
    ranked_rows = [("Mats", 1, None), ("cups", 1, 5), (None, 1, 1)]
    expected = [("best", rank, *row) for rank, row in enumerate(ranked_rows, 1)]
    expected += [
        ("worst", rank, *row) for rank, row in enumerate(reversed(ranked_rows), 1)
    ]
    result_df = queries.category_review_extremes(spark, shop, min_reviews=1)
    assert_same_rows(collect_rows(result_df), expected)


def test_multi_month_kpi_cards_compare_to_selection_shifted_back_one_month(spark, shop):
    result_df = queries.kpi_card_changes(
        spark, shop, Slicers(months=["2018-01", "2018-02"])
    )
    expected = [
        ("sales", Decimal("40.01"), 20, Decimal("20.01"), 100.05),
        ("orders", 3, 1, 2, 200.0),
        ("customers", 2, 1, 1, 100.0),
        ("customer_records", 3, 1, 2, 200.0),
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_slicers_filter_product_extremes_and_payment_trends(spark, shop):
    slicers = Slicers(months=["2018-01", "2018-02"], states=["VL"], categories=["cups"])
    ranked_rows = collect_rows(
        queries.product_extremes(spark, shop, slicers).drop("ranked_by", "side")
    )
    assert ranked_rows == [(1, "cup", "cups", 2, 20)] * 4
    trends_df = queries.payment_method_trends(spark, shop, slicers).drop(
        "grain", "period_start"
    )
    assert collect_rows(trends_df) == [("credit_card", 20, 1, 100.0, None)] * 4


def test_order_table_includes_all_orders_by_default(spark, shop):
    actual = collect_rows(
        queries.order_table_view(spark, shop), "order_id", "sales", "review_score"
    )
    expected = [
        ("a", 20, 5),
        ("b", Decimal("20.01"), None),
        ("c", 0, 1),
        ("d", 0, None),
    ]
    assert sorted(actual) == expected
