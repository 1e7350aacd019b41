"""Test slicers by comparing sliced visuals with the same visuals over pre-filtered tables."""

import json

import pytest

from stallbook import Marketplace, Slicers, Warehouse, queries
from stallbook.dashboard.slicers import apply_slicers
from stallbook.definitions import get_sql_definition
from stallbook.plans.reports import DASHBOARD_PAGES
from stallbook.schemas import CORE_TABLES
from tests.support import (
    assert_same_rows,
    read_rows,
    collect_rows,
    run_sql,
    write_tables,
)

SLICERS = Slicers(
    months=["2018-02", "2018-03", "2018-05"],
    states=["VL", "QR", "KD"],
    categories=["hammocks", "goods_1"],
)
MONTH_FILTER_SQL = "strftime({}, '%Y-%m') IN ('2018-02', '2018-03', '2018-05')"
SLICER_PREDICATES = {
    "months": MONTH_FILTER_SQL.format("order_purchase_timestamp"),
    "states": """customer_id IN (
        SELECT customer_id FROM customers WHERE customer_state IN ('VL', 'QR', 'KD'))""",
    "categories": """order_id IN (
        SELECT order_id FROM order_items NATURAL JOIN products NATURAL JOIN category_translation
        WHERE product_category_name_english IN ('hammocks', 'goods_1'))""",
}


def write_filtered_tables(source: str, target, *slicer_names: str) -> str:
    """Write a copy of the tables, keeping only the orders that match the named slicers."""
    tables = {name: read_rows(source, name) for name in CORE_TABLES}
    condition = " AND ".join(SLICER_PREDICATES[name] for name in slicer_names)
    matching_keys = set(
        run_sql(
            source, f"SELECT order_id FROM market_orders WHERE {condition}"
        ).fetchall()
    )
    tables["market_orders"] = [
        row for row in tables["market_orders"] if (row["order_id"],) in matching_keys
    ]
    return write_tables(target, **tables)


@pytest.fixture(scope="module")
def dashboard(spark, messy, tmp_path_factory):
    """Refresh the dashboard with all three slicers and return its rows and stored report."""
    output = tmp_path_factory.mktemp("dashboard")
    rows = collect_rows(queries.dashboard_refresh(spark, messy, output, SLICERS))
    return rows, Warehouse.open(spark, output).report("dashboard")


def assert_visual(spark, messy, dashboard, visual, expected: list) -> None:
    """Assert that the visual yields the expected rows, both standalone and in the refresh."""
    assert expected
    assert_same_rows(collect_rows(visual(spark, messy, SLICERS)), expected)
    assert_same_rows(collect_rows(dashboard[1].read(visual.__name__)), expected)


@pytest.mark.parametrize("slicer", SLICER_PREDICATES)
def test_single_slicer_returns_matching_orders_without_duplicates(spark, messy, slicer):
    single_slicer = Slicers(**{slicer: getattr(SLICERS, slicer)})
    filtered_df = apply_slicers(
        Marketplace.open(spark, messy), single_slicer, "order_id"
    )
    sql = (
        f"SELECT DISTINCT order_id FROM market_orders WHERE {SLICER_PREDICATES[slicer]}"
    )
    assert_same_rows(collect_rows(filtered_df), run_sql(messy, sql).fetchall())


@pytest.mark.parametrize(
    "visual",
    [
        queries.kpi_cards,
        queries.leaders_and_laggards,
        queries.payment_mix,
        queries.customer_service_page,
        queries.status_funnel,
        queries.undelivered_orders,
        queries.late_cities,
    ],
)
def test_sliced_visual_matches_sql_on_prefiltered_orders(
    spark, messy, dashboard, tmp_path, visual
):
    expected = run_sql(
        write_filtered_tables(messy, tmp_path, *SLICER_PREDICATES),
        get_sql_definition(visual),
    )
    assert_visual(spark, messy, dashboard, visual, expected.fetchall())


@pytest.mark.parametrize("visual", [queries.executive_page, queries.city_growth])
def test_period_change_is_computed_before_month_filter(
    spark, messy, dashboard, tmp_path, visual
):
    sql = (
        f"FROM ({get_sql_definition(visual)}) WHERE {MONTH_FILTER_SQL.format('month')}"
    )
    expected = run_sql(
        write_filtered_tables(messy, tmp_path, "states", "categories"), sql
    )
    assert_visual(spark, messy, dashboard, visual, expected.fetchall())


def test_trend_covers_the_selected_months_without_gaps(
    spark, messy, dashboard, tmp_path
):
    visual = queries.sales_analysis_page
    sql = f"""FROM ({get_sql_definition(visual)}) WHERE CASE grain
        WHEN 'year' THEN true
        WHEN 'quarter' THEN period_start < '2018-07-01'
        ELSE {MONTH_FILTER_SQL.format("period_start")} END"""
    expected = run_sql(write_filtered_tables(messy, tmp_path, *SLICER_PREDICATES), sql)
    assert_visual(spark, messy, dashboard, visual, expected.fetchall())


def test_new_customer_status_uses_unfiltered_order_history(spark, messy, dashboard):
    sql = f"""
        WITH visits AS (
            SELECT *, date_trunc('month', order_purchase_timestamp)::DATE AS month,
                month = min(month) OVER (PARTITION BY customer_unique_id) AS is_first
            FROM market_orders NATURAL JOIN customers WHERE customer_unique_id IS NOT NULL
        )
        SELECT month, count(*), count(*) FILTER (is_first), count(*) FILTER (NOT is_first)
        FROM (
            SELECT DISTINCT month, customer_unique_id, is_first
            FROM visits WHERE {" AND ".join(SLICER_PREDICATES.values())}
        )
        GROUP BY month"""
    expected = run_sql(messy, sql).fetchall()
    assert_visual(spark, messy, dashboard, queries.new_vs_repeat_customers, expected)


def test_refresh_returns_every_visual_of_every_page(dashboard):
    rows, report = dashboard
    expected = {
        (page, visual.__name__)
        for page, visuals in DASHBOARD_PAGES.items()
        for visual in visuals
    }
    assert {(page, visual) for page, visual, _ in rows} == expected
    cards = next(
        json.loads(record) for _, visual, record in rows if visual == "kpi_cards"
    )
    assert cards["orders"] == report.read("order_table_view").count()


def test_unset_slicers_apply_no_filter(spark, messy):
    cards = collect_rows(
        queries.sliced_kpis(spark, messy), "month", "sales", "sales_mom_pct"
    )
    sql = f"SELECT month, sales, sales_mom_pct FROM ({get_sql_definition(queries.executive_page)})"
    assert_same_rows(cards, run_sql(messy, sql).fetchall())


def test_slicers_reject_bare_string():
    with pytest.raises(TypeError, match="states"):
        Slicers(states="VL")
