"""Jobs that write a full set of report tables in one run.

Tables derived from the same aggregate share it, so each large join runs once per job.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stallbook.analytics import (
    business,
    categories,
    customers,
    delivery,
    payments,
    regions,
    reviews,
    seasonality,
    sellers,
)
from stallbook.dashboard import executive, sales, service
from stallbook.dashboard.slicers import NO_SLICERS, Slicers, get_order_ids_in_categories
from stallbook.model.orders import ORDER_FACTS_TABLE, order_facts
from stallbook.operators.reshape import to_json_rows, union_with_label
from stallbook.session import cached, new_scratch_path
from stallbook.sources.files import materialize
from stallbook.sources.marketplace import Marketplace, Source
from stallbook.sources.warehouse import Output, Warehouse

KEY_METRIC_TABLES = (
    business.business_summary,
    sellers.top_sellers_by_sales,
    sellers.top_sellers_by_orders,
    payments.payment_types,
    payments.payment_installments,
    customers.customer_lifetime_value,
    customers.order_frequency,
    reviews.category_performance,
    business.status_distribution,
    seasonality.quarterly_revenue,
    seasonality.seasonal_revenue,
)

EXPLORATION_TABLES = (
    regions.customers_by_state,
    regions.top_states,
    regions.top_cities,
    seasonality.orders_by_hour,
    seasonality.orders_by_weekday,
    reviews.category_reviews,
    reviews.review_score_distribution,
    delivery.delivery_detail,
    delivery.delivery_stats,
    delivery.delivery_days_distribution,
    delivery.delivery_by_state,
)

# Rankings that are split by their "side" column and written as separate tables.
EXPLORATION_RANKINGS = {
    categories.category_units_extremes: {
        "top": "most_sold_categories",
        "bottom": "least_sold_categories",
    },
    categories.category_revenue_extremes: {
        "top": "top_revenue_categories",
        "bottom": "bottom_revenue_categories",
    },
    reviews.category_review_extremes: {
        "best": "best_reviewed_categories",
        "worst": "worst_reviewed_categories",
    },
}

DASHBOARD_PAGES = {
    "executive": (
        executive.kpi_cards,
        executive.kpi_card_changes,
        executive.executive_page,
        executive.leaders_and_laggards,
        executive.product_extremes,
        executive.city_growth,
    ),
    "sales_analysis": (
        executive.kpi_cards,
        sales.sales_analysis_page,
        sales.payment_mix,
        sales.payment_method_trends,
        sales.new_vs_repeat_customers,
        sales.order_table_view,
    ),
    "customer_service": (
        service.customer_service_page,
        service.status_funnel,
        service.undelivered_orders,
        service.late_cities,
        sales.order_table_view,
    ),
}


def key_metrics_report(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the eleven tables of the ``key_metrics`` report and return its business summary."""
    market = Marketplace.open(spark, source)
    report = Warehouse.open(spark, output).report("key_metrics")
    with cached(
        sellers.aggregate_seller_sales(market), seasonality.month_sales(market)
    ):
        tables = {query.__name__: query(spark, market) for query in KEY_METRIC_TABLES}
        return report.replace_all(tables)["business_summary"]


def exploration_report(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Write the nineteen category, region, time, review and delivery tables of ``exploration``.

    Returns every written row, with the table name in ``result`` and the row as JSON in ``record``.
    """
    market = Marketplace.open(spark, source)
    report = Warehouse.open(spark, output).report("exploration")
    shared_aggregates = (
        categories.category_sales,
        regions.city_sales,
        seasonality.month_sales,
        reviews.category_scores,
    )
    with cached(*(aggregate(market) for aggregate in shared_aggregates)):
        tables = {query.__name__: query(spark, market) for query in EXPLORATION_TABLES}
        for query, table_names in EXPLORATION_RANKINGS.items():
            ranking = query(spark, market)
            for side, name in table_names.items():
                tables[name] = ranking.filter(col("side") == side).drop("side")
        monthly_sales = seasonality.monthly_sales(spark, market)
        tables["sales_by_month"] = monthly_sales.drop("year", "month_number")
        tables["sales_by_year_and_month"] = monthly_sales.drop("month")
        return _union_as_json("result", report.replace_all(tables))


def dashboard_refresh(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    slicers: Slicers = NO_SLICERS,
) -> DataFrame:
    """Write the data for every card, chart and table on the three pages to the ``dashboard`` report.

    Returns every written row as ``page``, ``visual`` and a JSON ``record``. The order facts are
    materialized once, for the required months, unless the source already provides them.
    """
    market = Marketplace.open(spark, source)
    report = Warehouse.open(spark, output).report("dashboard")
    if market.provided(ORDER_FACTS_TABLE) is None:
        facts = order_facts(market, months=slicers.with_previous_months().month_starts)
        market = market.with_tables(
            order_facts=materialize(facts, new_scratch_path(spark))
        )

    visuals = {
        visual.__name__: visual for page in DASHBOARD_PAGES.values() for visual in page
    }
    dfs_to_cache = (
        [get_order_ids_in_categories(market, slicers.categories)]
        if slicers.categories
        else []
    )
    with cached(*dfs_to_cache):
        written_tables = report.replace_all(
            {name: visual(spark, market, slicers) for name, visual in visuals.items()}
        )
    pages = {
        page: _union_as_json(
            "visual",
            {
                visual.__name__: written_tables[visual.__name__]
                for visual in page_visuals
            },
        )
        for page, page_visuals in DASHBOARD_PAGES.items()
    }
    return union_with_label("page", pages)


def _union_as_json(label_col: str, tables: Mapping[str, DataFrame]) -> DataFrame:
    return union_with_label(
        label_col, {name: to_json_rows(df) for name, df in tables.items()}
    )
