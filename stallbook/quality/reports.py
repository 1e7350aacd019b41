"""Data overview and data quality reports."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull

from stallbook.functions.numbers import rounded_mean
from stallbook.functions.orders import (
    STATUS_CANCELED,
    PERSON_ID_COL,
    is_delivered,
    purchase_date,
)
from stallbook.model.orders import distinct_orders
from stallbook.operators import keys
from stallbook.operators.duplicates import count_distinct_combinations
from stallbook.operators.reshape import (
    RowSpec,
    build_metric_report,
    build_aggregate_report,
    union_all,
    union_with_label,
)
from stallbook.quality.duplicates import (
    multi_payment_orders,
    multi_review_orders,
    repeat_customers,
)
from stallbook.quality.profiles import table_previews
from stallbook.quality.relationships import (
    RELATIONSHIPS,
    ORDERS_REVIEWS,
    Link,
    build_relationship_report,
)
from stallbook.schemas import SCHEMAS
from stallbook.sources.marketplace import Marketplace, Source
from stallbook.sources.warehouse import Output, Warehouse

OVERVIEW_TABLES = (
    "market_orders",
    "customers",
    "products",
    "order_items",
    "order_reviews",
)

# Columns to check for nulls in each table.
NULL_CHECKS = {
    "market_orders": (
        "order_id",
        "customer_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
    ),
    "order_items": ("order_id", "product_id", "seller_id", "price"),
    "customers": SCHEMAS["customers"].names,
    "order_payments": SCHEMAS["order_payments"].names,
    "sellers": SCHEMAS["sellers"].names,
    "order_reviews": (
        "review_id",
        "order_id",
        "review_score",
        "review_comment_title",
        "review_comment_message",
    ),
    "products": (
        "product_id",
        "product_category_name",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
    ),
}

# Keys that are expected to be unique.
KEY_CHECKS = {
    "market_orders": "order_id",
    "order_items": "order_id,order_item_id",
    "sellers": "seller_id",
    "order_reviews": "review_id",
}

# Reviews are optional, so an order without one is not an integrity violation.
REFERENTIAL_CHECKS = tuple(link for link in RELATIONSHIPS if link != ORDERS_REVIEWS)


def data_overview_report(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Return summary metrics for orders, customers, products, items and reviews, as strings.

    Each section scans its table once. Also writes a ten-row preview of each table to the
    ``overview`` report.
    """
    market = Marketplace.open(spark, source)
    report = Warehouse.open(spark, output).report("overview")
    report.replace("previews", table_previews(spark, market, OVERVIEW_TABLES))

    # The keys below are the report's fixed labels.
    sections = {
        "orders": _orders_overview(market),
        "customers": build_metric_report(
            market["customers"],
            {
                "Total Customers": count_distinct("customer_id"),
                "Unique Customers": count_distinct(PERSON_ID_COL),
                "Total States": count_distinct("customer_state"),
                "Total Cities": count_distinct("customer_city"),
            },
        ),
        "products": build_metric_report(
            market["products"],
            {
                "Total Products": count_distinct("product_id"),
                "Product Categories": count_distinct("product_category_name"),
            },
        ),
        "order_items": build_metric_report(
            market["order_items"],
            {
                "Total Order Items": count("*"),
                "Unique Orders with Items": count_distinct("order_id"),
                "Unique Sellers": count_distinct("seller_id"),
            },
        ),
        "reviews": build_metric_report(
            market["order_reviews"],
            {
                "Total Reviews": count("*"),
                "Unique Orders with Reviews": count_distinct("order_id"),
                "Average Review Score": rounded_mean(
                    F.sum("review_score"), count("review_score")
                ),
            },
        ),
    }
    return union_with_label("section", sections)


def data_quality_report(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Return one row per null, uniqueness and referential integrity check, including zero counts.

    Also writes the customers and orders with the most duplicate keys to the ``quality`` report.
    """
    market = Marketplace.open(spark, source)
    duplicate_queries = (repeat_customers, multi_payment_orders, multi_review_orders)
    report = Warehouse.open(spark, output).report("quality")
    report.replace_all(
        {query.__name__: query(spark, market) for query in duplicate_queries}
    )

    referential_results = build_relationship_report(
        market, ((link, _referential_check(link)) for link in REFERENTIAL_CHECKS)
    )
    table_results = (
        build_aggregate_report(market[table], _table_checks(table))
        for table in NULL_CHECKS
    )
    return union_all([*table_results, referential_results])


def _orders_overview(market: Marketplace) -> DataFrame:
    orders = distinct_orders(
        market,
        is_delivered().alias("delivered"),
        (col("order_status") == STATUS_CANCELED).alias("canceled"),
        purchase_date().alias("day"),
    )
    return build_metric_report(
        orders,
        {
            "Total Orders": count("*"),
            "total delivered orders": count_if("delivered"),
            "Total Canceled Orders": count_if("canceled"),
            "Date Range (First Order)": F.min("day"),
            "Date Range (Last Order)": F.max("day"),
        },
    )


def _table_checks(table: str) -> Iterator[RowSpec]:
    for column in NULL_CHECKS[table]:
        yield _build_check_row(table, "nulls", column, count_if(isnull(column)))
    if key := KEY_CHECKS.get(table):
        yield _build_check_row(table, "rows", key, count("*"))
        yield _build_check_row(
            table, "distinct_keys", key, count_distinct_combinations(key.split(","))
        )


def _referential_check(link: Link) -> RowSpec:
    return _build_check_row(
        link.table, "unmatched", link.other, keys.orphan_keys(link.table, link.other)
    )


def _build_check_row(
    table: str, check_name: str, subject: str, result: Column
) -> RowSpec:
    return {
        "table_name": table,
        "check_name": check_name,
        "subject": subject,
        "result": result,
    }
