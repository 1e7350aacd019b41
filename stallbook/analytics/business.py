"""Marketplace-wide KPIs and volume by order status."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_distinct, count_if, lit

from stallbook.functions.numbers import (
    cast_amount,
    coalesce_zero,
    rounded_mean,
    rounded_percent,
    total,
    weighted_sum,
)
from stallbook.model.dimensions import ENGLISH_CATEGORY_COL, dim_products
from stallbook.model.orders import distinct_orders_with_counts, item_totals
from stallbook.operators.ranking import group_total, desc_nulls_first_order
from stallbook.operators.reshape import build_metric_report, union_all
from stallbook.sources.marketplace import Marketplace, Source


def business_summary(spark: SparkSession, source: Source) -> DataFrame:
    """Return seven top-level KPIs, formatted as strings.

    Total revenue includes all items. Average order value includes only orders that exist in the
    orders table and have items.
    """
    market = Marketplace.open(spark, source)
    order_exists = col("order_copies").isNotNull()
    has_items = col("item_count").isNotNull()
    sales_metrics = build_metric_report(
        distinct_orders_with_counts(market).join(
            item_totals(market), "order_id", "full"
        ),
        {
            "Total Revenue": total("item_total"),
            "Total Orders": count_if(order_exists),
            "Total Order Items": coalesce_zero(F.sum("item_count")),
            "Average Order Value": rounded_mean(
                weighted_sum("item_total", "order_copies"),
                count_if(order_exists & has_items),
                precision=20,
            ),
        },
    )
    distinct_counts = (
        build_metric_report(df, {metric: count_distinct(key)})
        for metric, df, key in (
            ("Total Customers", market["customers"], "customer_id"),
            ("Total Sellers", market["sellers"], "seller_id"),
            (
                "Total Product Categories",
                dim_products(spark, market),
                ENGLISH_CATEGORY_COL,
            ),
        )
    )
    return union_all([sales_metrics, *distinct_counts])


def status_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return item-level volume and value per order status, sorted by volume descending.

    ``order_count`` counts an order once per item, or once if it has none. The percentage uses
    the number of order rows as its denominator, so it can exceed 100. See ``status_funnel`` for
    order-level counts.
    """
    market = Marketplace.open(spark, source)
    return (
        distinct_orders_with_counts(market, "order_status")
        .join(item_totals(market), "order_id", "left")
        .groupBy("order_status")
        .agg(
            weighted_sum(coalesce("item_count", lit(1)), "order_copies").alias(
                "order_count"
            ),
            F.sum("order_copies").alias("order_rows"),
            cast_amount(
                coalesce_zero(weighted_sum("item_total", "order_copies"))
            ).alias("total_value"),
        )
        .select(
            "order_status",
            "order_count",
            rounded_percent("order_count", group_total("order_rows")).alias(
                "pct_of_total"
            ),
            "total_value",
        )
        .orderBy(*desc_nulls_first_order("order_count", "order_status"))
    )
