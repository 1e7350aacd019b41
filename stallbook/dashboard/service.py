"""Customer service page: delivery KPIs, the order status funnel and late deliveries by city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from stallbook.dashboard import measures
from stallbook.dashboard.slicers import NO_SLICERS, Slicers, apply_slicers
from stallbook.functions.numbers import percent
from stallbook.functions.orders import DELIVERED
from stallbook.operators.ranking import (
    group_total,
    desc_nulls_first_order,
    row_number_within_group,
    top_k,
)
from stallbook.operators.reshape import create_literal_df
from stallbook.sources.marketplace import Marketplace, Source


def customer_service_page(
    spark: SparkSession, source: Source, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return delivery rate, on-time rate and mean delays per purchase month and for ``all``."""
    columns = ("order_id", "purchase_month", "order_status", "is_late", "delay_days")
    orders_df = apply_slicers(Marketplace.open(spark, source), slicers, *columns)
    # A null placeholder row keeps period "all" when no orders match, without affecting any measure.
    placeholder_df = create_literal_df(spark, [dict.fromkeys(columns)])
    return measures.aggregate_monthly_and_overall(
        orders_df.unionByName(placeholder_df),
        measures.alias_measures(
            measures.orders,
            measures.delivered_orders,
            measures.delivered_pct,
            measures.on_time_pct,
            measures.avg_delay_days,
            measures.avg_late_delay_days,
        ),
    )


def status_funnel(
    spark: SparkSession, source: Source, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return the order count per status, with its share of all orders and of undelivered orders."""
    undelivered_count = when(~col("order_status").eqNullSafe(DELIVERED), col("orders"))
    return (
        apply_slicers(
            Marketplace.open(spark, source), slicers, "order_id", "order_status"
        )
        .groupBy("order_status")
        .agg(*measures.alias_measures(measures.orders))
        .select(
            "order_status",
            row_number_within_group(
                desc_nulls_first_order("orders", "order_status")
            ).alias("position"),
            "orders",
            percent("orders", group_total("orders")).alias("share_pct"),
            percent(undelivered_count, group_total(undelivered_count)).alias(
                "undelivered_share_pct"
            ),
        )
        .orderBy("position")
    )


def undelivered_orders(
    spark: SparkSession, source: Source, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return the count and share of undelivered orders per status, by descending count."""
    return (
        status_funnel(spark, source, slicers)
        .filter(col("undelivered_share_pct").isNotNull())
        .select(
            "order_status", "orders", col("undelivered_share_pct").alias("share_pct")
        )
    )


def late_cities(
    spark: SparkSession, source: Source, slicers: Slicers = NO_SLICERS, k: int = 10
) -> DataFrame:
    """Return the top ``k`` cities by late delivery count, with their late delivery rate."""
    columns = ("customer_city", "customer_state", "order_status", "is_late")
    city_metrics_df = (
        measures.group_by_city(
            apply_slicers(Marketplace.open(spark, source), slicers, *columns)
        )
        .agg(
            *measures.alias_measures(
                measures.delivered_orders, measures.late_orders, measures.late_pct
            )
        )
        .filter(col("late_orders") > 0)
    )
    return top_k(
        city_metrics_df, k, desc_nulls_first_order("late_orders", "city", "state")
    )
