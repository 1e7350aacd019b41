"""Customers, orders and revenue by state and city.

Names are matched exactly, and a null city or state forms its own group.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stallbook.functions.numbers import cast_amount, coalesce_zero, total, weighted_sum
from stallbook.model.orders import distinct_orders_with_counts, item_totals
from stallbook.model.persons import distinct_customers_with_counts
from stallbook.operators.ranking import desc_nulls_first_order, ranked_shares, top_k
from stallbook.sources.marketplace import Marketplace, Source


def customers_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Count all customer ids and those with at least one order per state, highest total first."""
    market = Marketplace.open(spark, source)
    customers_with_orders = market["market_orders"].select("customer_id").distinct()
    return (
        distinct_customers_with_counts(market, "customer_state")
        .join(
            customers_with_orders.withColumn("has_order", lit(True)),
            "customer_id",
            "left",
        )
        .groupBy(col("customer_state").alias("state"))
        .agg(
            count("*").alias("total_customers"),
            count("has_order").alias("customers_with_orders"),
        )
        .orderBy(*desc_nulls_first_order("total_customers", "state"))
    )


def city_sales(market: Marketplace) -> DataFrame:
    """Aggregate order count and revenue by city and state, excluding orders with no items.

    This is the shared input for the queries below.
    """
    return (
        distinct_orders_with_counts(market, "customer_id")
        .join(item_totals(market), "order_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            weighted_sum("item_total", "order_copies").alias("revenue"),
        )
        .join(
            distinct_customers_with_counts(market, "customer_city", "customer_state"),
            "customer_id",
        )
        .groupBy(
            col("customer_city").alias("city"), col("customer_state").alias("state")
        )
        .agg(
            F.sum("orders").alias("total_orders"),
            cast_amount(weighted_sum("revenue", "customer_copies")).alias(
                "total_revenue"
            ),
        )
    )


def top_cities(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` cities by order count. Cities are keyed by name and state."""
    cities = city_sales(Marketplace.open(spark, source))
    return top_k(cities, k, desc_nulls_first_order("total_orders", "city", "state"))


def top_states(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` states by order count, with their revenue."""
    states = _aggregate_state_sales(Marketplace.open(spark, source))
    return top_k(states, k, desc_nulls_first_order("total_orders", "state"))


def state_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank states by revenue, with share, cumulative share and a flag for shares under 1%."""
    revenue = _aggregate_state_sales(Marketplace.open(spark, source)).select(
        "state", cast_amount(coalesce_zero("total_revenue")).alias("revenue")
    )
    shares = ranked_shares(revenue, "state", "revenue")
    return shares.withColumn("under_one_pct", col("share_pct") < 1)


def _aggregate_state_sales(market: Marketplace) -> DataFrame:
    return (
        city_sales(market)
        .groupBy("state")
        .agg(
            F.sum("total_orders").alias("total_orders"),
            total("total_revenue").alias("total_revenue"),
        )
    )
