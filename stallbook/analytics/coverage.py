"""Seller coverage by state: customer demand compared with in-state supply."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_distinct, isnotnull, when

from stallbook.functions.numbers import percent, sum_or_zero
from stallbook.functions.orders import item_revenue
from stallbook.model.orders import order_facts
from stallbook.operators.joins import lookup_join
from stallbook.operators.reshape import unpivot_rows
from stallbook.sources.marketplace import Marketplace, Source


def seller_coverage_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return seller counts, customer spend, seller revenue and in-state revenue per state.

    Every state with a customer or seller gets a row. Revenue includes only items with a matching
    order, and a seller is active if it has at least one such item. ``local_pct`` is the share of a
    state's customer spend that goes to sellers in the same state.
    """
    market = Marketplace.open(spark, source)
    order_states = order_facts(market, ("order_id", "customer_state"))
    seller_sales = (
        lookup_join(market["order_items"], order_states, "order_id", "inner")
        .groupBy("seller_id", "customer_state")
        .agg(sum_or_zero(item_revenue()).alias("revenue"))
        .join(
            market["sellers"].select("seller_id", "seller_state").distinct(),
            "seller_id",
            "full",
        )
    )
    revenue = col("revenue")
    is_local = col("seller_state") == col("customer_state")
    seller_id = col("seller_id")
    row_specs = (
        {
            "state": col("customer_state"),
            "seller_id": None,
            "bought": revenue,
            "sold": None,
        },
        {
            "state": col("seller_state"),
            "seller_id": seller_id,
            "bought": None,
            "sold": revenue,
        },
    )
    active_seller_id = when(isnotnull("sold"), seller_id)
    customer_states = market["customers"].select(col("customer_state").alias("state"))
    return (
        unpivot_rows(
            seller_sales.withColumn("is_local", is_local), row_specs, keep=["is_local"]
        )
        .unionByName(customer_states, allowMissingColumns=True)
        .filter(col("state").isNotNull())
        .groupBy("state")
        .agg(
            count_distinct("seller_id").alias("sellers"),
            count_distinct(active_seller_id).alias("active_sellers"),
            sum_or_zero("bought").alias("bought_revenue"),
            sum_or_zero("sold").alias("sold_revenue"),
            sum_or_zero(when(col("is_local"), col("sold"))).alias("local_revenue"),
        )
        .withColumn("local_pct", percent("local_revenue", "bought_revenue"))
    )
