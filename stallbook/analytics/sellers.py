"""Seller analytics: top-seller rankings and a scorecard covering all sellers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from stallbook.functions.numbers import cast_amount, coalesce_zero, ratio, rounded_mean
from stallbook.functions.orders import is_delivered, is_late, item_revenue
from stallbook.model.orders import distinct_orders, review_totals
from stallbook.operators.joins import deduplicate_by_key, lookup_join
from stallbook.operators.ordering import with_descending_rank
from stallbook.operators.ranking import desc_nulls_first_order, top_k
from stallbook.operators.salting import hot_keys
from stallbook.sources.marketplace import Marketplace, Source

SELLER_COLUMNS = ("seller_id", "seller_city", "seller_state")


def aggregate_seller_sales(market: Marketplace) -> DataFrame:
    """Aggregate orders, items and amounts for each seller in the sellers table that has a sale.

    This is the base aggregate for the top-seller queries.
    """
    seller_row_count = col("seller_copies")
    amount_exprs = {
        "total_sales": col("price"),
        "total_freight": col("freight_value"),
        "total_revenue": item_revenue(),
    }
    return (
        market["order_items"]
        .groupBy("seller_id")
        .agg(
            count_distinct("order_id").alias("total_orders"),
            count("*").alias("total_items"),
            rounded_mean(F.sum("price"), count("price")).alias("avg_item_price"),
            *(F.sum(expr).alias(name) for name, expr in amount_exprs.items()),
        )
        .join(
            deduplicate_by_key(
                market["sellers"], *SELLER_COLUMNS, count_as="seller_copies"
            ),
            "seller_id",
        )
        .select(
            *SELLER_COLUMNS,
            "total_orders",
            (col("total_items") * seller_row_count).alias("total_items"),
            *(
                cast_amount(col(name) * seller_row_count).alias(name)
                for name in amount_exprs
            ),
            "avg_item_price",
        )
    )


def top_sellers_by_sales(spark: SparkSession, source: Source, k: int = 10) -> DataFrame:
    """Return the top ``k`` sellers by sales, excluding freight."""
    sellers_df = aggregate_seller_sales(Marketplace.open(spark, source)).drop(
        "total_revenue"
    )
    return top_k(sellers_df, k, desc_nulls_first_order("total_sales", "seller_id"))


def top_sellers_by_orders(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top ``k`` sellers by distinct order count, with revenue including freight."""
    sellers_df = aggregate_seller_sales(Marketplace.open(spark, source))
    sort_order = desc_nulls_first_order("total_orders", "seller_id")
    return top_k(
        sellers_df.select(*SELLER_COLUMNS, "total_orders", "total_revenue"),
        k,
        sort_order,
    )


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Return sales, sales rank, delivery performance and review score for every seller.

    Sellers without sales are included. Duplicate seller and order rows count once. An order
    with multiple sellers counts for each, and its reviews count once per seller regardless of
    how many items that seller has in the order.
    """
    market = Marketplace.open(spark, source)
    sales_df = (
        market["order_items"]
        .groupBy("seller_id")
        .agg(F.sum("price").alias("total_sales"))
    )
    sellers_df = (
        deduplicate_by_key(market["sellers"], "seller_id", "seller_state")
        .join(sales_df, "seller_id", "left")
        .withColumn("total_sales", cast_amount(coalesce_zero("total_sales")))
    )
    return (
        with_descending_rank(sellers_df, "total_sales", "sales_rank")
        .join(_seller_service_metrics(market), "seller_id", "left")
        .select(
            "seller_id",
            "seller_state",
            coalesce_zero("total_orders").alias("total_orders"),
            "total_sales",
            coalesce_zero("delivered_orders").alias("delivered_orders"),
            coalesce_zero("late_orders").alias("late_orders"),
            "avg_review_score",
            "sales_rank",
        )
    )


def _seller_service_metrics(market: Marketplace) -> DataFrame:
    order_metrics_df = distinct_orders(
        market,
        is_delivered().alias("delivered"),
        (is_delivered() & is_late()).alias("late"),
    ).join(review_totals(market), "order_id", "full")
    seller_orders_df = market["order_items"].select("seller_id", "order_id").distinct()
    return (
        lookup_join(
            seller_orders_df,
            order_metrics_df,
            "order_id",
            hot=hot_keys(market["order_items"], "order_id"),
        )
        .groupBy("seller_id")
        .agg(
            count("*").alias("total_orders"),
            count_if("delivered").alias("delivered_orders"),
            count_if("late").alias("late_orders"),
            ratio(F.sum("score_sum"), F.sum("scored_reviews")).alias(
                "avg_review_score"
            ),
        )
    )
