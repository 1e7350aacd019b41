"""Detect duplicate rows and duplicate keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit

from stallbook.functions.orders import PERSON_ID_COL
from stallbook.operators.components import connected_components
from stallbook.operators.duplicates import (
    flag_all_duplicates,
    flag_duplicates_except_first,
    count_duplicate_rows,
)
from stallbook.operators.joins import lookup_join
from stallbook.operators.ranking import desc_nulls_first_order, top_k
from stallbook.operators.reshape import build_aggregate_report, union_with_label
from stallbook.operators.salting import hot_keys
from stallbook.sources.marketplace import Marketplace, Source

ALL_COLUMNS = "*"

# Column sets to check for duplicates in each table.
DUPLICATE_CHECK_COLUMNS = {
    "market_orders": (ALL_COLUMNS,),
    "order_items": (ALL_COLUMNS, "order_id", "order_id,order_item_id"),
    "customers": ("customer_unique_id",),
    "order_payments": ("order_id",),
    "sellers": (ALL_COLUMNS, "seller_id"),
    "order_reviews": (ALL_COLUMNS, "order_id"),
    "products": ("product_id",),
    "geolocations": (ALL_COLUMNS,),
}


def duplicate_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count duplicates in each table by full row and by key. Three identical rows count as 2."""
    market = Marketplace.open(spark, source)
    counts = {
        name: build_duplicate_report(
            market.whole(name) if ALL_COLUMNS in column_sets else market[name],
            *column_sets
        )
        for name, column_sets in DUPLICATE_CHECK_COLUMNS.items()
    }
    return union_with_label("table_name", counts)


def build_duplicate_report(df: DataFrame, *column_sets: str) -> DataFrame:
    """Count total and duplicate rows for each comma-separated column set (``*`` for all columns)."""
    return build_aggregate_report(
        df,
        (
            {
                "compared": column_set,
                "total_rows": count("*"),
                "surplus_rows": count_duplicate_rows(
                    df.columns if column_set == ALL_COLUMNS else column_set.split(",")
                ),
            }
            for column_set in column_sets
        ),
    )


def flag_multi_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return all review rows, flagging those whose order has more than one review row."""
    reviews = Marketplace.open(spark, source)["order_reviews"]
    return flag_all_duplicates(
        reviews.select("review_id", "order_id", "review_score"), ["order_id"]
    )


def flag_duplicate_geolocations(spark: SparkSession, source: Source) -> DataFrame:
    """Return all geolocation rows, flagging all but one in each group of identical rows."""
    return flag_duplicates_except_first(Marketplace.open(spark, source)["geolocations"])


def flag_duplicate_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return all product rows, flagging all but one row per product id."""
    return flag_duplicates_except_first(
        Marketplace.open(spark, source)["products"], ["product_id"]
    )


def repeat_customers(spark: SparkSession, source: Source, k: int = 20) -> DataFrame:
    """Return the top ``k`` unique customers by customer id count, among those with multiple ids."""
    multi_id_customers = (
        Marketplace.open(spark, source)["customers"]
        .groupBy(PERSON_ID_COL)
        .agg(count_distinct("customer_id").alias("customer_id_count"))
        .filter(col("customer_id_count") > 1)
    )
    return top_k(
        multi_id_customers,
        k,
        desc_nulls_first_order("customer_id_count", PERSON_ID_COL),
    )


def multi_payment_orders(spark: SparkSession, source: Source, k: int = 20) -> DataFrame:
    """Return the top ``k`` multi-payment orders by payment count, and the total of such orders."""
    payments = Marketplace.open(spark, source)["order_payments"]
    orders = _orders_with_multiple_rows(payments, "payment_count")
    return top_k(
        orders, k, desc_nulls_first_order("payment_count", "order_id")
    ).withColumn("orders_with_multiple_payments", orders.agg(count("*")).scalar())


def multi_review_orders(spark: SparkSession, source: Source, k: int = 20) -> DataFrame:
    """Return the top ``k`` orders by review count, among those with multiple review rows."""
    orders = _orders_with_multiple_rows(
        Marketplace.open(spark, source)["order_reviews"], "review_count"
    )
    return top_k(orders, k, desc_nulls_first_order("review_count", "order_id"))


def linked_review_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group orders into connected components, linked directly or transitively by shared review ids.

    ``group_id`` is the minimum order id in the component. Each review links its orders to its
    minimum order id, so a review shared by n orders produces n - 1 edges instead of all pairs.
    Each review is counted once, against that same order.
    """
    review_orders = (
        Marketplace.open(spark, source)["order_reviews"]
        .select("review_id", "order_id")
        .filter(col("order_id").isNotNull())
    )
    order_id_bounds = review_orders.groupBy("review_id").agg(
        F.min("order_id").alias("home"), F.max("order_id").alias("last")
    )
    shared_reviews = order_id_bounds.filter(col("home") != col("last"))
    components = connected_components(
        lookup_join(review_orders, shared_reviews, "review_id", "inner"),
        "order_id",
        "home",
    )

    orders = (
        review_orders.select("order_id", lit(0).alias("reviews"))
        .unionByName(
            order_id_bounds.select(
                col("home").alias("order_id"), lit(1).alias("reviews")
            )
        )
        .groupBy("order_id")
        .agg(F.sum("reviews").alias("reviews"))
        .join(components.withColumnRenamed("node", "order_id"), "order_id", "left")
        .withColumn("group_id", coalesce("root", "order_id"))
    )
    group_counts = orders.groupBy("group_id").agg(
        count("*").alias("group_orders"), F.sum("reviews").alias("group_reviews")
    )
    return lookup_join(
        orders, group_counts, "group_id", "inner", hot_keys(components, "root")
    ).select("order_id", "group_id", "group_orders", "group_reviews")


def _orders_with_multiple_rows(df: DataFrame, count_col: str) -> DataFrame:
    return (
        df.groupBy("order_id")
        .agg(count("*").alias(count_col))
        .filter(col(count_col) > 1)
    )
