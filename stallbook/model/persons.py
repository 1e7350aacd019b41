"""Customer-level and person-level aggregates of orders.

A ``customer_id`` is usually issued per order, while ``customer_unique_id`` identifies the person.
Orders can still be heavily skewed toward one id, so they are aggregated per ``customer_id``
before the join with the customers table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    struct,
)

from stallbook.functions.orders import PERSON_ID_COL, PURCHASED_AT_COL, purchase_month
from stallbook.operators.joins import deduplicate_by_key
from stallbook.sources.marketplace import Marketplace


def distinct_customers_with_counts(market: Marketplace, *columns: str) -> DataFrame:
    """Deduplicate customers by id, keeping ``columns`` and a ``customer_copies`` row count."""
    return deduplicate_by_key(
        market["customers"], "customer_id", *columns, count_as="customer_copies"
    )


def customer_order_counts(market: Marketplace) -> DataFrame:
    """Return each customer id with its person id and distinct ``orders`` count (null if none)."""
    order_counts_df = (
        market["market_orders"]
        .groupBy("customer_id")
        .agg(count_distinct("order_id").alias("orders"))
    )
    return distinct_customers_with_counts(market, PERSON_ID_COL).join(
        order_counts_df, "customer_id", "left"
    )


def person_purchase_months(market: Marketplace) -> DataFrame:
    """Return one row per person and ``purchase_month``, with the first month as ``cohort_month``.

    The collected sets hold calendar months, so they stay small regardless of order volume.
    """
    customer_months_df = (
        market["market_orders"]
        .filter(col(PURCHASED_AT_COL).isNotNull())
        .groupBy("customer_id")
        .agg(collect_set(purchase_month()).alias("months"))
    )
    return (
        distinct_customers_with_counts(market, PERSON_ID_COL)
        .filter(col(PERSON_ID_COL).isNotNull())
        .join(customer_months_df, "customer_id")
        .select(PERSON_ID_COL, explode("months").alias("month"))
        .groupBy(PERSON_ID_COL)
        .agg(collect_set("month").alias("months"), F.min("month").alias("cohort_month"))
        .select(
            PERSON_ID_COL, "cohort_month", explode("months").alias("purchase_month")
        )
    )


def first_order_per_person(orders_df: DataFrame, *columns: str) -> DataFrame:
    """Return each person's ``orders`` count and their first order's timestamp, id and ``columns``.

    ``orders_df`` must have one row per order. Orders are sorted by purchase timestamp with nulls
    last, and ties are broken by the smallest ``order_id``.
    """
    is_undated = col(PURCHASED_AT_COL).isNull().alias("undated")
    return (
        orders_df.filter(col(PERSON_ID_COL).isNotNull())
        .groupBy(PERSON_ID_COL)
        .agg(
            count("*").alias("orders"),
            F.min(struct(is_undated, PURCHASED_AT_COL, "order_id", *columns)).alias(
                "first"
            ),
        )
        .select(PERSON_ID_COL, "orders", "first.*")
        .drop("undated")
    )
