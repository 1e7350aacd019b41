"""Order-level facts.

Items, payments and reviews are independent child tables of orders, so joining any two of them
causes fan-out. Each is therefore aggregated to one row per order first. These aggregates and the
orders are all partitioned by ``order_id``, so joining them needs no further shuffle.
"""

import datetime
import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, col, count, lit

from stallbook.functions import orders as terms
from stallbook.functions.columns import ColumnOrName
from stallbook.functions.numbers import coalesce_zero, total
from stallbook.functions.orders import PERSON_ID_COL, PURCHASED_AT_COL
from stallbook.operators.joins import deduplicate_by_key, lookup_join
from stallbook.operators.salting import hot_keys, is_small_table
from stallbook.session import new_scratch_path, will_be_broadcast
from stallbook.sources.files import materialize
from stallbook.sources.marketplace import Marketplace

ORDER_FACTS_TABLE = "order_facts"
ORDER_FACT_COLUMNS = (
    "order_id",
    PERSON_ID_COL,
    "customer_city",
    "customer_state",
    "order_status",
    PURCHASED_AT_COL,
    "purchase_month",
    "delay_days",
    "is_late",
    "item_count",
    "item_total",
    "payment_total",
    "avg_review_score",
)


def distinct_orders(market: Marketplace, *columns: ColumnOrName) -> DataFrame:
    """Deduplicate orders by ``order_id``, keeping the given columns."""
    return deduplicate_by_key(market["market_orders"], "order_id", *columns)


def distinct_orders_with_counts(
    market: Marketplace, *columns: ColumnOrName
) -> DataFrame:
    """Return ``distinct_orders`` with each order's source row count as ``order_copies``."""
    return deduplicate_by_key(
        market["market_orders"], "order_id", *columns, count_as="order_copies"
    )


def item_totals(market: Marketplace) -> DataFrame:
    """Aggregate items per order: row count, revenue and count of rows with both amounts set."""
    return (
        market["order_items"]
        .groupBy("order_id")
        .agg(
            count("*").alias("item_count"),
            total(terms.item_revenue()).alias("item_total"),
            count(terms.item_revenue()).alias("valued_items"),
        )
    )


def payment_totals(market: Marketplace) -> DataFrame:
    """Aggregate payments per order: row count, total value and maximum installments."""
    return (
        market["order_payments"]
        .groupBy("order_id")
        .agg(
            count("*").alias("payment_count"),
            total("payment_value").alias("payment_total"),
            F.max("payment_installments").alias("most_installments"),
        )
    )


def review_totals(market: Marketplace) -> DataFrame:
    """Aggregate non-null review scores per order: count, sum, mean and minimum."""
    return (
        market["order_reviews"]
        .dropna(subset=["order_id", "review_score"])
        .groupBy("order_id")
        .agg(
            count("*").alias("scored_reviews"),
            F.sum("review_score").alias("score_sum"),
            avg("review_score").alias("avg_review_score"),
            F.min("review_score").alias("lowest_score"),
        )
    )


def join_customer_columns(
    market: Marketplace, orders_df: DataFrame, *columns: str
) -> DataFrame:
    """Left join the given customer columns onto orders. They are null for unmatched orders."""
    customers_df = deduplicate_by_key(market["customers"], "customer_id", *columns)
    hot_customer_ids = hot_keys(market["market_orders"], "customer_id")
    return lookup_join(orders_df, customers_df, "customer_id", hot=hot_customer_ids)


def order_facts(
    market: Marketplace,
    columns: Sequence[str] = ORDER_FACT_COLUMNS,
    months: Sequence[datetime.date] = (),
) -> DataFrame:
    """Return one row per order, with any of ``ORDER_FACT_COLUMNS`` and ``customer_id``.

    Only the tables needed for ``columns`` are read. ``months`` filters orders by purchase month.
    If the marketplace provides a precomputed ``order_facts`` table, that table is used instead.
    """
    precomputed_df = market.provided(ORDER_FACTS_TABLE)
    if precomputed_df is not None:
        month_filter = col("purchase_month").isin(*months) if months else lit(True)
        if "customer_id" in columns and "customer_id" not in precomputed_df.columns:
            precomputed_df = precomputed_df.join(
                distinct_orders(market, "customer_id"), "order_id", "left"
            )
        return precomputed_df.filter(month_filter).select(*columns)

    orders_df = market["market_orders"]
    if months:
        orders_df = orders_df.filter(is_purchased_in_months(months))
    order_cols = [
        build_expr().alias(name)
        for name, build_expr in _ORDER_COLUMN_EXPRS.items()
        if name in columns
    ]
    facts_df = deduplicate_by_key(orders_df, "order_id", "customer_id", *order_cols)
    for child_table, (aggregate_fn, output_cols) in _CHILD_TABLE_AGGREGATES.items():
        if not output_cols.isdisjoint(columns):
            filtered_market = (
                prefilter_child_table(market, child_table, orders_df)
                if months
                else market
            )
            facts_df = facts_df.join(aggregate_fn(filtered_market), "order_id", "left")
    if customer_cols := [name for name in columns if name in _CUSTOMER_COLUMNS]:
        facts_df = join_customer_columns(market, facts_df, *customer_cols)
    if "item_count" in columns:
        facts_df = facts_df.withColumn("item_count", coalesce_zero("item_count"))
    return facts_df.select(*columns)


def prefilter_child_table(
    market: Marketplace, child_table: str, orders_df: DataFrame
) -> Marketplace:
    """Return the marketplace with ``child_table`` semi-joined to ``orders_df`` where worthwhile.

    The order ids are materialized so that their size is known. If Spark can broadcast them, rows of
    other orders are dropped in the scan stage. If not, or if the child table is small, it is faster
    to aggregate the whole table, and the marketplace is returned unchanged.
    """
    if is_small_table(market[child_table]):
        return market
    order_ids_df = materialize(
        orders_df.select("order_id").distinct(),
        new_scratch_path(orders_df.sparkSession),
    )
    if not will_be_broadcast(order_ids_df):
        return market
    return market.with_tables(
        **{child_table: market[child_table].join(order_ids_df, "order_id", "left_semi")}
    )


def is_purchased_in_months(months: Sequence[datetime.date]) -> Column:
    """Match purchases in any of ``months``, using timestamp ranges to allow predicate pushdown."""
    purchased_at = col(PURCHASED_AT_COL)
    range_predicates = (
        (purchased_at >= lit(month).cast("timestamp_ntz"))
        & (purchased_at < add_months(lit(month), 1).cast("timestamp_ntz"))
        for month in months
    )
    return reduce(operator.or_, range_predicates, lit(False))


_ORDER_COLUMN_EXPRS = {
    "order_status": lambda: col("order_status"),
    PURCHASED_AT_COL: lambda: col(PURCHASED_AT_COL),
    "purchase_month": terms.purchase_month,
    "delay_days": terms.delay_days,
    "is_late": terms.is_late,
}

_CUSTOMER_COLUMNS = (PERSON_ID_COL, "customer_city", "customer_state")

_CHILD_TABLE_AGGREGATES = {
    "order_items": (item_totals, {"item_count", "item_total"}),
    "order_payments": (payment_totals, {"payment_total"}),
    "order_reviews": (review_totals, {"avg_review_score"}),
}
