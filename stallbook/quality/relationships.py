"""Referential integrity checks: orphan keys, join cardinality and incomplete orders."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from stallbook.functions.numbers import cast_amount, coalesce_zero
from stallbook.functions.orders import DELIVERED_AT_COL
from stallbook.model.orders import distinct_orders, payment_totals
from stallbook.operators import keys
from stallbook.operators.reshape import RowSpec, build_aggregate_report, union_all
from stallbook.sources.marketplace import Marketplace, Source


class Link(NamedTuple):
    """A relationship between two tables that share a join key."""

    table: str
    other: str
    key: str

    def reversed(self) -> "Link":
        """Return the link with its two tables swapped."""
        return Link(self.other, self.table, self.key)


ORDERS_ITEMS = Link("market_orders", "order_items", "order_id")
ORDERS_PAYMENTS = Link("market_orders", "order_payments", "order_id")
ORDERS_REVIEWS = Link("market_orders", "order_reviews", "order_id")
ITEMS_PRODUCTS = Link("order_items", "products", "product_id")
ITEMS_SELLERS = Link("order_items", "sellers", "seller_id")

RELATIONSHIPS = tuple(
    direction
    for link in (
        ORDERS_ITEMS,
        ORDERS_PAYMENTS,
        ORDERS_REVIEWS,
        ITEMS_PRODUCTS,
        ITEMS_SELLERS,
    )
    for direction in (link, link.reversed())
)


class JoinCheck(NamedTuple):
    """An outer join to check, the column to count, and the baseline table to compare against."""

    link: Link
    join_type: str
    counted: str
    before: str


JOIN_CHECKS = (
    JoinCheck(ORDERS_ITEMS, "left", "order_id", "market_orders"),
    JoinCheck(ITEMS_PRODUCTS, "left", "order_item_id", "order_items"),
    JoinCheck(ITEMS_SELLERS, "left", "order_item_id", "order_items"),
    JoinCheck(ITEMS_SELLERS, "left", "seller_id", "order_items"),
    JoinCheck(ITEMS_PRODUCTS.reversed(), "left", "product_id", "products"),
    JoinCheck(ORDERS_PAYMENTS, "right", "order_id", "market_orders"),
    JoinCheck(ITEMS_SELLERS.reversed(), "right", "seller_id", "sellers"),
    JoinCheck(ORDERS_REVIEWS, "right", "order_id", "order_reviews"),
)


def build_relationship_report(
    market: Marketplace, row_specs: Iterable[tuple[Link, RowSpec]]
) -> DataFrame:
    """Evaluate row specs of ``stallbook.operators.keys`` aggregates in one pass per join key."""
    specs_by_key: dict[str, list[tuple[Link, RowSpec]]] = {}
    for link, spec in row_specs:
        specs_by_key.setdefault(link.key, []).append((link, spec))

    def build_key_report(key: str, key_specs: list[tuple[Link, RowSpec]]) -> DataFrame:
        tables = market.tables(
            name for link, _ in key_specs for name in (link.table, link.other)
        )
        return build_aggregate_report(
            keys.key_counts(tables, key), (spec for _, spec in key_specs)
        )

    return union_all(
        build_key_report(key, key_specs) for key, key_specs in specs_by_key.items()
    )


def orphan_key_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct, shared and orphan keys for every relationship, in both directions.

    ``certain_orphan_keys`` treats a null key in the other table as a possible match.
    """

    def build_coverage_row(link: Link) -> RowSpec:
        return {
            "from_table": link.table,
            "to_table": link.other,
            "key_column": link.key,
            "from_keys": keys.distinct_keys(link.table),
            "to_keys": keys.distinct_keys(link.other),
            "shared_keys": keys.shared_keys(link.table, link.other),
            "orphan_keys": keys.orphan_keys(link.table, link.other),
            "certain_orphan_keys": keys.certain_orphan_keys(link.table, link.other),
        }

    return build_relationship_report(
        Marketplace.open(spark, source),
        ((link, build_coverage_row(link)) for link in RELATIONSHIPS),
    )


def join_cardinality_checks(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows and distinct values before and after eight outer joins of the data model.

    Cardinalities are derived from key counts instead of running the joins, so the check stays
    cheap even when a join would cause a row explosion.
    """
    market = Marketplace.open(spark, source)

    def count_distinct_values(check: JoinCheck, table: str) -> Column:
        if check.counted == check.link.key:
            return keys.distinct_keys(table)
        return market[table].agg(count_distinct(check.counted)).scalar()

    def build_cardinality_row(check: JoinCheck) -> RowSpec:
        preserved_table, other_table, _ = (
            check.link if check.join_type == "left" else check.link.reversed()
        )
        return {
            "left_table": check.link.table,
            "right_table": check.link.other,
            "counted_column": check.counted,
            "join_type": check.join_type,
            "rows_before": keys.row_count(check.before),
            "rows_after": keys.count_outer_join_rows(preserved_table, other_table),
            "distinct_before": count_distinct_values(check, check.before),
            "distinct_after": count_distinct_values(check, preserved_table),
        }

    return build_relationship_report(
        market, ((check.link, build_cardinality_row(check)) for check in JOIN_CHECKS)
    )


def incomplete_orders_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Count orders per status that are missing items, payments, reviews or a fulfilment step."""
    market = Marketplace.open(spark, source)
    child_tables = {
        "without_items": "order_items",
        "without_payments": "order_payments",
        "without_reviews": "order_reviews",
    }
    step_columns = {
        "not_approved": "order_approved_at",
        "not_shipped": "order_delivered_carrier_date",
        "not_received": DELIVERED_AT_COL,
    }
    missing_step_flags = (
        col(timestamp_col).isNull().alias(name)
        for name, timestamp_col in step_columns.items()
    )
    return (
        distinct_orders(market, "order_status", *missing_step_flags)
        .withColumnRenamed("order_id", keys.KEY_COLUMN)
        .join(
            keys.key_counts(market.tables(child_tables.values()), "order_id"),
            keys.KEY_COLUMN,
            "left",
        )
        .groupBy("order_status")
        .agg(
            count("*").alias("orders"),
            *(
                count_if(coalesce_zero(table) == 0).alias(name)
                for name, table in child_tables.items()
            ),
            *(count_if(name).alias(name) for name in step_columns),
        )
    )


def payment_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Return orders whose payments do not reconcile with their items, with the mismatch type.

    Orders with split payments that sum to the item total are excluded. Null amounts count as 0.
    """
    market = Marketplace.open(spark, source)
    billed_totals = (
        market["order_items"]
        .groupBy("order_id")
        .agg(
            F.sum(coalesce_zero("price") + coalesce_zero("freight_value")).alias(
                "billed"
            )
        )
    )
    item_total = cast_amount(coalesce_zero("billed"))
    payment_total = cast_amount(coalesce_zero("payment_total"))
    outcome = (
        when(col("billed").isNull(), "no_items")
        .when(col("payment_count").isNull(), "no_payment")
        .when(payment_total > item_total, "overpaid")
        .when(payment_total < item_total, "underpaid")
    )
    return (
        billed_totals.join(payment_totals(market), "order_id", "full")
        .select(
            "order_id",
            item_total.alias("item_total"),
            payment_total.alias("payment_total"),
            coalesce_zero("payment_count").alias("payment_count"),
            cast_amount(payment_total - item_total).alias("difference"),
            outcome.alias("outcome"),
        )
        .filter(col("outcome").isNotNull())
    )
