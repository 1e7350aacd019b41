"""Apply order updates incrementally, rewriting only the affected month partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, lit, max_by, struct, when

from stallbook.dashboard import measures
from stallbook.functions.orders import purchase_month
from stallbook.model.orders import (
    is_purchased_in_months,
    prefilter_child_table,
    order_facts,
)
from stallbook.operators.joins import lookup_join
from stallbook.operators.salting import hot_keys
from stallbook.schemas import BIGINT, ORDER_COLUMNS, TIMESTAMP
from stallbook.session import cached
from stallbook.sources.marketplace import Marketplace, Source
from stallbook.sources.partitioned_table import (
    PartitionedTable,
    get_distinct_partitions,
)
from stallbook.sources.warehouse import Output, Warehouse

# Versions of an order are compared by these columns; the greatest is the latest.
VERSION_COLUMNS = ("changed_at", "update_id")


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest version of each order, regardless of arrival order or duplicates."""
    latest = max_by(
        struct(*ORDER_COLUMNS[1:], *VERSION_COLUMNS), struct(*VERSION_COLUMNS)
    )
    return (
        updates.groupBy("order_id")
        .agg(latest.alias("newest"))
        .select("order_id", "newest.*")
    )


def upsert_order_updates(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Upsert ``order_updates`` into ``staging/current_orders`` and return the table.

    The first run initializes the table from ``market_orders``. ``merge_action`` records whether an
    order was ``kept``, ``updated`` or ``inserted``. Each row stores its version, so updates can be
    batched arbitrarily, arrive out of order or be replayed.
    """
    market = Marketplace.open(spark, source)
    folder = Warehouse.open(spark, output).path("staging")
    table = PartitionedTable(spark, folder, "current_orders", "purchase_month")
    if not table.exists():
        initial_columns = {
            "changed_at": lit(None).cast(TIMESTAMP),
            "update_id": lit(None).cast(BIGINT),
            "merge_action": lit("kept"),
            "purchase_month": purchase_month(),
        }
        orders = market["market_orders"].select(*ORDER_COLUMNS).distinct()
        table.create(orders.withColumns(initial_columns))
    merge_updates(table, market["order_updates"])
    return table.read().select(*ORDER_COLUMNS, "merge_action")


def merge_updates(table: PartitionedTable, updates: DataFrame) -> None:
    """Apply the updates that are newer than the stored rows.

    Looking up the stored versions scans a few narrow columns of the whole table. Only the month
    partitions that a changed order was in or moves to are fully read and rewritten.
    """
    latest = get_latest_updates(updates)
    stored = table.read().select(
        "order_id",
        struct(*VERSION_COLUMNS).alias("stored_version"),
        col("merge_action").alias("stored_action"),
        col("purchase_month").alias("stored_month"),
    )
    is_new = col("stored_action").isNull()
    was_inserted = is_new | (col("stored_action") == "inserted")
    changes = (
        latest.join(stored.join(latest, "order_id", "left_semi"), "order_id", "left")
        .filter(is_new | (struct(*VERSION_COLUMNS) > col("stored_version")))
        .select(
            *ORDER_COLUMNS,
            *VERSION_COLUMNS,
            when(was_inserted, "inserted").otherwise("updated").alias("merge_action"),
            purchase_month().alias("purchase_month"),
            when(is_new, purchase_month())
            .otherwise(col("stored_month"))
            .alias("old_month"),
        )
    )
    with cached(changes):
        old_and_new_months = explode(array("old_month", "purchase_month")).alias(
            "month"
        )
        months = get_distinct_partitions(changes.select(old_and_new_months), "month")
        unchanged = table.read(months).join(changes, "order_id", "left_anti")
        table.replace(months, unchanged.unionByName(changes.drop("old_month")))


def refresh_changed_months(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Incrementally refresh ``analytics/monthly_summary`` from ``order_updates``.

    The first run initializes the summary from ``market_orders``; ``order_updates`` must contain all
    changes since then. Only the old and new months of updated orders are recomputed, and they are
    flagged as ``refreshed``. Of those, only months whose row changed are rewritten. The result is
    equivalent to a full rebuild.
    """
    market = Marketplace.open(spark, source)
    orders = market["market_orders"].select(*ORDER_COLUMNS)
    folder = Warehouse.open(spark, output).path("analytics")
    table = PartitionedTable(spark, folder, "monthly_summary", "month")
    if table.exists():
        # An order may have since moved out of the month that a previous run assigned it to.
        previously_refreshed = get_distinct_partitions(
            table.read().filter("refreshed"), "month"
        )
    else:
        previously_refreshed = set()
        table.create(
            _monthly_summary(market, orders).withColumn("refreshed", lit(False))
        )

    latest = get_latest_updates(market["order_updates"]).select(*ORDER_COLUMNS)
    hot_orders = hot_keys(orders, "order_id")
    versions = lookup_join(
        orders, latest, "order_id", "left_semi", hot_orders
    ).unionByName(latest)
    changed_months = get_distinct_partitions(
        versions.select(purchase_month().alias("month")), "month"
    ) - {None}
    if months := sorted(changed_months | previously_refreshed):
        unchanged = lookup_join(
            orders.filter(is_purchased_in_months(months)),
            latest,
            "order_id",
            "left_anti",
            hot_orders,
        )
        current_orders = unchanged.unionByName(
            latest.filter(is_purchased_in_months(months))
        )
        summary = _monthly_summary(
            prefilter_child_table(market, "order_payments", current_orders),
            current_orders,
        )
        summary = summary.withColumn(
            "refreshed", col("month").isin(sorted(changed_months))
        )
        with cached(summary):
            # Safe to collect: each side has at most one row per month.
            diff_rows = set(summary.collect()) ^ set(table.read(months).collect())
            stale_months = sorted({row.month for row in diff_rows})
            table.replace(stale_months, summary.filter(col("month").isin(stale_months)))
    return table.read()


def _monthly_summary(market: Marketplace, orders: DataFrame) -> DataFrame:
    tables = Marketplace.from_tables(
        market_orders=orders, order_payments=market["order_payments"]
    )
    return (
        order_facts(
            tables, ("order_id", "purchase_month", "order_status", "payment_total")
        )
        .filter(col("purchase_month").isNotNull())
        .groupBy(col("purchase_month").alias("month"))
        .agg(
            *measures.alias_measures(
                measures.orders, measures.delivered_orders, measures.sales
            )
        )
    )
