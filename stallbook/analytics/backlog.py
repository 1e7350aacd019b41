"""Daily order backlog by fulfilment stage."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    sequence,
    unix_date,
    when,
)

from stallbook.functions import orders as terms
from stallbook.functions.numbers import ratio
from stallbook.functions.times import date_of
from stallbook.sources.marketplace import Marketplace, Source

BACKLOG_COUNT_COLUMNS = (
    "open_orders",
    "awaiting_approval",
    "awaiting_carrier",
    "in_transit",
    "overdue_orders",
)
MILESTONE_COLUMNS = {
    "bought": terms.PURCHASED_AT_COL,
    "approved": "order_approved_at",
    "shipped": "order_delivered_carrier_date",
    "delivered": terms.DELIVERED_AT_COL,
    "due": terms.ESTIMATED_DELIVERY_COL,
}


def fulfilment_backlog(spark: SparkSession, source: Source) -> DataFrame:
    """Return daily open order counts by stage, with the overdue count and mean age in days.

    Dates range from the first purchase to the last. Canceled orders and delivered orders with no
    delivery timestamp are excluded because their close date is unknown. An open order is counted
    in the furthest stage it has reached, and is overdue on and after its estimated delivery date.

    To avoid exploding each order into one row per open day, an order emits deltas on at most five
    milestone dates, and the daily counts are the running totals of those deltas.
    """
    status = col("order_status")
    is_missing_delivery_time = status.eqNullSafe(terms.DELIVERED) & isnull(
        terms.DELIVERED_AT_COL
    )
    orders = (
        Marketplace.open(spark, source)["market_orders"]
        .filter(
            ~status.eqNullSafe(terms.STATUS_CANCELED)
            & ~is_missing_delivery_time
            & isnotnull(terms.PURCHASED_AT_COL)
        )
        .select(
            "order_id",
            *(
                unix_date(date_of(ts_col)).alias(name)
                for name, ts_col in MILESTONE_COLUMNS.items()
            ),
        )
        .distinct()
    )
    day = col("day")
    current = _backlog_contributions(day)
    previous = _backlog_contributions(day - 1)
    daily_deltas = (
        orders.withColumn(
            "day", explode(array_distinct(array_compact(array(*MILESTONE_COLUMNS))))
        )
        .groupBy(day)
        .agg(
            F.max(when(day == col("bought"), day)).alias("bought"),
            *(F.sum(current[name] - previous[name]).alias(name) for name in current),
        )
    )
    day_window = Window.orderBy(day)
    global_window = Window.partitionBy()
    last_purchase_day = F.max("bought").over(global_window)
    running_totals = daily_deltas.select(
        day,
        least(lead(day).over(day_window) - 1, last_purchase_day).alias("until"),
        day.between(F.min("bought").over(global_window), last_purchase_day).alias(
            "is_shown"
        ),
        *(F.sum(name).over(day_window).alias(name) for name in current),
    )
    daily_backlog = running_totals.filter("is_shown").withColumn(
        "day", explode(sequence(day, "until"))
    )
    avg_age = ratio(day * col("open_orders") - col("purchase_days"), "open_orders")
    return daily_backlog.select(
        date_from_unix_date(day).alias("calendar_date"),
        *BACKLOG_COUNT_COLUMNS,
        avg_age.alias("avg_age_days"),
    )


def _backlog_contributions(day: Column) -> dict[str, Column]:
    """Return an order's end-of-day contribution to each backlog count and to ``purchase_days``."""
    reached = {
        milestone: coalesce(col(milestone) <= day, lit(False))
        for milestone in MILESTONE_COLUMNS
    }
    is_open = reached["bought"] & ~reached["delivered"]
    is_unshipped = is_open & ~reached["shipped"]
    stage_flags = (
        is_unshipped & ~reached["approved"],
        is_unshipped & reached["approved"],
        is_open & reached["shipped"],
    )
    indicators = (
        flag.cast("int") for flag in (is_open, *stage_flags, is_open & reached["due"])
    )
    return dict(
        zip(BACKLOG_COUNT_COLUMNS, indicators),
        purchase_days=when(is_open, col("bought")).otherwise(0),
    )
