"""Shared row-level business definitions for orders, items and reviews."""

from pyspark.sql import Column
from pyspark.sql.functions import col

from stallbook.functions import times

PURCHASED_AT_COL = "order_purchase_timestamp"
DELIVERED_AT_COL = "order_delivered_customer_date"
ESTIMATED_DELIVERY_COL = "order_estimated_delivery_date"

# Each order has its own customer record; this key links the records of the same person.
PERSON_ID_COL = "customer_unique_id"

DELIVERED = "delivered"
STATUS_CANCELED = "canceled"

MAX_NEGATIVE_SCORE = 3


def is_delivered() -> Column:
    """Return whether the status is exactly ``delivered``, or null if the status is null."""
    return col("order_status") == DELIVERED


def is_late() -> Column:
    """Return whether delivery was any time after the estimate, or null if either is null."""
    return col(DELIVERED_AT_COL) > col(ESTIMATED_DELIVERY_COL)


def purchase_date() -> Column:
    """Return the purchase date."""
    return times.date_of(PURCHASED_AT_COL)


def purchase_month() -> Column:
    """Return the first day of the purchase month."""
    return times.month_start(PURCHASED_AT_COL)


def delay_days() -> Column:
    """Return the days from estimated to actual delivery, truncated toward zero."""
    return times.whole_days_between(ESTIMATED_DELIVERY_COL, DELIVERED_AT_COL)


def floored_delay_days() -> Column:
    """Return the days from estimated to actual delivery, rounded down."""
    return times.floored_days_between(ESTIMATED_DELIVERY_COL, DELIVERED_AT_COL)


def delivery_days() -> Column:
    """Return the days from purchase to delivery, truncated toward zero."""
    return times.whole_days_between(PURCHASED_AT_COL, DELIVERED_AT_COL)


def delivery_durations() -> dict[str, Column]:
    """Return the delivery delay and purchase-to-delivery time in seconds, keyed by measure name."""
    return {
        "delivery_delay": times.seconds_between(
            ESTIMATED_DELIVERY_COL, DELIVERED_AT_COL
        ),
        "purchase_to_delivery": times.seconds_between(
            PURCHASED_AT_COL, DELIVERED_AT_COL
        ),
    }


def item_revenue() -> Column:
    """Return price plus freight, or null if either is null."""
    return col("price") + col("freight_value")


def sequence_weighted_value() -> Column:
    """Return price plus freight, with freight multiplied by the item's sequence number."""
    return col("price") + col("freight_value") * col("order_item_id")


def is_negative_review() -> Column:
    """Return whether the review score is 3 or below, or null if the score is null."""
    return col("review_score") <= MAX_NEGATIVE_SCORE
