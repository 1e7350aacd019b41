"""Item-level facts. Rows are not filtered or deduplicated, so duplicates fan out in joins."""

from pyspark.sql import DataFrame, SparkSession

from stallbook.functions.numbers import cast_amount
from stallbook.functions.orders import sequence_weighted_value
from stallbook.model.dimensions import (
    ENGLISH_CATEGORY_COL,
    SOURCE_CATEGORY_COL,
    dim_products,
)
from stallbook.operators.joins import skew_safe_left_join
from stallbook.operators.salting import hot_keys
from stallbook.schemas import SCHEMAS
from stallbook.sources.marketplace import Marketplace, Source

ITEM_FACT_COLUMNS = (
    *SCHEMAS["order_items"].names,
    SOURCE_CATEGORY_COL,
    ENGLISH_CATEGORY_COL,
)


def fact_order_items(spark: SparkSession, source: Source) -> DataFrame:
    """Return every item with both category names, keeping items that have no matching product."""
    market = Marketplace.open(spark, source)
    categories = dim_products(spark, market).select(
        "product_id", SOURCE_CATEGORY_COL, ENGLISH_CATEGORY_COL
    )
    return skew_safe_left_join(market["order_items"], categories, "product_id").select(
        *ITEM_FACT_COLUMNS
    )


def items_with_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Build the wide table for exploratory analysis, with one row per item and order review.

    Items without a review appear once. ``total_order_value`` multiplies only the freight by
    the item's sequence number within its order.
    """
    market = Marketplace.open(spark, source)
    review_scores = market["order_reviews"].select("order_id", "review_score")
    items = fact_order_items(spark, market)
    hot_order_ids = hot_keys(market["order_items"], "order_id")
    return skew_safe_left_join(items, review_scores, "order_id", hot_order_ids).select(
        *ITEM_FACT_COLUMNS,
        cast_amount(sequence_weighted_value()).alias("total_order_value"),
        "review_score"
    )
