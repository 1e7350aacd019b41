"""Units sold and revenue by product category.

Items with no matching product are excluded. Missing and untranslated categories are grouped
under null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from stallbook.functions.numbers import (
    cast_amount,
    coalesce_zero,
    rounded_percent,
    weighted_sum,
)
from stallbook.functions.orders import sequence_weighted_value
from stallbook.model.dimensions import CATEGORY_COL, product_categories
from stallbook.operators.ranking import (
    top_and_bottom_k,
    desc_nulls_first_order,
    ranked_shares,
)
from stallbook.sources.marketplace import Marketplace, Source


def category_sales(market: Marketplace) -> DataFrame:
    """Aggregate units and amounts by category, as the shared input for the rankings below."""
    amount_exprs = {
        "product_revenue": col("price"),
        "freight_revenue": col("freight_value"),
        "total_order_value": sequence_weighted_value(),
    }
    return (
        market["order_items"]
        .groupBy("product_id")
        .agg(
            count("*").alias("units_sold"),
            *(F.sum(expr).alias(name) for name, expr in amount_exprs.items()),
        )
        .join(product_categories(market), "product_id")
        .groupBy(CATEGORY_COL)
        .agg(
            weighted_sum("units_sold", "product_copies").alias("units_sold"),
            *(
                cast_amount(weighted_sum(name, "product_copies")).alias(name)
                for name in amount_exprs
            ),
        )
    )


def category_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return units, product revenue and freight revenue per category, highest total revenue first.

    Price and freight are summed separately, so an item with null freight still contributes its
    price.
    """
    revenue = category_sales(Marketplace.open(spark, source)).select(
        CATEGORY_COL,
        "units_sold",
        "product_revenue",
        "freight_revenue",
        cast_amount(col("product_revenue") + col("freight_revenue")).alias(
            "total_revenue"
        ),
    )
    return revenue.orderBy(*desc_nulls_first_order("total_revenue", CATEGORY_COL))


def category_revenue_extremes(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` categories by revenue."""
    return top_and_bottom_k(
        category_revenue(spark, source), k, "total_revenue", [CATEGORY_COL]
    )


def category_units_extremes(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` categories by units sold, with their share of all item rows."""
    market = Marketplace.open(spark, source)
    total_units = market["order_items"].agg(count("*")).scalar()
    category_units = category_sales(market).select(CATEGORY_COL, "units_sold")
    return top_and_bottom_k(category_units, k, "units_sold", [CATEGORY_COL]).withColumn(
        "pct_of_total", rounded_percent("units_sold", total_units)
    )


def weighted_category_revenue(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` non-null categories by order value.

    Freight is weighted by the item's sequence number.
    """
    category_values = (
        category_sales(Marketplace.open(spark, source))
        .filter(col(CATEGORY_COL).isNotNull())
        .select(
            CATEGORY_COL,
            cast_amount(coalesce_zero("total_order_value")).alias("total_order_value"),
        )
    )
    return top_and_bottom_k(category_values, k, "total_order_value", [CATEGORY_COL])


def category_concentration(spark: SparkSession, source: Source) -> DataFrame:
    """Rank categories by revenue, with each category's share and the cumulative share."""
    revenue = cast_amount(
        coalesce_zero("product_revenue") + coalesce_zero("freight_revenue")
    )
    sales = category_sales(Marketplace.open(spark, source))
    return ranked_shares(
        sales.select(CATEGORY_COL, revenue.alias("revenue")), CATEGORY_COL, "revenue"
    )
