"""Seasonality analysis: orders and revenue by hour, weekday, month, quarter and season.

Orders with a null purchase timestamp form a null group, which is sorted last.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, hour, lit, month, year

from stallbook.functions.numbers import (
    cast_amount,
    rounded_mean,
    rounded_percent,
    total,
    weighted_sum,
)
from stallbook.functions.orders import PURCHASED_AT_COL, purchase_date, purchase_month
from stallbook.functions.times import weekday_name, weekday_number
from stallbook.model.orders import (
    distinct_orders_with_counts,
    distinct_orders,
    item_totals,
)
from stallbook.operators.ranking import group_total, asc_nulls_last_order
from stallbook.sources.marketplace import Marketplace, Source


def orders_by_hour(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct order count and percentage of total per hour of the day."""
    return _order_distribution(
        Marketplace.open(spark, source), "hour_of_day", hour(PURCHASED_AT_COL)
    )


def orders_by_weekday(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct order count and percentage of total per weekday, Sunday first."""
    market = Marketplace.open(spark, source)
    distribution_df = _order_distribution(
        market, "day_of_week", weekday_number(purchase_date())
    )
    return distribution_df.withColumn("day_of_week", weekday_name("day_of_week"))


def month_sales(market: Marketplace) -> DataFrame:
    """Aggregate order count and revenue by purchase month, for orders that have items.

    This is the base aggregate for the monthly, quarterly and seasonal queries.
    """
    return (
        distinct_orders_with_counts(market, purchase_month().alias("month"))
        .join(item_totals(market), "order_id")
        .groupBy("month")
        .agg(
            count("*").alias("orders"),
            cast_amount(weighted_sum("item_total", "order_copies")).alias(
                "total_revenue"
            ),
            weighted_sum("valued_items", "order_copies").alias("valued_items"),
        )
    )


def monthly_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count and item revenue per calendar month, with year and month number."""
    return (
        month_sales(Marketplace.open(spark, source))
        .select(
            "month",
            year("month").alias("year"),
            month("month").alias("month_number"),
            col("orders").alias("orders_count"),
            "total_revenue",
        )
        .orderBy(*asc_nulls_last_order("month"))
    )


def quarterly_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count and item revenue per year and quarter (``Q1`` to ``Q4``)."""
    quarter = concat(lit("Q"), F.quarter("month").cast("string"))
    return (
        month_sales(Marketplace.open(spark, source))
        .groupBy(year("month").alias("year"), quarter.alias("quarter"))
        .agg(
            F.sum("orders").alias("orders"),
            total("total_revenue").alias("total_revenue"),
        )
        .orderBy(*asc_nulls_last_order("year", "quarter"))
    )


def seasonal_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count and revenue per month of the year, aggregated across all years.

    ``avg_order_value`` is the mean per item, not per order.
    """
    avg_item_value = rounded_mean(
        F.sum("total_revenue"), F.sum("valued_items"), precision=20
    )
    return (
        month_sales(Marketplace.open(spark, source))
        .groupBy(month("month").alias("month"))
        .agg(
            F.sum("orders").alias("orders"),
            total("total_revenue").alias("total_revenue"),
            avg_item_value.alias("avg_order_value"),
        )
        .orderBy(*asc_nulls_last_order("month"))
    )


def _order_distribution(
    market: Marketplace, col_name: str, group_expr: Column
) -> DataFrame:
    return (
        distinct_orders(market, group_expr.alias(col_name))
        .groupBy(col_name)
        .agg(count("*").alias("orders_count"))
        .withColumn(
            "pct_of_total", rounded_percent("orders_count", group_total("orders_count"))
        )
        .orderBy(*asc_nulls_last_order(col_name))
    )
