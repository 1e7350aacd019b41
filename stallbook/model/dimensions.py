"""The product and calendar dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    make_date,
    month,
    quarter,
    sequence,
    year,
)

from stallbook.functions import times
from stallbook.functions.orders import PURCHASED_AT_COL
from stallbook.operators.joins import join_small_lookup
from stallbook.sources.marketplace import Marketplace, Source

SOURCE_CATEGORY_COL = "product_category_name"
ENGLISH_CATEGORY_COL = "product_category_name_english"
CATEGORY_COL = "product_category"


def dim_products(spark: SparkSession, source: Source) -> DataFrame:
    """Return every product row with its English category name, or null if it has no translation."""
    market = Marketplace.open(spark, source)
    leading_columns = ["product_id", SOURCE_CATEGORY_COL, ENGLISH_CATEGORY_COL]
    translated = translate(market, market["products"])
    return translated.select(
        *leading_columns, *translated.drop(*leading_columns).columns
    )


def dim_date(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per day, covering the full years from the first purchase to the last."""
    day = col("calendar_date")
    return calendar_days(Marketplace.open(spark, source)).select(
        day,
        year(day).alias("year"),
        quarter(day).alias("quarter"),
        month(day).alias("month"),
        times.year_month(day).alias("year_month"),
        times.weekday_number(day).alias("weekday_number"),
        times.weekday_name(times.weekday_number(day)).alias("day_of_week"),
    )


def calendar_days(market: Marketplace) -> DataFrame:
    """Generate the ``calendar_date`` column of ``dim_date``."""
    start_date = times.period_start(F.min(PURCHASED_AT_COL), "year")
    end_date = make_date(year(times.date_of(F.max(PURCHASED_AT_COL))), lit(12), lit(31))
    return (
        market["market_orders"]
        .agg(sequence(start_date, end_date).alias("days"))
        .select(explode("days").alias("calendar_date"))
    )


def product_categories(market: Marketplace) -> DataFrame:
    """Return each product with its source category, ``product_category`` and ``product_copies``.

    If the raw data lists a product id under multiple categories, it gets one row per category.
    """
    products = (
        market["products"]
        .groupBy("product_id", SOURCE_CATEGORY_COL)
        .agg(count("*").alias("product_copies"))
    )
    return translate(market, products).withColumnRenamed(
        ENGLISH_CATEGORY_COL, CATEGORY_COL
    )


def translate(market: Marketplace, products: DataFrame) -> DataFrame:
    """Add the English name of each row's source category, or null if it has no translation."""
    translations = market["category_translation"].select(
        SOURCE_CATEGORY_COL, ENGLISH_CATEGORY_COL
    )
    return join_small_lookup(products, translations, SOURCE_CATEGORY_COL)
