"""Table profiling: row counts, data types, missing values and distributions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, hll_sketch_estimate

from stallbook.functions.orders import delivery_durations
from stallbook.functions.sketches import build_hll_sketch
from stallbook.operators import profiling
from stallbook.operators.profiling import Series
from stallbook.operators.reshape import build_aggregate_report, union_with_label
from stallbook.schemas import CORE_TABLES
from stallbook.session import map_concurrently
from stallbook.sources.marketplace import Marketplace, Source
from stallbook.sources.warehouse import Output, Warehouse

ID_COLUMNS = {
    "market_orders": ("order_id", "customer_id"),
    "customers": ("customer_id", "customer_unique_id"),
    "order_items": ("order_id", "product_id", "seller_id"),
    "order_payments": ("order_id",),
    "order_reviews": ("review_id", "order_id"),
}


def table_previews(
    spark: SparkSession,
    source: Source,
    tables: tuple[str, ...] = CORE_TABLES,
    n: int = 10,
) -> DataFrame:
    """Return up to ``n`` arbitrary rows from each table as JSON."""
    market = Marketplace.open(spark, source)
    previews = map_concurrently(
        spark, lambda name: profiling.preview(market.whole(name), n), tables
    )
    return union_with_label("table_name", previews)


def profile_tables(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Return the data type, table size and missing values for each column of the nine core tables.

    Also writes a ten-row preview of each table to the ``profile`` report.
    """
    market = Marketplace.open(spark, source)
    report = Warehouse.open(spark, output).report("profile")
    report.replace("previews", table_previews(spark, market))
    return column_profiles(spark, market)


def column_profiles(spark: SparkSession, market: Marketplace) -> DataFrame:
    """Build the ``profile_tables`` result, including stored columns not in the declared schema."""
    return profiling.profile_columns(map_concurrently(spark, market.whole, CORE_TABLES))


def describe_numeric(
    spark: SparkSession,
    source: Source,
    tables: tuple[str, ...] = ("order_items", "order_payments", "order_reviews"),
) -> DataFrame:
    """Compute summary statistics with exact quartiles for every numeric column of the tables."""
    market = Marketplace.open(spark, source)
    return profiling.describe_numeric_series(
        [
            series
            for name in tables
            for series in profiling.numeric_series(name, market[name])
        ]
    )


def describe_text(
    spark: SparkSession,
    source: Source,
    tables: tuple[str, ...] = ("market_orders", "customers"),
) -> DataFrame:
    """Compute the count, distinct count and mode of every column, treating values as strings."""
    market = Marketplace.open(spark, source)
    return profiling.describe_text_series(
        [
            series
            for name in tables
            for series in profiling.text_series(name, market[name])
        ]
    )


def approx_quartiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate quartiles of amounts and delivery durations (seconds), within 0.01% rank error."""
    market = Marketplace.open(spark, source)
    measures_by_table = {
        "order_items": {"price": col("price"), "freight_value": col("freight_value")},
        "order_payments": {"payment_value": col("payment_value")},
        "market_orders": delivery_durations(),
    }
    series = [
        Series({"measure": measure}, market[table], value)
        for table, measures in measures_by_table.items()
        for measure, value in measures.items()
    ]
    return profiling.approximate_percentiles(series, [25, 50, 75])


def approx_distinct_keys(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct counts of the id columns with HLL, in one scan without shuffling ids."""
    estimates = {
        table: build_aggregate_report(
            df,
            (
                {
                    "column_name": name,
                    "non_null": count(name),
                    "distinct_estimate": hll_sketch_estimate(build_hll_sketch(name)),
                }
                for name in ID_COLUMNS[table]
            ),
        )
        for table, df in Marketplace.open(spark, source).tables(ID_COLUMNS).items()
    }
    return union_with_label("table_name", estimates)
