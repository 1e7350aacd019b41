"""Delivery performance: delay relative to the estimate, and time from purchase to delivery.

Two day-count conventions are used. The reports truncate toward zero and treat any positive delay
as late. The histogram, the box plot and ``on_time_deliveries`` floor to whole days, so a delay
under 24 hours counts as on time.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    percentile,
    regexp_replace,
    when,
)

from stallbook.functions import orders as terms
from stallbook.functions.numbers import (
    rounded_mean,
    rounded_percent,
    weighted_count,
    weighted_sum,
)
from stallbook.functions.orders import (
    DELIVERED_AT_COL,
    ESTIMATED_DELIVERY_COL,
    PURCHASED_AT_COL,
)
from stallbook.functions.times import whole_seconds_between
from stallbook.model.persons import distinct_customers_with_counts
from stallbook.operators.distributions import box_stats, histogram
from stallbook.operators.joins import deduplicate_by_key, lookup_join
from stallbook.operators.profiling import Series, describe_numeric_series
from stallbook.operators.ranking import (
    group_total,
    desc_nulls_first_order,
    asc_nulls_last_order,
)
from stallbook.operators.reshape import build_metric_report
from stallbook.operators.salting import hot_keys
from stallbook.sources.marketplace import Marketplace, Source


def delivery_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Compare estimated and actual delivery for each delivered order row with a delivery timestamp.

    Orders with no estimate cannot be confirmed as on time and are labelled late.
    """
    return (
        _load_delivered_orders(spark, source)
        .filter(col(DELIVERED_AT_COL).isNotNull())
        .select(
            "order_id",
            PURCHASED_AT_COL,
            ESTIMATED_DELIVERY_COL,
            DELIVERED_AT_COL,
            whole_seconds_between(ESTIMATED_DELIVERY_COL, DELIVERED_AT_COL).alias(
                "delay_seconds"
            ),
            terms.delay_days().alias("delay_days"),
            when(~terms.is_late(), "On Time")
            .otherwise("Late")
            .alias("delivery_status"),
        )
    )


def on_time_deliveries(spark: SparkSession, source: Source) -> DataFrame:
    """Return delivered order rows that arrived less than a full day after the estimate."""
    return (
        _load_delivered_orders(spark, source)
        .select(
            "order_id",
            "customer_id",
            PURCHASED_AT_COL,
            DELIVERED_AT_COL,
            ESTIMATED_DELIVERY_COL,
            terms.floored_delay_days().alias("delivery_delay_days"),
        )
        .filter(col("delivery_delay_days") <= 0)
    )


def delivery_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return delivered, on-time and late order counts and the mean and median delay, as strings.

    The mean and median are computed over all order rows, including duplicates.
    """
    orders = deduplicate_by_key(
        _load_delivered_orders(spark, source),
        "order_id",
        terms.is_late().alias("is_late"),
        terms.delay_days().alias("delay"),
        count_as="copies",
    )
    # Whole-day delays have low cardinality, so the exact percentile needs little memory.
    median = (
        percentile("delay", 0.5, col("copies")).cast("decimal(12,1)").cast("string")
    )
    return build_metric_report(
        orders,
        {
            "Total Delivered Orders": count("*"),
            "On-Time Deliveries": count_if(~col("is_late")),
            "Late Deliveries": count_if("is_late"),
            "Average Delay (Days)": rounded_mean(
                weighted_sum("delay", "copies"), weighted_count("delay", "copies")
            ),
            "Median Delay (Days)": regexp_replace(median, r"\.0$", ""),
        },
    )


def delivery_days_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Count delivered orders by number of days from purchase to delivery.

    Percentages are relative to all delivered orders, including those with no delivery timestamp.
    """
    orders = deduplicate_by_key(
        _load_delivered_orders(spark, source),
        "order_id",
        terms.delivery_days().alias("delivery_days"),
        col(DELIVERED_AT_COL).isNotNull().alias("dated"),
    )
    return (
        orders.groupBy("delivery_days", "dated")
        .agg(count("*").alias("order_count"))
        .withColumn("pct", rounded_percent("order_count", group_total("order_count")))
        .filter("dated")
        .drop("dated")
        .orderBy(*asc_nulls_last_order("delivery_days"))
    )


def delivery_by_state(spark: SparkSession, source: Source) -> DataFrame:
    """Return mean days to delivery and mean delay per customer state, slowest first."""
    market = Marketplace.open(spark, source)
    orders = deduplicate_by_key(
        _load_delivered_orders(spark, market).filter(col(DELIVERED_AT_COL).isNotNull()),
        "order_id",
        "customer_id",
        terms.delivery_days().alias("delivery_days"),
        terms.delay_days().alias("delay_days"),
        count_as="order_copies",
    )
    weight = col("order_copies") * col("customer_copies")
    mean_exprs = (
        rounded_mean(
            weighted_sum(days_col, weight), weighted_count(days_col, weight)
        ).alias(f"avg_{days_col}")
        for days_col in ("delivery_days", "delay_days")
    )
    hot_customer_ids = hot_keys(market["market_orders"], "customer_id")
    return (
        lookup_join(
            orders,
            distinct_customers_with_counts(market, "customer_state"),
            "customer_id",
            "inner",
            hot_customer_ids,
        )
        .groupBy(col("customer_state").alias("state"))
        .agg(count("*").alias("delivered_orders"), *mean_exprs)
        .orderBy(*desc_nulls_first_order("avg_delivery_days", "state"))
    )


def describe_delivery_times(spark: SparkSession, source: Source) -> DataFrame:
    """Return exact summary statistics for both delivery durations, in seconds.

    Statistics are reported separately for all orders and for delivered orders.
    """
    orders = Marketplace.open(spark, source)["market_orders"]
    scope_filters = {"all": lit(True), "delivered": terms.is_delivered()}
    return describe_numeric_series(
        [
            Series(
                {"measure": measure, "scope": scope}, orders, when(in_scope, seconds)
            )
            for measure, seconds in terms.delivery_durations().items()
            for scope, in_scope in scope_filters.items()
        ]
    )


def delay_histogram(spark: SparkSession, source: Source, bins: int = 500) -> DataFrame:
    """Return a histogram of the delay in days over delivered order rows."""
    bin_counts = histogram(_load_delay_days(spark, source), "delay", bins)
    return bin_counts.withColumnRenamed("count", "order_count")


def delay_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return box plot quartiles, whiskers and outliers for the delay of delivered order rows."""
    stats = box_stats(_load_delay_days(spark, source), "delay")
    return stats.withColumnRenamed("count", "order_count")


def _load_delivered_orders(spark: SparkSession, source: Source) -> DataFrame:
    return Marketplace.open(spark, source)["market_orders"].filter(terms.is_delivered())


def _load_delay_days(spark: SparkSession, source: Source) -> DataFrame:
    return _load_delivered_orders(spark, source).select(
        terms.floored_delay_days().alias("delay")
    )
