"""Customer metrics: order counts, lifetime value and retention.

A person is identified by ``customer_unique_id``. ``customer_lifetime_value`` and
``order_frequency`` group records with a null id as a single person; the other queries exclude them.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from stallbook.functions.numbers import (
    cast_amount,
    coalesce_zero,
    percent,
    weighted_sum,
)
from stallbook.functions.orders import PERSON_ID_COL, PURCHASED_AT_COL
from stallbook.functions.times import month_index
from stallbook.model import persons
from stallbook.model.orders import (
    distinct_orders_with_counts,
    distinct_orders,
    item_totals,
    review_totals,
    join_customer_columns,
)
from stallbook.operators.distributions import value_counts
from stallbook.operators.ranking import desc_nulls_first_order, top_k
from stallbook.sources.marketplace import Marketplace, Source


def customer_record_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count customer rows per person."""
    return value_counts(
        Marketplace.open(spark, source)["customers"], PERSON_ID_COL, "record_count"
    )


def customer_lifetime_value(
    spark: SparkSession, source: Source, k: int = 20
) -> DataFrame:
    """Return the top ``k`` persons by order count, with their total item revenue."""
    market = Marketplace.open(spark, source)
    customer_totals = (
        distinct_orders_with_counts(market, "customer_id")
        .join(item_totals(market), "order_id", "left")
        .groupBy("customer_id")
        .agg(
            count("*").alias("orders"),
            weighted_sum("item_total", "order_copies").alias("revenue"),
        )
    )
    buyers = (
        persons.distinct_customers_with_counts(market, PERSON_ID_COL)
        .join(customer_totals, "customer_id", "left")
        .groupBy(PERSON_ID_COL)
        .agg(
            count("*").alias("customer_ids"),
            F.sum("orders").alias("total_orders"),
            cast_amount(weighted_sum("revenue", "customer_copies")).alias(
                "lifetime_value"
            ),
        )
        .filter(col("total_orders") > 0)
    )
    return top_k(buyers, k, desc_nulls_first_order("total_orders", PERSON_ID_COL))


def order_frequency(spark: SparkSession, source: Source) -> DataFrame:
    """Count persons by number of orders placed, including zero, highest order count first."""
    return (
        _count_orders_per_person(Marketplace.open(spark, source))
        .groupBy("order_count")
        .agg(count("*").alias("num_customers"))
        .orderBy(*desc_nulls_first_order("order_count"))
    )


def repeat_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Return a single row with the counts and percentages of one-time and repeat buyers."""
    order_count = col("order_count")
    return (
        _count_orders_per_person(Marketplace.open(spark, source))
        .filter(col(PERSON_ID_COL).isNotNull() & (order_count > 0))
        .agg(
            count("*").alias("buyers"),
            count_if(order_count == 1).alias("one_time_buyers"),
            count_if(order_count > 1).alias("repeat_buyers"),
        )
        .withColumns(
            {
                "one_time_pct": percent("one_time_buyers", "buyers"),
                "repeat_pct": percent("repeat_buyers", "buyers"),
            }
        )
    )


def repeat_rate_by_review(spark: SparkSession, source: Source) -> DataFrame:
    """Return the repeat purchase rate by the lowest review score on each buyer's first order."""
    market = Marketplace.open(spark, source)
    orders = distinct_orders(market, "customer_id", PURCHASED_AT_COL).join(
        review_totals(market), "order_id", "left"
    )
    score = col("lowest_score")
    score_band = when(score >= 5, "5").when(score == 4, "4").otherwise("3 or less")
    return (
        persons.first_order_per_person(
            join_customer_columns(market, orders, PERSON_ID_COL), "lowest_score"
        )
        .filter(score.isNotNull())
        .groupBy(score_band.alias("score_band"))
        .agg(
            count("*").alias("buyers"),
            count_if(col("orders") > 1).alias("repeat_buyers"),
        )
        .withColumn("repeat_pct", percent("repeat_buyers", "buyers"))
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Return the retention rate of each monthly cohort by calendar months since first purchase."""
    months_since = month_index("purchase_month") - month_index("cohort_month")
    # Every buyer is active in their cohort month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return (
        persons.person_purchase_months(Marketplace.open(spark, source))
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_customers"))
        .select(
            "cohort_month",
            "months_since",
            cohort_size.alias("cohort_size"),
            "active_customers",
            percent("active_customers", cohort_size).alias("retention_pct"),
        )
    )


def _count_orders_per_person(market: Marketplace) -> DataFrame:
    order_counts = persons.customer_order_counts(market)
    return order_counts.groupBy(PERSON_ID_COL).agg(
        coalesce_zero(F.sum("orders")).alias("order_count")
    )
