"""Review score metrics: overall, by category and by delivery delay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from stallbook.functions.numbers import (
    cast_amount,
    coalesce_zero,
    percent,
    ratio,
    rounded_mean,
    rounded_percent,
    weighted_count,
    weighted_sum,
)
from stallbook.functions.orders import delay_days, is_delivered, is_negative_review
from stallbook.model.dimensions import (
    CATEGORY_COL,
    ENGLISH_CATEGORY_COL,
    product_categories,
)
from stallbook.operators.joins import (
    deduplicate_by_key,
    skew_safe_left_join,
    lookup_join,
)
from stallbook.operators.ranking import (
    top_and_bottom_k,
    group_total,
    desc_nulls_first_order,
)
from stallbook.operators.salting import NO_HOT_KEYS
from stallbook.sources.marketplace import Marketplace, Source


def review_score_distribution(spark: SparkSession, source: Source) -> DataFrame:
    """Return the count and share of review rows per score, including null, highest score first."""
    return (
        Marketplace.open(spark, source)["order_reviews"]
        .groupBy(col("review_score").alias("score"))
        .count()
        .withColumn("pct", rounded_percent("count", group_total("count")))
        .orderBy(*desc_nulls_first_order("score"))
    )


def category_scores(market: Marketplace) -> DataFrame:
    """Aggregate review metrics by category, as the shared input for the rankings below."""
    score = col("review_score")
    scored_units = weighted_count(score, "units")
    return (
        lookup_join(
            market["order_reviews"],
            _aggregate_order_categories(market),
            "order_id",
            "inner",
        )
        .groupBy(CATEGORY_COL)
        .agg(
            count_distinct("review_id").alias("review_count"),
            rounded_mean(weighted_sum(score, "units"), scored_units).alias(
                "avg_review_score"
            ),
            F.min(score).alias("min_score"),
            F.max(score).alias("max_score"),
        )
    )


def category_reviews(spark: SparkSession, source: Source) -> DataFrame:
    """Return the distinct review count and mean, min and max score per category, highest mean first.

    The mean weights each review by the number of items its order has in the category.
    """
    scores = category_scores(Marketplace.open(spark, source))
    return scores.orderBy(*desc_nulls_first_order("avg_review_score", CATEGORY_COL))


def category_review_extremes(
    spark: SparkSession, source: Source, k: int = 10, min_reviews: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` categories by mean score, requiring ``min_reviews`` reviews."""
    eligible_categories = (
        category_scores(Marketplace.open(spark, source))
        .filter(col("review_count") >= min_reviews)
        .select(CATEGORY_COL, "review_count", "avg_review_score")
    )
    return top_and_bottom_k(
        eligible_categories,
        k,
        "avg_review_score",
        [CATEGORY_COL],
        sides=("best", "worst"),
    )


def category_performance(spark: SparkSession, source: Source) -> DataFrame:
    """Return a per-category scorecard: orders, units, revenue excluding freight, price and reviews.

    Metrics are computed over items left-joined to reviews, so a second review on an order doubles
    its units and revenue. Missing scores count as 0. See ``category_revenue`` and
    ``category_reviews`` for metrics without either effect.
    """
    market = Marketplace.open(spark, source)
    order_categories = _aggregate_order_categories(market)
    reviews = market["order_reviews"].select("order_id", "review_id", "review_score")
    joined = skew_safe_left_join(
        order_categories, reviews, "order_id", NO_HOT_KEYS
    ).withColumn("weight", lit(1))
    units = weighted_sum("units", "weight")
    revenue = weighted_sum("price_sum", "weight")
    score_sum = weighted_sum(coalesce_zero("review_score"), "units")
    # Count orders on the pre-join rows so that only one distinct aggregate is needed. Those rows
    # have a null weight, which excludes them from the sums that use it.
    return (
        joined.unionByName(order_categories, allowMissingColumns=True)
        .groupBy(col(CATEGORY_COL).alias(ENGLISH_CATEGORY_COL))
        .agg(
            count_if(isnull("weight")).alias("orders_containing_category"),
            units.alias("units_sold"),
            cast_amount(revenue).alias("product_revenue"),
            rounded_mean(revenue, weighted_sum("priced_units", "weight")).alias(
                "avg_price"
            ),
            rounded_mean(score_sum, units).alias("avg_review_score"),
            count_distinct("review_id").alias("total_reviews"),
        )
        .orderBy(*desc_nulls_first_order("product_revenue", ENGLISH_CATEGORY_COL))
    )


def review_score_by_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Return review score metrics by days of delay, over deduplicated delivered orders."""
    market = Marketplace.open(spark, source)
    delivered_orders = market["market_orders"].filter(
        is_delivered() & delay_days().isNotNull()
    )
    order_scores = (
        market["order_reviews"]
        .groupBy("order_id")
        .agg(
            count("review_score").alias("scored"),
            F.sum("review_score").alias("score_sum"),
            count_if(is_negative_review()).alias("negative"),
        )
    )
    scored_review_count = F.sum("scored")
    return (
        deduplicate_by_key(
            delivered_orders, "order_id", delay_days().alias("delay_days")
        )
        .join(order_scores, "order_id", "left")
        .groupBy("delay_days")
        .agg(
            count("*").alias("orders"),
            coalesce_zero(scored_review_count).alias("scored_reviews"),
            ratio(F.sum("score_sum"), scored_review_count).alias("avg_review_score"),
            percent(F.sum("negative"), scored_review_count).alias("low_score_pct"),
        )
    )


def _aggregate_order_categories(market: Marketplace) -> DataFrame:
    """Pre-aggregate items by order and category to limit fan-out when joining bulk orders to reviews."""
    return (
        lookup_join(
            market["order_items"], product_categories(market), "product_id", "inner"
        )
        .groupBy("order_id", CATEGORY_COL)
        .agg(
            F.sum("product_copies").alias("units"),
            weighted_count("price", "product_copies").alias("priced_units"),
            weighted_sum("price", "product_copies").alias("price_sum"),
        )
    )
