"""Predict late delivery risk from features available at purchase time."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, log, month, when

from stallbook.functions import orders as terms
from stallbook.functions.numbers import clamped_log1p, coalesce_zero
from stallbook.functions.orders import ESTIMATED_DELIVERY_COL, PURCHASED_AT_COL
from stallbook.functions.times import seconds_between
from stallbook.learning.logistic import fit_logistic_regression, compute_roc_auc
from stallbook.model.orders import join_customer_columns
from stallbook.operators.joins import deduplicate_by_key, join_small_lookup
from stallbook.operators.ranking import group_total
from stallbook.session import new_scratch_path
from stallbook.sources.files import materialize
from stallbook.sources.marketplace import Marketplace, Source
from stallbook.sources.warehouse import Output, Warehouse

TEST_START_DATE = datetime.date(2018, 6, 1)
SECONDS_PER_DAY = 86_400
# Prior weight, in orders, that shrinks each state or month encoding toward the global mean.
SMOOTHING_PRIOR_ORDERS = 30


def late_delivery_model(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    test_from: datetime.date = TEST_START_DATE,
) -> DataFrame:
    """Predict ``late_probability`` for every order with a purchase time and a delivery estimate.

    Trains a logistic regression on delivered orders purchased before ``test_from`` and tests it on
    the later ones; unlabeled orders are only scored. Features are the promised lead time, target
    encodings of customer state (late rate and lead time) and month (late rate), mean freight and
    item count. The ``late_delivery_model`` report compares test AUC with a lead time baseline.
    """
    scratch_path = new_scratch_path(spark)
    orders_df = materialize(
        _build_order_features(Marketplace.open(spark, source), test_from),
        f"{scratch_path}/orders",
    )
    is_training = col("split") == "train"
    enriched_df = orders_df
    for group_col in ("customer_state", "month"):
        encodings_df = materialize(
            _compute_target_encodings(orders_df.filter(is_training), group_col),
            f"{scratch_path}/{group_col}",
        )
        enriched_df = join_small_lookup(enriched_df, encodings_df, group_col)

    features = [
        col("log_promise"),
        coalesce_zero("customer_state_promise"),
        coalesce_zero("customer_state_risk"),
        coalesce_zero("month_risk"),
        clamped_log1p("mean_freight"),
        clamped_log1p("item_count"),
    ]
    probability = fit_logistic_regression(
        enriched_df.filter(is_training), "is_late", features
    )
    scores = {"model": probability, "shortest_promise_first": -col("promised_days")}
    metrics_df = compute_roc_auc(
        enriched_df.filter(col("split") == "test"), "is_late", scores
    )
    Warehouse.open(spark, output).report("late_delivery_model").replace(
        "quality", metrics_df
    )
    return enriched_df.select(
        "order_id", "is_late", "split", probability.alias("late_probability")
    )


def _build_order_features(market: Marketplace, test_from: datetime.date) -> DataFrame:
    is_late = when(terms.is_delivered(), terms.is_late())
    split = (
        when(is_late.isNull(), "score")
        .when(terms.purchase_date() < test_from, "train")
        .otherwise("test")
    )
    orders_df = deduplicate_by_key(
        market["market_orders"].dropna(
            subset=[PURCHASED_AT_COL, ESTIMATED_DELIVERY_COL]
        ),
        "order_id",
        "customer_id",
        is_late.alias("is_late"),
        split.alias("split"),
        month(terms.purchase_date()).alias("month"),
        (
            seconds_between(PURCHASED_AT_COL, ESTIMATED_DELIVERY_COL) / SECONDS_PER_DAY
        ).alias("promised_days"),
    )
    item_stats_df = (
        market["order_items"]
        .groupBy("order_id")
        .agg(count("*").alias("item_count"), avg("freight_value").alias("mean_freight"))
    )
    return (
        join_customer_columns(
            market, orders_df.join(item_stats_df, "order_id", "left"), "customer_state"
        )
        .withColumn("log_promise", clamped_log1p("promised_days").cast("decimal(8,6)"))
        .drop("customer_id")
    )


def _compute_target_encodings(train_df: DataFrame, group_col: str) -> DataFrame:
    """Encode ``group_col`` by smoothed late rate and promised lead time, relative to the mean."""
    group_stats_df = train_df.groupBy(group_col).agg(
        count("*").alias("orders"),
        count_if("is_late").alias("late"),
        F.sum("log_promise").alias("promise"),
    )
    prior_late_rate = (group_total("late") + 1) / (group_total("orders") + 2)
    prior_log_promise = group_total("promise").cast("double") / group_total("orders")

    def smoothed_mean(sum_col: str, prior: Column) -> Column:
        return (col(sum_col) + prior * SMOOTHING_PRIOR_ORDERS) / (
            col("orders") + SMOOTHING_PRIOR_ORDERS
        )

    return group_stats_df.select(
        group_col,
        log(smoothed_mean("late", prior_late_rate) / prior_late_rate).alias(
            f"{group_col}_risk"
        ),
        (smoothed_mean("promise", prior_log_promise) - prior_log_promise).alias(
            f"{group_col}_promise"
        ),
    )
