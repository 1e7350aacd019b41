"""Predict the probability of a repeat purchase from a buyer's first order."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when

from stallbook.functions import orders as terms
from stallbook.functions.numbers import clamped_log1p
from stallbook.functions.orders import PERSON_ID_COL, PURCHASED_AT_COL
from stallbook.learning.logistic import fit_logistic_regression, compute_roc_auc
from stallbook.model.orders import payment_totals, review_totals, join_customer_columns
from stallbook.model.persons import first_order_per_person
from stallbook.operators.joins import deduplicate_by_key
from stallbook.session import new_scratch_path
from stallbook.sources.files import materialize
from stallbook.sources.marketplace import Marketplace, Source
from stallbook.sources.warehouse import Output, Warehouse

TEST_START_DATE = datetime.date(2018, 3, 1)
IMPUTED_REVIEW_SCORE = 4

# First-order feature columns used in addition to the review score.
FIRST_ORDER_FEATURES = ("delivered", "late", "payment_total", "most_installments")


def repeat_purchase_model(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    test_from: datetime.date = TEST_START_DATE,
) -> DataFrame:
    """Predict ``repeat_probability`` for every buyer with a timestamped order.

    Trains a logistic regression on buyers whose first purchase was before ``test_from`` and tests
    it on the rest. Features come from the first order only: lowest review score, delivered and
    late flags, payment total and installments. The ``repeat_purchase_model`` report compares test
    AUC with a review score baseline.
    """
    buyers_df = materialize(
        _build_buyer_features(Marketplace.open(spark, source), test_from),
        new_scratch_path(spark),
    )
    review_score = coalesce("first_score", lit(IMPUTED_REVIEW_SCORE))
    features = [
        greatest(lit(1), least(review_score, lit(5))),
        col("delivered").eqNullSafe(True),
        col("late").eqNullSafe(True),
        clamped_log1p("payment_total"),
        clamped_log1p("most_installments"),
    ]
    probability = fit_logistic_regression(
        buyers_df.filter(col("split") == "train"), "repeated", features
    )
    scores = {"model": probability, "highest_score_first": review_score}
    metrics_df = compute_roc_auc(
        buyers_df.filter(col("split") == "test"), "repeated", scores
    )
    Warehouse.open(spark, output).report("repeat_purchase_model").replace(
        "quality", metrics_df
    )
    return buyers_df.withColumn("repeat_probability", probability).drop(
        *FIRST_ORDER_FEATURES
    )


def _build_buyer_features(market: Marketplace, test_from: datetime.date) -> DataFrame:
    orders_df = (
        deduplicate_by_key(
            market["market_orders"].filter(col(PURCHASED_AT_COL).isNotNull()),
            "order_id",
            "customer_id",
            PURCHASED_AT_COL,
            terms.is_delivered().alias("delivered"),
            terms.is_late().alias("late"),
        )
        .join(review_totals(market), "order_id", "left")
        .join(payment_totals(market), "order_id", "left")
    )
    return first_order_per_person(
        join_customer_columns(market, orders_df, PERSON_ID_COL),
        "lowest_score",
        *FIRST_ORDER_FEATURES,
    ).select(
        PERSON_ID_COL,
        col("order_id").alias("first_order_id"),
        col("lowest_score").alias("first_score"),
        (col("orders") > 1).alias("repeated"),
        when(terms.purchase_date() < test_from, "train")
        .otherwise("test")
        .alias("split"),
        *FIRST_ORDER_FEATURES,
    )
