"""Payment metrics: methods, installments and order completion rates."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from stallbook.functions.numbers import percent, rounded_mean, rounded_percent, total
from stallbook.functions.orders import is_delivered
from stallbook.model.orders import distinct_orders
from stallbook.operators.ranking import desc_nulls_first_order, asc_nulls_last_order
from stallbook.operators.reshape import unpivot_rows
from stallbook.sources.marketplace import Marketplace, Source


def payment_types(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count and payment value per payment method, most used first.

    An order with multiple payment methods counts toward each, so percentages may sum to over 100.
    """
    payments = Marketplace.open(spark, source)["order_payments"]
    paid_order_count = payments.agg(count_distinct("order_id")).scalar()
    return (
        _aggregate_payments(payments, col("payment_type"))
        .withColumn("pct_of_orders", rounded_percent("order_count", paid_order_count))
        .orderBy(*desc_nulls_first_order("order_count", "payment_type"))
    )


def payment_installments(spark: SparkSession, source: Source) -> DataFrame:
    """Return order count and payment value by number of installments."""
    payments = Marketplace.open(spark, source)["order_payments"]
    installment_totals = _aggregate_payments(
        payments, col("payment_installments").alias("installments")
    )
    return installment_totals.orderBy(*asc_nulls_last_order("installments"))


def completion_by_payment(spark: SparkSession, source: Source) -> DataFrame:
    """Return the share of orders delivered, by payment method and by single or multiple installments.

    An order counts once in each group in which it has a payment, so groups may overlap.
    """
    market = Marketplace.open(spark, source)
    installments = col("payment_installments")
    installment_plan = when(installments > 1, "multiple").when(
        installments.isNotNull(), "single"
    )
    payment_segments = unpivot_rows(
        market["order_payments"],
        (
            {"dimension": "payment_type", "label": col("payment_type")},
            {"dimension": "installments", "label": installment_plan},
        ),
        keep=["order_id"],
    )
    return (
        payment_segments.distinct()
        .join(distinct_orders(market, is_delivered().alias("delivered")), "order_id")
        .groupBy("dimension", "label")
        .agg(
            count("*").alias("orders"), count_if("delivered").alias("delivered_orders")
        )
        .withColumn("completion_pct", percent("delivered_orders", "orders"))
    )


def _aggregate_payments(payments: DataFrame, group_col: Column) -> DataFrame:
    return payments.groupBy(group_col).agg(
        count_distinct("order_id").alias("order_count"),
        total("payment_value").alias("total_value"),
        rounded_mean(F.sum("payment_value"), count("payment_value")).alias("avg_value"),
    )
