"""The five key findings, each summarised by two metrics."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, count_if, when

from stallbook.analytics.categories import category_concentration
from stallbook.analytics.customers import repeat_rate, repeat_rate_by_review
from stallbook.analytics.payments import completion_by_payment
from stallbook.analytics.regions import state_concentration
from stallbook.operators.reshape import build_aggregate_report, union_with_label
from stallbook.sources.marketplace import Marketplace, Source


def key_findings(
    spark: SparkSession, source: Source, top_categories: int = 5, top_states: int = 3
) -> DataFrame:
    """Return ten metrics on revenue concentration, churn, payment risk, regions and loyalty.

    The output columns are ``finding``, ``metric`` and ``value``. Each finding is named after the
    query that returns its underlying data.
    """
    market = Marketplace.open(spark, source)
    rank = col("position")
    payment_segment = concat_ws(":", "dimension", "label")
    findings = {
        "category_concentration": _summarise_metrics(
            category_concentration(spark, market),
            leading_categories_pct=_sum_where("share_pct", rank <= top_categories),
            largest_category_pct=_sum_where("share_pct", rank == 1),
        ),
        "repeat_rate": _summarise_metrics(
            repeat_rate(spark, market),
            one_time_buyers_pct=F.sum("one_time_pct"),
            repeat_buyers_pct=F.sum("repeat_pct"),
        ),
        "completion_by_payment": _summarise_metrics(
            completion_by_payment(spark, market),
            credit_card_pct=_sum_where(
                "completion_pct", payment_segment == "payment_type:credit_card"
            ),
            installments_pct=_sum_where(
                "completion_pct", payment_segment == "installments:multiple"
            ),
        ),
        "state_concentration": _summarise_metrics(
            state_concentration(spark, market),
            leading_states_pct=_sum_where("share_pct", rank <= top_states),
            states_under_one_pct=count_if("under_one_pct"),
        ),
        "repeat_rate_by_review": _summarise_metrics(
            repeat_rate_by_review(spark, market),
            after_five_stars_pct=_sum_where("repeat_pct", col("score_band") == "5"),
            after_three_or_less_pct=_sum_where(
                "repeat_pct", col("score_band") == "3 or less"
            ),
        ),
    }
    return union_with_label("finding", findings)


def _summarise_metrics(df: DataFrame, **metrics: Column) -> DataFrame:
    row_specs = (
        {"metric": name, "value": expr.cast("double")} for name, expr in metrics.items()
    )
    return build_aggregate_report(df, row_specs)


def _sum_where(col_name: str, condition: Column) -> Column:
    return F.sum(when(condition, col(col_name)))
