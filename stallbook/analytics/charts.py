"""Datasets for the exploratory charts. Null labels are dropped and values are not rounded."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc_nulls_last,
    hour,
    lit,
    month,
    when,
)

from stallbook.functions.numbers import ratio, weighted_sum
from stallbook.functions.orders import PURCHASED_AT_COL, purchase_date
from stallbook.functions.times import weekday_name, weekday_number
from stallbook.model.dimensions import (
    CATEGORY_COL,
    SOURCE_CATEGORY_COL,
    product_categories,
)
from stallbook.model.orders import review_totals
from stallbook.operators.joins import lookup_join
from stallbook.operators.ranking import row_number_within_group
from stallbook.operators.reshape import RowSpec, unpivot_rows, union_all
from stallbook.sources.marketplace import Marketplace, Source

MEAN_SCORE_CHART = "mean_score_by_category"


def exploration_charts(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per bar of the seven category, state and time charts, ranked within each chart."""
    market = Marketplace.open(spark, source)
    bars = _aggregate_bars(
        union_all(
            [
                _category_chart_rows(market),
                _state_chart_rows(market),
                _time_chart_rows(market),
            ]
        )
    )
    sort_order = [desc_nulls_last("value"), asc("label")]
    return bars.withColumn(
        "position", row_number_within_group(sort_order, by=["chart"])
    )


def category_chart_extremes(
    spark: SparkSession, source: Source, k: int = 10
) -> DataFrame:
    """Return the top and bottom ``k`` bars by value for each of the three category charts.

    Unlike ``category_review_extremes``, the score chart applies no minimum review count.
    """
    sort_orders = {"top": desc_nulls_last("value"), "bottom": asc_nulls_last("value")}
    ranked_bars = _aggregate_bars(
        _category_chart_rows(Marketplace.open(spark, source))
    ).withColumns(
        {
            side: row_number_within_group([order, asc("label")], by=["chart"])
            for side, order in sort_orders.items()
        }
    )
    row_specs = (
        {
            "side": side,
            "position": col(side),
            "label": col("label"),
            "value": col("value"),
        }
        for side in sort_orders
    )
    return unpivot_rows(ranked_bars, row_specs, keep=["chart"]).filter(
        col("position") <= k
    )


def _aggregate_bars(chart_rows: DataFrame) -> DataFrame:
    """Aggregate rows by chart and label: a mean for the score chart, a count for the others."""
    divisor = when(col("chart") == MEAN_SCORE_CHART, F.sum("weight")).otherwise(1)
    return (
        chart_rows.filter(col("label").isNotNull())
        .groupBy("chart", "label")
        .agg(ratio(F.sum("amount"), divisor).alias("value"))
    )


def _chart_row_spec(
    chart: str, label: Column, amount: str, weight: str | None = None
) -> RowSpec:
    return {
        "chart": chart,
        "label": label.cast("string"),
        "amount": col(amount),
        "weight": col(weight or amount),
    }


def _category_chart_rows(market: Marketplace) -> DataFrame:
    measures = {"units": lit(1), "score_sum": "score_sum", "scores": "scored_reviews"}
    category_totals = (
        lookup_join(market["order_items"], review_totals(market), "order_id")
        .groupBy("product_id")
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
        .join(product_categories(market), "product_id")
        .groupBy(SOURCE_CATEGORY_COL, CATEGORY_COL)
        .agg(*(weighted_sum(name, "product_copies").alias(name) for name in measures))
    )
    return unpivot_rows(
        category_totals,
        (
            _chart_row_spec(
                "units_by_source_category", col(SOURCE_CATEGORY_COL), "units"
            ),
            _chart_row_spec("units_by_category", col(CATEGORY_COL), "units"),
            _chart_row_spec(
                MEAN_SCORE_CHART, col(CATEGORY_COL), "score_sum", weight="scores"
            ),
        ),
    )


def _state_chart_rows(market: Marketplace) -> DataFrame:
    state_counts = market["customers"].groupBy("customer_state").count()
    return unpivot_rows(
        state_counts,
        [_chart_row_spec("customers_by_state", col("customer_state"), "count")],
    )


def _time_chart_rows(market: Marketplace) -> DataFrame:
    time_buckets = market["market_orders"].groupBy(
        hour(PURCHASED_AT_COL).alias("hour"),
        weekday_number(purchase_date()).alias("weekday"),
        month(purchase_date()).alias("month"),
    )
    return unpivot_rows(
        time_buckets.count(),
        (
            _chart_row_spec("orders_by_hour", col("hour"), "count"),
            _chart_row_spec("orders_by_weekday", weekday_name("weekday"), "count"),
            _chart_row_spec("orders_by_month", col("month"), "count"),
        ),
    )
