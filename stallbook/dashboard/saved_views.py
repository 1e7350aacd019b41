"""Saved views: dashboard queries with preset slicers.

They also serve as examples for defining views with another shop's months, states and categories.
"""

from pyspark.sql import DataFrame, SparkSession

from stallbook.dashboard.executive import sliced_kpis
from stallbook.dashboard.sales import order_table_view
from stallbook.dashboard.slicers import Slicers
from stallbook.sources.marketplace import Source


def focus_kpis(spark: SparkSession, source: Source) -> DataFrame:
    """Run ``sliced_kpis`` for three months of 2018, states VL, QR and ZM, and three categories."""
    slicers = Slicers(
        months=("2018-02", "2018-03", "2018-06"),
        states=("VL", "QR", "ZM"),
        categories=("hammocks", "tea_ware", "rain_gear"),
    )
    return sliced_kpis(spark, source, slicers)


def focus_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Run ``order_table_view`` for orders containing hammocks or desk lamps."""
    return order_table_view(
        spark, source, Slicers(categories=("hammocks", "desk_lamps"))
    )
