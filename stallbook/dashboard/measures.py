"""Dashboard measures: aggregate expressions over order facts, valid for any grouping or slicers."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    grouping,
    when,
)

from stallbook.functions.numbers import percent, sum_or_zero
from stallbook.functions.orders import PERSON_ID_COL, is_delivered
from stallbook.functions.times import year_month

Measure = Callable[[], Column]


def alias_measures(*measures: Measure) -> list[Column]:
    """Return each measure as a column aliased to its function name."""
    return [measure().alias(measure.__name__) for measure in measures]


def group_by_city(facts_df: DataFrame, *extra_cols: str) -> GroupedData:
    """Group orders with a non-null city by ``city``, ``state`` and ``extra_cols``."""
    location_cols = col("customer_city").alias("city"), col("customer_state").alias(
        "state"
    )
    return facts_df.filter(col("customer_city").isNotNull()).groupBy(
        *location_cols, *extra_cols
    )


def aggregate_monthly_and_overall(
    facts_df: DataFrame, agg_exprs: Sequence[Column], by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate by ``period``: each month as ``yyyy-MM``, plus an overall ``all`` period.

    Rows with a null purchase month are included only in ``all``.
    """
    month_col = "purchase_month"
    period = when(grouping(month_col) == 1, "all").otherwise(year_month(month_col))
    grouped = facts_df.groupingSets([[month_col, *by], list(by)], month_col, *by)
    agg_df = grouped.agg(period.alias("period"), *agg_exprs).filter(
        col("period").isNotNull()
    )
    return agg_df.select(
        "period",
        *(name for name in agg_df.columns if name not in (month_col, "period"))
    )


def sales() -> Column:
    """Sum the order payment totals."""
    return sum_or_zero("payment_total")


def orders() -> Column:
    """Count orders."""
    return count("order_id")


def customers() -> Column:
    """Count distinct customers by person ID."""
    return count_distinct(PERSON_ID_COL)


def customer_records() -> Column:
    """Count distinct ``customer_id`` values. One person may have several."""
    return count_distinct("customer_id")


def delivered_orders() -> Column:
    """Count orders with status ``delivered``."""
    return count_if(is_delivered())


def delivered_pct() -> Column:
    """Return delivered orders as a percentage of all orders."""
    return percent(delivered_orders(), orders())


def on_time_pct() -> Column:
    """Return the percentage of delivered orders that arrived by the estimated delivery time.

    The denominator includes delivered orders with missing delivery timestamps.
    """
    return percent(count_if(is_delivered() & ~col("is_late")), delivered_orders())


def late_orders() -> Column:
    """Count delivered orders that arrived after the estimated delivery time."""
    return count_if(is_delivered() & col("is_late"))


def late_pct() -> Column:
    """Return the percentage of delivered orders that arrived late.

    The denominator includes delivered orders with missing delivery timestamps.
    """
    return percent(late_orders(), delivered_orders())


def avg_delay_days() -> Column:
    """Return the mean signed delay in days.

    Includes orders of any status that have both actual and estimated delivery timestamps.
    """
    return avg("delay_days")


def avg_late_delay_days() -> Column:
    """Return the mean delay in days for orders of any status that arrived late."""
    return avg(when(col("is_late"), col("delay_days")))
