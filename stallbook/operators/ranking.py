"""Top-k lists, row numbers, shares and prior-month values.

``top_k``, ``ranked_top_k`` and ``top_and_bottom_k`` scale to any input size because each task
keeps only its local top k rows. The window helpers are for aggregated data whose row count is
bounded by the calendar or a lookup table (months, states, statuses, categories). To rank a table
that grows with the data, see ``stallbook.operators.ordering``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc_nulls_first, row_number

from stallbook.functions.columns import ColumnOrName
from stallbook.functions.numbers import percent
from stallbook.functions.times import month_index
from stallbook.operators.reshape import union_with_label


def desc_nulls_first_order(value_col: str, *tiebreakers: str) -> list[Column]:
    """Return a descending, nulls-first sort order with ascending, nulls-last tiebreakers."""
    return [desc_nulls_first(value_col), *map(asc_nulls_last, tiebreakers)]


def asc_nulls_last_order(*col_names: str) -> list[Column]:
    """Return an ascending, nulls-last sort order."""
    return [asc_nulls_last(name) for name in col_names]


def top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """Return the first ``k`` rows in the given sort order."""
    return df.orderBy(*order_by).limit(k)


def row_number_within_group(
    order_by: Sequence[Column], by: Sequence[str] = ()
) -> Column:
    """Return the 1-based row number within each group in the given sort order."""
    return row_number().over(Window.partitionBy(*by).orderBy(*order_by))


def ranked_top_k(df: DataFrame, k: int, order_by: Sequence[Column]) -> DataFrame:
    """Return ``top_k`` with a leading ``position`` column."""
    return top_k(df, k, order_by).select(
        row_number_within_group(order_by).alias("position"), "*"
    )


def top_and_bottom_k(
    df: DataFrame,
    k: int,
    value_col: str,
    tiebreakers: Sequence[str],
    sides: tuple[str, str] = ("top", "bottom"),
) -> DataFrame:
    """Return the ``k`` largest and ``k`` smallest rows, labelled by ``side`` and ``position``."""
    top_df = ranked_top_k(df, k, desc_nulls_first_order(value_col, *tiebreakers))
    bottom_df = ranked_top_k(df, k, asc_nulls_last_order(value_col, *tiebreakers))
    return union_with_label("side", {sides[0]: top_df, sides[1]: bottom_df})


def group_total(value_col: ColumnOrName, by: Sequence[str] = ()) -> Column:
    """Return the window sum over the row's whole group, for use as the denominator of a share."""
    return F.sum(value_col).over(Window.partitionBy(*by))


def ranked_shares(df: DataFrame, label_col: str, value_col: str) -> DataFrame:
    """Rank rows by descending value, with each row's percentage share and cumulative share."""
    order_by = desc_nulls_first_order(value_col, label_col)
    running_total = F.sum(value_col).over(
        Window.orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.select(
        label_col,
        row_number_within_group(order_by).alias("position"),
        value_col,
        percent(value_col, group_total(value_col)).alias("share_pct"),
        percent(running_total, group_total(value_col)).alias("cumulative_pct"),
    ).orderBy("position")


def previous_month_value(
    value_col: ColumnOrName, month_col: str = "month", by: Sequence[str] = ()
) -> Column:
    """Return the value for the previous calendar month, or null if that month has no row."""
    return F.max(value_col).over(
        Window.partitionBy(*by).orderBy(month_index(month_col)).rangeBetween(-1, -1)
    )
