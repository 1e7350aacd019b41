"""Column expressions for monetary totals, means and percentages.

Amounts are summed as decimals, so totals are exact regardless of partitioning. Division by
zero always returns null, with or without ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from stallbook.functions.columns import ColumnOrName, column


def cast_amount(value: ColumnOrName) -> Column:
    """Cast a monetary amount to the decimal type used by all reports."""
    return column(value).cast("decimal(20,2)")


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Aggregate: sum an amount, returning null if there are no non-null values."""
    return cast_amount(F.sum(value))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Aggregate: sum an amount, returning 0 if there are no non-null values."""
    return cast_amount(coalesce_zero(F.sum(value)))


def weighted_sum(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate: sum the values, counting each row ``weight`` times."""
    return F.sum(column(value) * column(weight))


def weighted_count(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate: count the non-null values, counting each row ``weight`` times."""
    return F.sum(when(column(value).isNotNull(), column(weight)))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded quotient as a double."""
    return try_divide(
        column(numerator).cast("double"), column(denominator).cast("double")
    )


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return the unrounded percentage as a double."""
    return ratio(column(numerator) * 100, denominator)


def rounded_mean(
    value_sum: ColumnOrName, count: ColumnOrName, precision: int = 12
) -> Column:
    """Divide a sum by a count and round to two decimal places, with ties away from zero.

    ``avg`` keeps only six decimal places, so double rounding can be off by a cent. With these
    operand types the quotient has scale 18, which rounds exactly for counts up to 10^16.
    """
    quotient = try_divide(
        column(value_sum).cast("decimal(22,2)"), column(count).cast("decimal(20,0)")
    )
    return F.round(quotient, 2).cast(f"decimal({precision},2)")


def rounded_percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return one count as a percentage of another, rounded like ``rounded_mean``."""
    return rounded_mean(column(numerator) * 100, denominator)


def percent_change(current: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the percentage change, or null if the previous value is null or zero."""
    return percent(column(current) - column(previous), previous)


def format_percent_change(change: ColumnOrName) -> Column:
    """Format a percentage change for a KPI card: ``+12.3%``, or ``n/a`` for null."""
    change = column(change)
    return when(change.isNull(), "n/a").otherwise(format_string("%+.1f%%", change))


def clamped_log1p(value: ColumnOrName) -> Column:
    """Return ``ln(1 + value)``, treating null and negative values as 0."""
    return log1p(greatest(column(value), lit(0)))
