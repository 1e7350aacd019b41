"""Date parts and durations for wall-clock timestamps.

All expressions are independent of the session time zone and locale. That rules out
``date_format``, ``date_trunc`` and ``timestampdiff``: they interpret timestamps in the session
time zone, which shifts a midnight delivery estimate by an hour when daylight saving time starts.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofweek,
    extract,
    get,
    lit,
    make_dt_interval,
    month,
    quarter,
    substring,
    trunc,
    unix_date,
    year,
)

from stallbook.functions.columns import ColumnOrName, column

WEEKDAYS = (
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
)
TIME_GRAINS = ("day", "month", "quarter", "year")


def date_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return column(timestamp).cast("date")


def period_start(timestamp: ColumnOrName, grain: str) -> Column:
    """Truncate a timestamp to the start date of its day, month, quarter or year."""
    if grain not in TIME_GRAINS:
        raise ValueError(f"grain must be one of {TIME_GRAINS}, not {grain!r}")
    return date_of(timestamp) if grain == "day" else trunc(date_of(timestamp), grain)


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return period_start(timestamp, "month")


def month_index(date: ColumnOrName) -> Column:
    """Return a sequential index of the date's calendar month."""
    return year(date) * 12 + month(date)


def period_index(date: ColumnOrName, grain: str) -> Column:
    """Return a sequential index of the date's day, month, quarter or year."""
    quarter_index = year(date) * 4 + quarter(date)
    return dict(
        zip(
            TIME_GRAINS, (unix_date(date), month_index(date), quarter_index, year(date))
        )
    )[grain]


def year_month(date: ColumnOrName) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(column(date).cast("string"), 1, 7)


def format_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring(column(timestamp).cast("string"), 1, 19)


def weekday_number(date: ColumnOrName) -> Column:
    """Return the day of the week, from 0 for Sunday to 6 for Saturday."""
    return dayofweek(date) - 1


def weekday_name(weekday: ColumnOrName) -> Column:
    """Return the full English name for a ``weekday_number``."""
    return get(lit(list(WEEKDAYS)), column(weekday))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference in fractional seconds, as a double."""
    return (column(end) - column(start)).cast("decimal(18,6)").cast("double")


def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference in seconds, truncated toward zero."""
    return (column(end) - column(start)).cast("bigint")


def whole_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference in 24-hour days, truncated toward zero (-36 hours is -1)."""
    return extract(lit("DAY"), column(end) - column(start))


def floored_days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed difference in 24-hour days, rounded down (-36 hours is -2)."""
    whole_days = whole_days_between(start, end)
    return whole_days - (
        column(end) - column(start) < make_dt_interval(whole_days)
    ).cast("int")
