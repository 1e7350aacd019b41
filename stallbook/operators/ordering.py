"""Exact ranks and quantiles of a numeric column, without sorting it in one task.

Values fall into buckets that keep their order and span about 0.02% of their size. The number
of buckets is set by the range of the values, not by the number of rows: amounts between one
cent and ten million fill at most 85,000. Counting rows per bucket gives each bucket's offset
in the sorted whole, and then only the distinct values inside a bucket need sorting. Equal
values are counted before any shuffle, so a value that fills half the table costs one row.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    exists,
    floor,
    isnan,
    log,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from stallbook.operators.joins import lookup_join, null_safe_join

SUMMARY_STATS = ("value_count", "mean", "std", "min", "max")
MAX_BROADCAST_QUANTILES = 100_000
BUCKETS_PER_LOG_UNIT = 4096
# Added to the logarithm so that it is positive for the smallest positive double.
_LOG_OFFSET = 746


def monotonic_bucket(value: str) -> Column:
    """A bucket number that never falls as the value rises."""
    number = col(value).cast("double")
    size = floor((log(F.abs(number)) + _LOG_OFFSET) * BUCKETS_PER_LOG_UNIT)
    return when(number > 0, size).when(number < 0, -size).otherwise(0)


def _exclusive_running_sum(count: str, order: str, by: Sequence[str]) -> Column:
    so_far = (
        Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(count).over(so_far) - col(count)


def with_count_below(
    counts: DataFrame, value: str, count: str, output: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of ``count`` over the group's rows with a smaller value.

    ``counts`` has one row per group and distinct non-null value.
    """
    place = [*by, "_bucket"]
    bucketed = counts.withColumn("_bucket", monotonic_bucket(value))
    offsets = (
        bucketed.groupBy(*place)
        .agg(F.sum(count).alias("_rows"))
        .select(*place, _exclusive_running_sum("_rows", "_bucket", by).alias("_offset"))
    )
    return (
        null_safe_join(bucketed, offsets, place, "inner")
        .withColumn(
            output, col("_offset") + _exclusive_running_sum(count, value, place)
        )
        .drop("_bucket", "_offset")
    )


def with_descending_rank(table: DataFrame, value: str, output: str) -> DataFrame:
    """Add 1 plus the number of rows with a higher value; ties share a rank, nulls have none."""
    counts = (
        table.filter(col(value).isNotNull())
        .groupBy(value)
        .agg(F.count("*").alias("_count"))
        .withColumn("_negated", -col(value))
    )
    ranks = with_count_below(counts, "_negated", "_count", "_higher")
    ranked = lookup_join(
        table, ranks.select(value, (col("_higher") + 1).alias(output)), value
    )
    return ranked.select(*table.columns, output)


def exact_quantiles(
    table: DataFrame,
    value: str,
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    groups: int | None = None,
    interpolate: bool = True,
    with_moments: bool = False,
) -> DataFrame:
    """Per group, the values at positions ``p * (n - 1)``: interpolated linearly, or the lower.

    ``quantiles`` maps each output column to its ``p``. Nulls and NaNs are skipped. ``with_moments``
    adds ``value_count``, ``mean``, ``std``, ``min`` and ``max`` without another scan.

    The first scan counts rows per bucket. The second keeps only the at most two buckets per
    group and quantile that hold a wanted position. They are broadcast if ``groups``, the most
    groups there can be, is known and small. Spark's ``percentile`` would instead gather every
    distinct value of a group in the memory of one task.
    """
    place = [*by, "_bucket"]
    group = Window.partitionBy(*by)
    values = (
        table.select(*by, col(value).cast("double").alias("_value"))
        .filter(col("_value").isNotNull() & ~isnan("_value"))
        .withColumn("_bucket", monotonic_bucket("_value"))
    )
    positions = {name: (col("_total") - 1) * p for name, p in quantiles.items()}
    if not interpolate:
        positions = {name: floor(at) for name, at in positions.items()}
    neighbours = array(
        *(side(at) for at in positions.values() for side in (floor, ceil))
    )

    buckets = values.groupBy(*place).agg(
        F.count("*").alias("_rows"),
        *(of("_value").alias(f"_{of.__name__}") for of in (avg, var_pop, F.min, F.max)),
    )
    buckets = buckets.withColumns(
        {
            "_offset": _exclusive_running_sum("_rows", "_bucket", by),
            "_total": F.sum("_rows").over(group),
        }
    )
    if with_moments:
        buckets = _with_summary_stats(buckets, group)
    moments = SUMMARY_STATS if with_moments else ()
    wanted = buckets.filter(
        exists(neighbours, lambda rank: _contains_rank(rank, "_offset", "_rows"))
    )
    wanted = wanted.select(*place, "_offset", "_total", *moments)

    def counted(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*rows.columns).agg(F.count("*").alias("_rows"))

    if (
        not by
        or groups is not None
        and groups * len(quantiles) <= MAX_BROADCAST_QUANTILES
    ):
        candidates = counted(null_safe_join(values, broadcast(wanted), place, "inner"))
    else:
        candidates = null_safe_join(counted(values), wanted, place, "inner")
    first = col("_offset") + _exclusive_running_sum("_rows", "_value", place)
    return (
        candidates.withColumn("_first", first)
        .groupBy(*by)
        .agg(
            *(_interpolate(at).alias(name) for name, at in positions.items()),
            *(F.max(name).alias(name) for name in moments),
        )
    )


def _with_summary_stats(buckets: DataFrame, group: WindowSpec) -> DataFrame:
    """Add the group's ``MOMENTS``. Its spread is that within the buckets plus that between them."""
    rows, total = col("_rows"), col("_total")
    squares = F.sum(rows * (col("_var_pop") + (col("_avg") - col("mean")) ** 2)).over(
        group
    )
    return buckets.withColumn(
        "mean", F.sum(rows * col("_avg")).over(group) / total
    ).withColumns(
        {
            "value_count": total,
            "std": sqrt(try_divide(squares, total - 1)),
            "min": F.min("_min").over(group),
            "max": F.max("_max").over(group),
        }
    )


def _contains_rank(rank: Column, first: str, rows: str) -> Column:
    return (rank >= col(first)) & (rank < col(first) + col(rows))


def _interpolate(at: Column) -> Column:
    low, high = (
        F.max(when(_contains_rank(side(at), "_first", "_rows"), col("_value")))
        for side in (floor, ceil)
    )
    return when(low == high, low).otherwise(low + (high - low) * F.max(at - floor(at)))
