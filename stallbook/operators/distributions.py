"""Frequency tables, histograms and box plots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    map_from_entries,
    percentile,
    sequence,
    struct,
    try_element_at,
    when,
)

from stallbook.functions.columns import column
from stallbook.functions.numbers import coalesce_zero

WHISKER_IQR_MULTIPLIER = 1.5


def value_counts(df: DataFrame, col_name: str, count_as: str = "count") -> DataFrame:
    """Count the rows for each non-null value of a column."""
    return (
        df.filter(column(col_name).isNotNull())
        .groupBy(column(col_name))
        .agg(count("*").alias(count_as))
    )


def _frequencies(df: DataFrame, col_name: str) -> DataFrame:
    return value_counts(
        df.select(column(col_name).alias("value")), "value", "frequency"
    )


def histogram(df: DataFrame, col_name: str, num_bins: int) -> DataFrame:
    """Compute equal-width bins over the range of a small-integer column, such as a day count.

    Returns ``bin`` (1-based), ``lower_bound``, ``upper_bound`` and ``count``, including empty
    bins. Each bin includes its lower bound, and the last also includes its upper bound. If all
    values are equal, the range is padded by 0.5 on each side. The arithmetic is exact, so rounding
    cannot assign a boundary value to the wrong bin.
    """
    min_value, max_value = (
        agg_fn("value").over(Window.partitionBy()) for agg_fn in (F.min, F.max)
    )
    padding = when(min_value == max_value, 0.5).otherwise(0).cast("decimal(1,1)")
    frequencies_df = _frequencies(df, col_name).withColumns(
        {"low": min_value - padding, "span": max_value - min_value + padding * 2}
    )

    bin_index = call_function(
        "div", (col("value") - col("low")) * num_bins, col("span")
    )
    bin_counts_df = (
        frequencies_df.groupBy(
            "low", "span", least(bin_index + 1, lit(num_bins)).cast("int").alias("bin")
        )
        .agg(F.sum("frequency").alias("count"))
        .groupBy("low", "span")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
    )

    bin_number = col("bin")
    lower_bound, upper_bound = (
        (col("low") + col("span") * edge_index / num_bins).cast("decimal(12,3)")
        for edge_index in (bin_number - 1, bin_number)
    )
    return bin_counts_df.withColumn(
        "bin", explode(sequence(lit(1), lit(num_bins)))
    ).select(
        "bin",
        lower_bound.alias("lower_bound"),
        upper_bound.alias("upper_bound"),
        coalesce_zero(try_element_at("counts", bin_number)).alias("count"),
    )


def box_stats(df: DataFrame, col_name: str) -> DataFrame:
    """Return one row with the quartiles, whiskers and outlier counts of a small-integer column.

    Whiskers end at the furthest values within 1.5 interquartile ranges of the box. The input is
    scanned once, and all statistics are computed from its frequency table.
    """
    value = col("value")
    frequency = col("frequency")
    quartiles = percentile(value, [0.25, 0.5, 0.75], frequency).over(
        Window.partitionBy()
    )
    q1, median, q3 = (col("quartiles")[i] for i in range(3))
    low_fence = q1 - (q3 - q1) * WHISKER_IQR_MULTIPLIER
    high_fence = q3 + (q3 - q1) * WHISKER_IQR_MULTIPLIER
    inlier_value = when(value.between(low_fence, high_fence), value)
    return (
        _frequencies(df, col_name)
        .withColumn("quartiles", quartiles)
        .agg(
            coalesce_zero(F.sum(frequency)).alias("count"),
            F.max(q1).alias("q1"),
            F.max(median).alias("median"),
            F.max(q3).alias("q3"),
            F.min(inlier_value).alias("whisker_low"),
            F.max(inlier_value).alias("whisker_high"),
            coalesce_zero(F.sum(when(value < low_fence, frequency))).alias(
                "outliers_low"
            ),
            coalesce_zero(F.sum(when(value > high_fence, frequency))).alias(
                "outliers_high"
            ),
        )
    )
