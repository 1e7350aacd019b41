"""Data profiling for any table: sample rows, missing values and summary statistics."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnan,
    isnull,
    length,
    lit,
    percentile_approx,
    struct,
    when,
)
from pyspark.sql.types import NumericType, StructField, TimestampNTZType

from stallbook.functions.columns import column, is_missing
from stallbook.functions.numbers import coalesce_zero
from stallbook.functions.times import format_timestamp
from stallbook.operators.ordering import exact_quantiles
from stallbook.operators.reshape import (
    RowSpec,
    to_json_rows,
    create_literal_df,
    unpivot_rows,
    build_aggregate_report,
    union_all,
    union_with_label,
)

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


@dataclass(frozen=True)
class Series:
    """A column expression over a table, with the labels that identify it in a summary.

    Series that share the same ``table`` object are read in one scan.
    """

    labels: Mapping[str, str]
    table: DataFrame
    value: Column


def numeric_series(table_name: str, df: DataFrame) -> list[Series]:
    """Return a series for each numeric column."""
    return [
        Series(
            {"table_name": table_name, "column_name": field.name},
            df,
            column(field.name),
        )
        for field in df.schema
        if isinstance(field.dataType, NumericType)
    ]


def text_series(table_name: str, df: DataFrame) -> list[Series]:
    """Return a series for each column cast to string, with timestamps at second precision."""
    return [
        Series(
            {"table_name": table_name, "column_name": field.name},
            df,
            _cast_to_string(field),
        )
        for field in df.schema
    ]


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """Return up to ``n`` arbitrary rows as JSON ``record`` values, reading only the files needed."""
    records = [row.record for row in to_json_rows(df).take(n)]
    records_array = lit(records).cast("array<string>")
    return df.sparkSession.range(1, numPartitions=1).select(
        explode(records_array).alias("record")
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, data type, table dimensions and missing value count."""
    row_count = count("*")

    def build_profile_rows(df: DataFrame) -> Iterator[RowSpec]:
        for position, field in enumerate(df.schema, start=1):
            missing_count = count_if(is_missing(field))
            yield {
                "column_name": field.name,
                "position": position,
                "dtype": field.dataType.simpleString(),
                "row_count": row_count,
                "column_count": len(df.schema),
                "non_null": row_count - missing_count,
                "null_count": missing_count,
            }

    profiles = {
        table_name: build_aggregate_report(df, build_profile_rows(df))
        for table_name, df in tables.items()
    }
    return union_with_label("table_name", profiles)


def audit_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row, null and distinct counts, plus total length for string columns.

    Compare these metrics before and after a transfer to detect lost or changed data.
    """
    series = [
        Series(
            {"table_name": table_name, "column_name": column_name, "dtype": dtype},
            df,
            # Adding zero normalizes -0.0 to 0.0, so the two stay equal when cast to string.
            column(column_name) + 0 if dtype == "double" else column(column_name),
        )
        for table_name, df in tables.items()
        for column_name, dtype in df.dtypes
    ]
    counts_df = (
        _unpivot_series(series, "string")
        .groupBy("series")
        .agg(
            count("*").alias("row_count"),
            count_if(isnull("value")).alias("null_count"),
            count_distinct("value").alias("distinct_count"),
            F.sum(length("value")).alias("total_chars"),
        )
    )
    return (
        _join_series_labels(series, counts_df)
        .fillna(0)
        .withColumn("total_chars", when(col("dtype") == "string", col("total_chars")))
        .drop("series", "dtype")
    )


def describe_numeric_series(series: Sequence[Series]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, max and exact quartiles per series."""
    summary_df = exact_quantiles(
        _non_null_values(series, "double"),
        "value",
        QUARTILES,
        ["series"],
        len(series),
        with_moments=True,
    )
    labelled_df = _join_series_labels(series, summary_df).fillna({"value_count": 0})
    stat_cols = ("value_count", "mean", "std", "min", *QUARTILES, "max")
    return labelled_df.select(*series[0].labels, *stat_cols)


def approximate_percentiles(
    series: Sequence[Series], percentiles: Sequence[int], accuracy: int = 10_000
) -> DataFrame:
    """Estimate percentiles per series in one scan, with a rank error of at most ``n / accuracy``."""
    fractions = [percentile / 100 for percentile in percentiles]
    estimates_df = (
        _non_null_values(series, "double")
        .filter(~isnan("value"))
        .groupBy("series")
        .agg(
            count("*").alias("value_count"),
            percentile_approx("value", fractions, accuracy).alias("estimates"),
        )
    )
    row_specs = (
        {
            "percentile": percentile,
            "value_count": coalesce_zero("value_count"),
            "estimate": get("estimates", i),
        }
        for i, percentile in enumerate(percentiles)
    )
    return unpivot_rows(
        _join_series_labels(series, estimates_df), row_specs, keep=series[0].labels
    )


def describe_text_series(series: Sequence[Series]) -> DataFrame:
    """Compute count, distinct count and mode per series, breaking ties by the smallest value."""
    frequencies_df = (
        _non_null_values(series, "string").groupBy("series", "value").count()
    )
    summary_df = frequencies_df.groupBy("series").agg(
        F.sum("count").alias("value_count"),
        count("*").alias("unique_count"),
        F.min(struct(-col("count"), "value"))["value"].alias("top_value"),
        F.max("count").alias("top_count"),
    )
    return (
        _join_series_labels(series, summary_df)
        .fillna(0, ["value_count", "unique_count"])
        .drop("series")
    )


def _cast_to_string(field: StructField) -> Column:
    if isinstance(field.dataType, TimestampNTZType):
        return format_timestamp(field.name)
    return column(field.name).cast("string")


def _non_null_values(series: Sequence[Series], dtype: str) -> DataFrame:
    return _unpivot_series(series, dtype).filter(col("value").isNotNull())


def _unpivot_series(series: Sequence[Series], dtype: str) -> DataFrame:
    """Unpivot to long format, with a ``series`` index and a ``value`` cast to ``dtype``."""
    tables_by_id = {id(s.table): s.table for s in series}
    return union_all(
        unpivot_rows(
            df,
            (
                {"series": i, "value": s.value.cast(dtype)}
                for i, s in enumerate(series)
                if s.table is df
            ),
        )
        for df in tables_by_id.values()
    )


def _join_series_labels(series: Sequence[Series], *summary_dfs: DataFrame) -> DataFrame:
    """Left join summaries (at most one row per series) onto the labels, keeping empty series."""
    spark = series[0].table.sparkSession
    labelled_df = create_literal_df(
        spark, ({"series": i, **s.labels} for i, s in enumerate(series))
    )
    for summary_df in summary_dfs:
        labelled_df = labelled_df.join(broadcast(summary_df), "series", "left")
    return labelled_df
