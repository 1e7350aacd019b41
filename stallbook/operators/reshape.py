"""Reshaping wide rows and single-pass aggregates into long-format reports."""

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, stack, struct, to_json
from pyspark.sql.types import StructType

# One output row, mapping each column name to a literal or an expression. Row specs passed together
# must have the same column names and types.
RowSpec = Mapping[str, Any]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    label_col: str, dfs_by_label: Mapping[str, DataFrame]
) -> DataFrame:
    """Union the DataFrames, adding a leading ``label_col`` that identifies each row's source."""
    return union_all(
        df.select(lit(label).alias(label_col), "*")
        for label, df in dfs_by_label.items()
    )


def unpivot_rows(
    df: DataFrame, row_specs: Iterable[RowSpec], keep: Iterable[str] = ()
) -> DataFrame:
    """Unpivot each input row into one row per spec, repeating the ``keep`` columns."""
    return df.select(*keep, _stack_expr(row_specs))


def build_aggregate_report(df: DataFrame, row_specs: Iterable[RowSpec]) -> DataFrame:
    """Build a report of global aggregates in a single scan, with one row per spec."""
    return df.agg(_stack_expr(row_specs))


def build_metric_report(df: DataFrame, metrics: Mapping[str, Column]) -> DataFrame:
    """Build an aggregate report of ``(metric, value)`` rows, with values cast to string."""
    return build_aggregate_report(
        df,
        (
            {"metric": name, "value": value.cast("string")}
            for name, value in metrics.items()
        ),
    )


def create_literal_df(spark: SparkSession, row_specs: Iterable[RowSpec]) -> DataFrame:
    """Create a small DataFrame of literals, such as report labels, without a Python worker."""
    return unpivot_rows(spark.range(1, numPartitions=1), row_specs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(lit(None).cast(f.dataType).alias(f.name) for f in schema)
    )


def to_json_rows(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON ``record``, so tables with different schemas can be unioned."""
    return df.select(
        to_json(struct("*"), {"ignoreNullFields": "false"}).alias("record")
    )


def _stack_expr(row_specs: Iterable[RowSpec]) -> Column:
    row_specs = list(row_specs)
    col_names = list(row_specs[0])
    value_exprs = (lit(spec[name]) for spec in row_specs for name in col_names)
    return stack(lit(len(row_specs)), *value_exprs).alias(*col_names)
