"""Counting and flagging duplicate rows. Nulls compare equal to each other, as do NaNs.

A window partitioned by the duplicate key would send a whole group to one task. These operators
count each group first, so partial aggregation shrinks it before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, struct

from stallbook.functions.columns import column
from stallbook.operators.joins import null_safe_join
from stallbook.operators.salting import COPIES_PER_CHUNK, hot_keys, replicate_rows

DUPLICATE_FLAG_COLUMN = "is_duplicate"


def count_distinct_combinations(col_names: Sequence[str]) -> Column:
    """Return an aggregate counting distinct value combinations, including those with nulls."""
    return count_distinct(struct(*map(column, col_names)))


def count_duplicate_rows(col_names: Sequence[str]) -> Column:
    """Return an aggregate counting the rows that deduplicating on ``col_names`` would remove."""
    return count("*") - count_distinct_combinations(col_names)


def flag_all_duplicates(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Flag every row that shares its ``subset`` values with another row, including the first."""
    duplicate_keys_df = (
        df.groupBy(*map(column, subset))
        .agg((count("*") > 1).alias(DUPLICATE_FLAG_COLUMN))
        .filter(col(DUPLICATE_FLAG_COLUMN))
    )
    flagged_df = null_safe_join(
        df, duplicate_keys_df, subset, "left", hot_keys(df, *subset)
    )
    return flagged_df.fillna({DUPLICATE_FLAG_COLUMN: False})


def flag_duplicates_except_first(
    df: DataFrame,
    subset: Sequence[str] | None = None,
    order_by: Sequence[str] = (),
    copies_per_chunk: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Flag all but one row of each group with equal ``subset`` values (default: all columns).

    DataFrames have no inherent row order, so the unflagged row is the one that sorts first by
    ``order_by`` and then by all columns.
    """
    columns = [column(name) for name in df.columns]
    row_counts_df = df.groupBy(*columns).agg(count("*").alias("_copies"))
    is_duplicate = col("_copy") > 0
    if subset is not None:
        sort_key = struct(struct(*map(column, order_by)), struct(*columns))
        first_rows_df = df.groupBy(*map(column, subset)).agg(
            F.min(sort_key).alias("_keeper")
        )
        row_counts_df = null_safe_join(
            row_counts_df, first_rows_df, subset, "inner", hot_keys(df, *subset)
        )
        is_duplicate |= sort_key != col("_keeper")
    return replicate_rows(row_counts_df, copies_per_chunk).select(
        *columns, is_duplicate.alias(DUPLICATE_FLAG_COLUMN)
    )
