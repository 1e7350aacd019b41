"""Skew-safe joins for inputs where one key accounts for a large share of the rows.

The queries use two patterns:

* For totals, both sides are first reduced to one row per key (``deduplicate_by_key`` or any
  aggregate) and the counts are multiplied afterwards. Partial aggregation shrinks a hot key
  before the shuffle, and duplicate rows cause no join fan-out.
* For row-level joins, ``lookup_join`` and ``skew_safe_left_join`` detect hot keys in a sample
  and salt them (see ``stallbook.operators.salting``). Without hot keys they are plain
  joins.

Neither forces a broadcast: Spark broadcasts a side when its size allows, and shuffles it
otherwise. Only ``join_small_lookup`` adds a broadcast hint, after checking the size itself.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, count, first

from stallbook.functions.columns import ColumnOrName, column
from stallbook.operators.salting import (
    NO_HOT_KEYS,
    HotKeys,
    find_hot_join_keys,
    hot_keys,
    replicate_rows,
    salt_join_sides,
)
from stallbook.session import estimate_input_bytes, new_scratch_path
from stallbook.sources.files import materialize

MAX_BROADCAST_LOOKUP_BYTES = 1 << 20


def deduplicate_by_key(
    df: DataFrame, key: str, *columns: ColumnOrName, count_as: str | None = None
) -> DataFrame:
    """Return one row per key, assuming that rows with the same key are exact duplicates.

    Only ``key`` and ``columns`` are kept. ``count_as`` names an extra column for the row count
    per key, which is the weight that the row would have had in a plain join.
    """
    projected_df = df.select(key, *columns)
    first_values = [first(name).alias(name) for name in projected_df.columns[1:]]
    deduplicated_df = projected_df.groupBy(key).agg(
        *first_values, count("*").alias(count_as or "_copies")
    )
    return deduplicated_df if count_as else deduplicated_df.drop("_copies")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key, salting any hot keys.

    Supports inner, left, semi and anti joins. By default, ``df`` is sampled for hot keys. If it is
    expensive to compute, pass the ``hot_keys`` of its stored source table as ``hot``.
    """
    hot = find_hot_join_keys(df, lookup_df, key) if hot is None else hot
    df, lookup_df, salt_cols = salt_join_sides(df, lookup_df, [key], hot)
    joined_df = df.join(lookup_df, [key, *salt_cols], how)
    return joined_df.drop(*salt_cols) if salt_cols else joined_df


def join_small_lookup(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join a lookup table, broadcasting it if its estimated size is within the limit."""
    if estimate_input_bytes(lookup_df) <= MAX_BROADCAST_LOOKUP_BYTES:
        return df.join(broadcast(lookup_df), key, "left")
    return lookup_join(df, lookup_df, key)


def skew_safe_left_join(
    left_df: DataFrame, right_df: DataFrame, key: str, hot: HotKeys | None = None
) -> DataFrame:
    """Left join when either side may have hot keys. See ``lookup_join`` for ``hot``.

    If the right side has a hot key, its identical rows are first deduplicated and counted. The
    left side is salted against those few rows, and the duplicates are restored after the join.
    The right side is salted instead only for keys with very many distinct right rows.
    """
    right_df = right_df.filter(column(key).isNotNull())
    hot_left = find_hot_join_keys(left_df, right_df, key) if hot is None else hot
    hot_right = hot_keys(right_df, key)
    if not hot_right:
        return lookup_join(left_df, right_df, key, "left", hot_left)

    right_counts_df = right_df.groupBy(*map(column, right_df.columns)).agg(
        count("*").alias("_copies")
    )
    right_counts_df = materialize(
        right_counts_df, new_scratch_path(right_df.sparkSession)
    )
    joined_df = _salted_left_join(
        left_df,
        right_counts_df,
        key,
        hot_left | hot_right,
        hot_keys(right_counts_df, key),
    )
    return replicate_rows(joined_df.fillna({"_copies": 1})).drop("_copy")


def _salted_left_join(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    hot_left: HotKeys,
    hot_right: HotKeys,
) -> DataFrame:
    """Left join, salting the right side for ``hot_right`` and the left side for other hot keys.

    With the right side salted, no single task can tell that a left row is unmatched, so unmatched
    rows are found with a separate anti join.
    """
    if not hot_right:
        return lookup_join(left_df, right_df, key, "left", hot_left)
    unmatched_df = lookup_join(
        left_df, right_df.select(key).distinct(), key, "left_anti", hot_left
    )
    left_df, right_df, left_salt_cols = salt_join_sides(
        left_df, right_df, [key], hot_left - hot_right, "_left_salt"
    )
    right_df, left_df, right_salt_cols = salt_join_sides(
        right_df, left_df, [key], hot_right, "_right_salt"
    )
    matched_df = left_df.join(right_df, [key, *left_salt_cols, *right_salt_cols]).drop(
        *left_salt_cols, *right_salt_cols
    )
    return matched_df.unionByName(unmatched_df, allowMissingColumns=True)


def null_safe_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Join on ``keys`` with null-safe equality. ``hot`` holds the left side's ``hot_keys``."""
    left_df, right_df, salt_cols = salt_join_sides(left_df, right_df, keys, hot)
    right_key_aliases = {
        key: f"_right_key_{i}" for i, key in enumerate([*keys, *salt_cols])
    }
    join_conditions = [
        column(key).eqNullSafe(col(alias)) for key, alias in right_key_aliases.items()
    ]
    joined_df = left_df.join(
        right_df.withColumnsRenamed(right_key_aliases), join_conditions, how
    )
    return joined_df.drop(*salt_cols, *right_key_aliases.values())
