"""Comparing the keys of several tables without joining them.

``key_counts`` shuffles each table's keys once. Orphan keys, key overlap and join cardinality are
then aggregates over its result, regardless of how many table pairs are compared or how many rows
an actual join would produce.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from stallbook.functions.numbers import coalesce_zero
from stallbook.operators.reshape import union_all

KEY_COLUMN = "key"


def key_counts(tables: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per value of ``key``, including null, with a row count column per table."""
    keys_df = union_all(
        df.select(col(key).alias(KEY_COLUMN), lit(table_index).alias("table_number"))
        for table_index, df in enumerate(tables.values())
    )
    return keys_df.groupBy(KEY_COLUMN).agg(
        *(
            count_if(col("table_number") == table_index).alias(table_name)
            for table_index, table_name in enumerate(tables)
        )
    )


def _key_exists_in(table_name: str) -> Column:
    return col(KEY_COLUMN).isNotNull() & (col(table_name) > 0)


def row_count(table_name: str) -> Column:
    """Return an aggregate counting the table's rows."""
    return coalesce_zero(F.sum(table_name))


def distinct_keys(table_name: str) -> Column:
    """Return an aggregate counting the table's distinct non-null keys."""
    return count_if(_key_exists_in(table_name))


def shared_keys(left_table: str, right_table: str) -> Column:
    """Return an aggregate counting the distinct non-null keys present in both tables."""
    return count_if(_key_exists_in(left_table) & _key_exists_in(right_table))


def orphan_keys(left_table: str, right_table: str) -> Column:
    """Return an aggregate counting distinct non-null left keys missing from the right table."""
    return count_if(_key_exists_in(left_table) & ~_key_exists_in(right_table))


def certain_orphan_keys(left_table: str, right_table: str) -> Column:
    """Return ``orphan_keys`` with SQL ``NOT IN`` semantics: 0 if any right key is null."""
    right_has_null_key = count_if(col(KEY_COLUMN).isNull() & (col(right_table) > 0)) > 0
    return when(right_has_null_key, 0).otherwise(orphan_keys(left_table, right_table))


def count_outer_join_rows(left_table: str, right_table: str) -> Column:
    """Return an aggregate counting the rows that a left outer join of the tables would produce."""
    fan_out = when(_key_exists_in(right_table), col(right_table)).otherwise(1)
    return coalesce_zero(F.sum(col(left_table) * fan_out))
