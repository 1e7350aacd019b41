"""Shared helpers for casting columns, building row keys and checkpointing DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64

from stallbook.functions.columns import column
from stallbook.session import new_scratch_path
from stallbook.sources.files import materialize


def as_long_id(name: str) -> Column:
    """Cast an integer id column to long."""
    return column(name).cast("long")


def as_utf8_bytes(name: str) -> Column:
    """Return a text column's raw UTF-8 bytes, treating null as empty."""
    return coalesce(column(name).cast("string"), lit("")).cast("binary")


def as_valid_text(name: str) -> Column:
    """Sanitize a text column for Python: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(column(name).cast("string"), lit("")))


def row_key(id_column: str, text_column: str) -> Column:
    """Build a compact (id, text hash) key that also distinguishes rows with null or duplicate ids."""
    return struct(
        as_long_id(id_column).alias("doc_id"),
        xxhash64(as_utf8_bytes(text_column)).alias("text_hash"),
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder so that it survives executor loss."""
    return materialize(df, new_scratch_path(df.sparkSession))
