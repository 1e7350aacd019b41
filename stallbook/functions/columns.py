"""Helpers for referencing columns whose names and types are only known at runtime."""

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan
from pyspark.sql.types import DoubleType, FloatType, StructField

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a name to a Column, escaping dots and backticks. Return a Column unchanged."""
    if isinstance(value, str):
        return col("`" + value.replace("`", "``") + "`")
    return value


def is_missing(field: StructField) -> Column:
    """Return true where the value is null or, for floating-point columns, NaN."""
    value = column(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return value.isNull() | isnan(value)
    return value.isNull()
