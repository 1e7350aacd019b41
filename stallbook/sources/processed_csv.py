"""The processed layer: CSV datasets with headers that round-trip through a write and a read.

Duplicate rows, fractional seconds, cents, quotes, line breaks, surrounding whitespace and leading
zeros are all preserved. The only exception is that empty strings are read back as null.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from stallbook.functions.columns import column
from stallbook.functions.csv_text import CSV_OPTIONS
from stallbook.schemas import STRING

# An explicit line separator stops the reader from normalizing line endings inside values.
_CSV_OPTIONS = {**CSV_OPTIONS, "lineSep": "\n", "emptyValue": "", "multiLine": "true"}

# Multiline CSV files are not splittable (one task reads each file), so cap their size.
ROWS_PER_FILE = 1_000_000


def write_processed(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at ``path`` and read it back with the schema of ``df``."""
    string_df = df.select(*(column(name).cast(STRING) for name in df.columns))
    string_df.write.mode("overwrite").options(
        **_CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    ).csv(path)
    return _read(df.sparkSession, path, df.schema)


def read_processed(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a dataset with the types in ``schema``. Undeclared columns are read as strings."""
    header = spark.read.options(**_CSV_OPTIONS).csv(path).columns
    fields = [
        schema[name] if name in schema.names else StructField(name, STRING)
        for name in header
    ]
    return _read(spark, path, StructType(fields))


def _read(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    string_schema = StructType([StructField(name, STRING) for name in schema.names])
    string_df = spark.read.options(**_CSV_OPTIONS, mode="FAILFAST").csv(
        path, string_schema
    )
    return string_df.select(
        *(column(field.name).cast(field.dataType) for field in schema)
    )
