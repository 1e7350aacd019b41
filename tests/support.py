"""Helpers for building small tables and comparing results."""

import datetime
import math
import re
from collections.abc import Iterable, Mapping
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from stallbook.schemas import MONEY, SCHEMAS, TIMESTAMP

SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def create_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of the named table.

    Missing columns default to null. Timestamps and monetary amounts may be given as strings.
    """
    parsers = {TIMESTAMP: datetime.datetime.fromisoformat, MONEY: Decimal}

    def parse_value(column: str, value):
        parser = parsers.get(SCHEMAS[name][column].dataType)
        return parser(value) if parser and isinstance(value, str) else value

    rows = [
        {column: parse_value(column, row.get(column)) for column in SCHEMAS[name].names}
        for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[name]))


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all declared tables as Parquet and return the folder. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    """Read a Parquet table from ``folder`` as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def run_sql(folder: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB against the tables in ``folder``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM read_parquet('{folder}/{name}.parquet')"
        )
    return connection.execute(sql)


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and optionally selecting ``columns``."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan. After an action, this is the final plan that was executed."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.split("== Initial Plan ==")[0]


def assert_same_rows(
    actual: Iterable, expected: Iterable, ordered: bool = False
) -> None:
    """Assert that the rows are equal, comparing floats with a tolerance of 1e-9."""
    actual, expected = (list(map(tuple, rows)) for rows in (actual, expected))
    if not ordered:
        actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_equal, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the SQL result.

    Row order is checked only if the query has a top-level ORDER BY.
    """
    expected = run_sql(folder, sql)
    expected_dtypes = [
        (name, str(dtype).lower()) for name, dtype, *_ in expected.description
    ]
    assert result_df.dtypes == [
        (name, SPARK_TYPE_NAMES.get(dtype, dtype)) for name, dtype in expected_dtypes
    ]
    ordered = re.search(r"^ORDER BY", sql, re.MULTILINE) is not None
    assert_same_rows(result_df.collect(), expected.fetchall(), ordered)


def _values_equal(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted


def _sort_key(row: tuple) -> list[str]:
    return [
        (
            f"{float(value) + 0.0:.9g}"
            if isinstance(value, (int, float, Decimal))
            else repr(value)
        )
        for value in row
    ]
