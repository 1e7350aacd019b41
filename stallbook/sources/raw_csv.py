"""Read a raw CSV delivery and validate every record against the declared schemas.

A delivery arrives either as CSV files or landed in a ``csv_records`` table. Files are first split
into the same record format, so one parser handles both at any size. Columns are mapped by each
file's own header, unknown columns pass through as strings, empty fields become null and nothing is
trimmed. Amounts are rounded to cents, with ties away from zero. A record is invalid if it has the
wrong number of fields or a value that cannot be parsed as its type. The whole record is then
rejected with a reason; an invalid value is never silently converted to null.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    count,
    format_string,
    get,
    lit,
    nullif,
    posexplode,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from stallbook.functions import csv_text
from stallbook.functions.columns import column
from stallbook.functions.numbers import coalesce_zero
from stallbook.operators.joins import lookup_join
from stallbook.operators.reshape import create_empty_df, unpivot_rows, union_with_label
from stallbook.schemas import CORE_SCHEMAS, CORE_TABLES, REJECTED_SCHEMA, STRING
from stallbook.session import map_concurrently, new_scratch_path
from stallbook.sources import files
from stallbook.sources.csv_lines import MAX_RECORD_BYTES, lines_to_records
from stallbook.sources.marketplace import Marketplace, Source, table_path

# Session config keys that override the two limits above which a job fails its input as invalid CSV.
MAX_RECORD_BYTES_KEY = "spark.stallbook.csv.maxRecordBytes"
MAX_HEADER_CELLS_KEY = "spark.stallbook.csv.maxHeaderCells"
# More distinct header cells than this means that files start with data instead of a header.
MAX_HEADER_CELLS = 10_000

_FILE_COLUMN = "_file"
_REJECTION_COLUMN = "_rejection"


@dataclass(frozen=True)
class ValidatedTable:
    """The typed records of one table, with rejection details for the invalid ones.

    ``arrived`` holds ``rows_read`` per ``file_name``, counted before parsing.
    """

    records: DataFrame
    arrived: DataFrame

    def good(self) -> DataFrame:
        """Return the valid records, with the declared columns first and then any others."""
        return self.records.filter(col(_REJECTION_COLUMN).isNull()).drop(
            _FILE_COLUMN, _REJECTION_COLUMN
        )

    def good_per_file(self) -> DataFrame:
        """Return the ``count`` of valid records per ``file_name``, omitting files with none."""
        valid_df = self.records.filter(col(_REJECTION_COLUMN).isNull())
        return valid_df.groupBy(col(_FILE_COLUMN).alias("file_name")).count()

    def rejected(self) -> DataFrame:
        """Return invalid records: ``file_name``, ``record_no``, ``record_text`` and ``reason``."""
        return self.records.filter(col(_REJECTION_COLUMN).isNotNull()).select(
            f"{_REJECTION_COLUMN}.*"
        )

    def parsed_once(self) -> ValidatedTable:
        """Return a materialized copy, so valid and rejected records are read without reparsing."""
        scratch_path = new_scratch_path(self.records.sparkSession)
        return ValidatedTable(
            files.materialize(self.records, scratch_path), self.arrived
        )


@dataclass(frozen=True)
class CsvFiles:
    """A delivery of CSV files in one directory.

    A table matches ``<table>.csv``, ``<table>_<number>.csv`` or a ``<table>`` directory, unless
    ``patterns`` overrides its glob. Matching is case-sensitive.
    """

    folder: str
    patterns: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown_tables := sorted(set(self.patterns) - set(CORE_TABLES)):
            raise ValueError(
                f"{', '.join(unknown_tables)} is none of {', '.join(CORE_TABLES)}"
            )

    def find(self, spark: SparkSession, table: str) -> str | None:
        """Return the glob that matches the table's files, or None if there are none."""
        default_patterns = [f"{table}/*", table + "{,_[0-9]*}.csv*"]
        patterns = (
            [self.patterns[table]] if table in self.patterns else default_patterns
        )
        paths = (f"{self.folder.rstrip('/')}/{pattern}" for pattern in patterns)
        return next((path for path in paths if files.exists(spark, path)), None)


RawSource = Source | CsvFiles


def read_delivery(
    spark: SparkSession, source: RawSource, tables: Sequence[str] = CORE_TABLES
) -> dict[str, ValidatedTable]:
    """Read and validate the ``tables`` present in the delivery, ignoring completely empty files.

    A directory path is read from its ``csv_records`` table if it has one, otherwise as CSV files.
    """
    if not isinstance(source, CsvFiles):
        if _has_landed_records(spark, source):
            return read_records(Marketplace.open(spark, source)["csv_records"], tables)
        source = CsvFiles(str(source))
    paths = {table: path for table in tables if (path := source.find(spark, table))}
    if not paths:
        raise FileNotFoundError(
            f"{source.folder} holds no CSV files of {', '.join(tables)}"
        )
    results = map_concurrently(
        spark, lambda table: _read_files(spark, paths[table], table), paths
    )
    return {table: validated for table, validated in results.items() if validated}


def read_records(
    records_df: DataFrame, tables: Sequence[str] = CORE_TABLES
) -> dict[str, ValidatedTable]:
    """Parse landed records. Each is a separate row, so a file of any size is read in parallel."""
    records_df = records_df.filter(col("table_name").isin(*tables))
    text = col("record_text")
    is_header = col("record_no") == 0
    column_names = csv_text.split_fields(csv_text.strip_bom(text))
    headers_df = records_df.filter(is_header).select(
        "table_name", "file_name", transform(column_names, _column_name).alias("header")
    )
    data_df = records_df.filter(~is_header).withColumn(
        "fields", csv_text.split_fields(text)
    )
    cells_by_table = _header_cells(headers_df)
    return map_concurrently(
        records_df.sparkSession,
        lambda table: _parse_records(data_df, headers_df, cells_by_table[table], table),
        [table for table in tables if table in cells_by_table],
    )


def union_rejected_records(
    spark: SparkSession, delivery: Mapping[str, ValidatedTable]
) -> DataFrame:
    """Union the rejected records of all tables, adding a ``table_name`` column."""
    if not delivery:
        return create_empty_df(spark, REJECTED_SCHEMA)
    return union_with_label(
        "table_name",
        {name: validated.rejected() for name, validated in delivery.items()},
    )


def _has_landed_records(spark: SparkSession, source: Source) -> bool:
    return isinstance(source, Marketplace) or files.exists(
        spark, table_path(source, "csv_records")
    )


def _column_name(name: Column, place: Column) -> Column:
    """Default an empty column name to ``_c<index>``, as Spark's CSV reader does."""
    return when(name == "", concat(lit("_c"), place.cast(STRING))).otherwise(name)


def _header_cells(headers_df: DataFrame) -> dict[str, list[Row]]:
    """Collect each table's distinct header cells: ``name``, index (``place``) and header ``width``."""
    limit = int(
        headers_df.sparkSession.conf.get(MAX_HEADER_CELLS_KEY, None) or MAX_HEADER_CELLS
    )
    cells = (
        headers_df.select(
            "table_name",
            size("header").alias("width"),
            posexplode("header").alias("place", "name"),
        )
        .distinct()
        .take(limit + 1)
    )
    if len(cells) > limit:
        raise ValueError(f"The headers differ too much; see {MAX_HEADER_CELLS_KEY}")
    cells_by_table = defaultdict(list)
    for cell in sorted(cells, key=lambda cell: (cell.place, cell.name)):
        cells_by_table[cell.table_name].append(cell)
    return cells_by_table


def _parse_records(
    data_df: DataFrame, headers_df: DataFrame, header_cells: list[Row], table: str
) -> ValidatedTable:
    table_filter = col("table_name") == table
    data_df = data_df.filter(table_filter)
    headers_df = headers_df.filter(table_filter)
    all_records_df = data_df.unionByName(headers_df, allowMissingColumns=True)
    row_counts_df = all_records_df.groupBy("file_name").agg(
        count("record_no").alias("rows_read")
    )
    names = [cell.name for cell in header_cells]
    if all(cell.width == len(header_cells) for cell in header_cells):
        # All files have the same header, so column positions are constant and no join is needed.
        expected_count = lit(len(names))
        positions = {name: names.index(name) for name in names}
    else:
        data_df = lookup_join(
            data_df, headers_df.select("file_name", "header"), "file_name"
        )
        expected_count = coalesce_zero(array_size("header"))
        positions = {
            name: array_position("header", name).cast("int") - 1 for name in names
        }

    fields = col("fields")
    field_count = array_size("fields")
    validated_df = _cast_and_validate(
        data_df,
        CORE_SCHEMAS[table],
        texts={
            name: nullif(get(fields, position), lit(""))
            for name, position in positions.items()
        },
        malformed=when(
            field_count != expected_count,
            format_string("%d fields instead of %d", field_count, expected_count),
        ),
    )
    return ValidatedTable(validated_df, row_counts_df)


def _read_files(spark: SparkSession, path: str, table: str) -> ValidatedTable | None:
    base_dir, _, file_glob = path.rpartition("/")
    lines_df = spark.read.text(base_dir, lineSep="\n", pathGlobFilter=file_glob)
    limit = int(spark.conf.get(MAX_RECORD_BYTES_KEY, None) or MAX_RECORD_BYTES)
    records_df = lines_to_records(lines_df, limit).withColumn("table_name", lit(table))
    return read_records(
        files.materialize(records_df, new_scratch_path(spark)), [table]
    ).get(table)


def _cast_and_validate(
    df: DataFrame, schema: StructType, texts: Mapping[str, Column], malformed: Column
) -> DataFrame:
    """Cast ``texts`` to their declared types and record the first error of each invalid record."""
    origin = struct("file_name", "record_no", "record_text")
    dtypes = {schema_field.name: schema_field.dataType for schema_field in schema}
    dtypes |= {name: STRING for name in texts if name not in dtypes}
    # The generator in ``unpivot_rows`` blocks predicate pushdown, so each record is split once
    # instead of again for every column that a filter references.
    null_defaults = dict.fromkeys(dtypes, lit(None).cast(STRING))
    split_df = unpivot_rows(
        df, [{**null_defaults, **texts, "_origin": origin, "_malformed": malformed}]
    )

    parsed_cols = {
        name: csv_text.parse_strictly(column(name), dtype)
        for name, dtype in dtypes.items()
    }
    cast_errors = (
        when(
            column(name).isNotNull() & parsed_cols[name].isNull(),
            f"{name} is not a valid {dtype.simpleString()}",
        )
        for name, dtype in dtypes.items()
        if dtype != STRING
    )
    reason = coalesce("_malformed", *cast_errors)
    return split_df.select(
        *(value.alias(name) for name, value in parsed_cols.items()),
        col("_origin.file_name").alias(_FILE_COLUMN),
        when(reason.isNotNull(), col("_origin").withField("reason", reason)).alias(
            _REJECTION_COLUMN
        ),
    )
