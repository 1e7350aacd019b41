"""Load a folder of exported CSV files directly into staging, without renaming the files."""

import os
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from stallbook.functions.numbers import coalesce_zero
from stallbook.plans.cleaning import ReconciliationError, validate_delivery
from stallbook.plans.staging import replace_staging
from stallbook.schemas import CORE_TABLES
from stallbook.session import map_concurrently
from stallbook.sources.files import glob_file_sizes, materialize
from stallbook.sources.raw_csv import (
    ValidatedTable,
    CsvFiles,
    union_rejected_records,
    read_delivery,
)
from stallbook.sources.warehouse import Output, Warehouse

COUNT_COLUMNS = ("rows_read", "rows_rejected", "rows_loaded")


def load_export_folder(
    spark: SparkSession,
    source: str | os.PathLike | CsvFiles,
    output: Output = None,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the staging tables with an export's valid records and reconcile counts per file.

    Files are mapped to tables by name pattern (see ``CsvFiles``). Returns each file's table and
    its counts of records read, rejected and loaded, all null if no pattern matches. Bad records
    are written to ``rejected/export``. A table with no file keeps its existing rows and is listed
    in the ``export`` report. With ``strict``, a missing table or bad record fails the job before
    anything is overwritten.
    """
    export = source if isinstance(source, CsvFiles) else CsvFiles(os.fspath(source))
    table_by_path = _map_files_to_tables(spark, export)
    raw_delivery = read_delivery(spark, export) if any(table_by_path.values()) else {}
    delivery = map_concurrently(
        spark, lambda name: raw_delivery[name].parsed_once(), raw_delivery
    )
    validate_delivery(spark, delivery, strict)

    warehouse = Warehouse.open(spark, output)
    rejected = materialize(
        union_rejected_records(spark, delivery), warehouse.path("rejected", "export")
    )
    staged = replace_staging(
        warehouse, {name: table.good() for name, table in delivery.items()}
    )

    file_names = [path.rpartition("/")[2] for path in table_by_path]
    file_listing = _create_string_df(
        spark, file_name=file_names, table_name=list(table_by_path.values())
    )
    missing_tables = _create_string_df(
        spark, table_name=[name for name in CORE_TABLES if name not in delivery]
    )
    reconciliation = warehouse.report("export").replace_all(
        {
            "files": _reconcile_file_counts(file_listing, delivery, rejected),
            "missing_tables": missing_tables,
        }
    )["files"]

    staged_counts = map_concurrently(spark, lambda name: staged[name].count(), staged)
    for name, rows_read, rows_rejected, rows_loaded in (
        reconciliation.groupBy("table_name").sum(*COUNT_COLUMNS).collect()
    ):
        if name and not rows_read - rows_rejected == rows_loaded == staged_counts.get(
            name, 0
        ):
            raise ReconciliationError(
                f"{name}: {rows_read} read, {rows_rejected} rejected, {staged_counts[name]} stored"
            )
    return reconciliation


def _map_files_to_tables(
    spark: SparkSession, export: CsvFiles
) -> dict[str, str | None]:
    """Map each file path to its table name, or to None if the file is unmatched or hidden."""
    table_by_path = dict.fromkeys(
        glob_file_sizes(spark, f"{export.folder.rstrip('/')}/*")
    )
    for table in CORE_TABLES:
        pattern = export.find(spark, table)
        for path in glob_file_sizes(spark, pattern) if pattern else ():
            if table_by_path.get(path):
                raise ValueError(
                    f"{path} matches the patterns of {table_by_path[path]} and {table}"
                )
            # Spark skips files with these prefixes, treating them as markers or checksums.
            is_hidden = path.rpartition("/")[2].startswith(("_", "."))
            table_by_path[path] = None if is_hidden else table
    return table_by_path


def _reconcile_file_counts(
    file_listing: DataFrame, delivery: Mapping[str, ValidatedTable], rejected: DataFrame
) -> DataFrame:
    count_dfs = [
        rejected.select("file_name", "table_name", lit(1).alias("rows_rejected"))
    ]
    for name, table in delivery.items():
        for counts in (
            table.arrived,
            table.good_per_file().toDF("file_name", "rows_loaded"),
        ):
            count_dfs.append(counts.withColumn("table_name", lit(name)))
    combined_df = file_listing.withColumns(dict.fromkeys(COUNT_COLUMNS, lit(0)))
    for count_df in count_dfs:
        combined_df = combined_df.unionByName(count_df, allowMissingColumns=True)
    has_table = col("table_name").isNotNull()
    return combined_df.groupBy("file_name", "table_name").agg(
        *(
            when(has_table, coalesce_zero(F.sum(col_name))).alias(col_name)
            for col_name in COUNT_COLUMNS
        )
    )


def _create_string_df(spark: SparkSession, **columns: list[str | None]) -> DataFrame:
    arrays = {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays))
