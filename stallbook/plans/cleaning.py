"""Ingest a raw CSV delivery into the typed, validated processed layer."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from stallbook.functions.columns import column
from stallbook.functions.numbers import coalesce_zero
from stallbook.operators.reshape import create_empty_df, union_all, union_with_label
from stallbook.quality.duplicates import duplicate_counts
from stallbook.quality.profiles import column_profiles
from stallbook.quality.relationships import orphan_key_counts
from stallbook.schemas import CORE_SCHEMAS, CORE_TABLES, STRING
from stallbook.session import cached, map_concurrently
from stallbook.sources.files import exists, materialize
from stallbook.sources.marketplace import Marketplace
from stallbook.sources.processed_csv import write_processed
from stallbook.sources.raw_csv import (
    ValidatedTable,
    RawSource,
    union_rejected_records,
    read_delivery,
)
from stallbook.sources.warehouse import Output, Warehouse

log = logging.getLogger(__name__)

RECONCILIATION_SCHEMA = (
    "table_name string, rows_read bigint, rows_rejected bigint, rows_written bigint,"
    " null_cells bigint"
)


class BadRecordError(ValueError):
    """Raised in strict mode when a delivery contains a bad record."""


class MissingTableError(ValueError):
    """Raised in strict mode when a delivery is missing a table."""


class ReconciliationError(RuntimeError):
    """Raised when a job's output does not reconcile with its input."""


def clean_raw_files(
    spark: SparkSession, source: RawSource, output: Output = None, strict: bool = False
) -> DataFrame:
    """Write the processed layer, rejected records and check results, and reconcile row counts.

    Returns the number of records read, rejected and written and of null values written for each
    delivered table. Nulls are not filled and rows are not deduplicated. With ``strict``, a bad
    record or missing table fails the job before anything is written.
    """
    warehouse = Warehouse.open(spark, output)
    delivery = read_delivery(spark, source)
    with cached(*(table.records for table in delivery.values())):
        reconciliation = write_processed_layer(warehouse, delivery, strict)
        write_checks(
            warehouse, Marketplace.from_tables(**_get_valid_rows(spark, delivery))
        )
    return reconciliation


def validate_delivery(
    spark: SparkSession, delivery: Mapping[str, ValidatedTable], strict: bool
) -> None:
    """Warn about missing tables; with ``strict``, raise on missing tables or bad records."""
    if strict and (bad_record := union_rejected_records(spark, delivery).first()):
        raise BadRecordError(
            f"Record {bad_record.record_no} of {bad_record.file_name} is bad: {bad_record.reason}"
        )
    if missing := ", ".join(name for name in CORE_TABLES if name not in delivery):
        if strict:
            raise MissingTableError(f"The delivery lacks {missing}")
        log.warning("The delivery lacks %s; what is stored of them stays", missing)


def write_processed_layer(
    warehouse: Warehouse, delivery: Mapping[str, ValidatedTable], strict: bool = False
) -> DataFrame:
    """Overwrite the delivered datasets and rejected records, and return the reconciliation.

    Input records are counted on read, and output rows by reading back the written files. The
    result follows ``RECONCILIATION_SCHEMA`` and is written to the ``checks`` report. The job fails
    if the counts do not match. A table missing from the delivery keeps its existing dataset, or
    is initialized as empty.
    """
    spark = warehouse.spark
    validate_delivery(spark, delivery, strict)
    valid = _get_valid_rows(spark, delivery)
    paths = {name: warehouse.path("processed", name) for name in CORE_TABLES}
    tables_to_write = [
        name
        for name in CORE_TABLES
        if name in delivery or not exists(spark, paths[name])
    ]
    stored = map_concurrently(
        spark, lambda name: write_processed(valid[name], paths[name]), tables_to_write
    )
    rejected = materialize(
        union_rejected_records(spark, delivery), warehouse.path("rejected", "delivery")
    )

    def compute_counts(name: str) -> DataFrame:
        rows_read = delivery[name].arrived.agg(F.sum("rows_read")).scalar()
        rows_rejected = rejected.agg(count_if(col("table_name") == name)).scalar()
        null_count = sum(
            column(col_name).isNull().cast("int") for col_name in stored[name].columns
        )
        written_counts = stored[name].agg(
            count("*").alias("rows_written"),
            coalesce_zero(F.sum(null_count)).alias("null_cells"),
        )
        return written_counts.withColumns(
            {"rows_read": rows_read, "rows_rejected": rows_rejected}
        )

    table_counts = (
        union_with_label("table_name", {name: compute_counts(name)})
        for name in delivery
    )
    reconciliation = union_all(
        [
            create_empty_df(spark, StructType.fromDDL(RECONCILIATION_SCHEMA)),
            *table_counts,
        ]
    )
    reconciliation = warehouse.report("checks").replace("account", reconciliation)
    if mismatch := reconciliation.filter(
        "rows_read <> rows_rejected + rows_written"
    ).first():
        raise ReconciliationError(
            f"The processed layer does not add up: {mismatch.asDict()}"
        )
    return reconciliation


def write_checks(warehouse: Warehouse, market: Marketplace) -> dict[str, DataFrame]:
    """Write the null, duplicate and orphan counts of the nine tables to the ``checks`` report."""
    return warehouse.report("checks").replace_all(
        {
            "nulls": column_profiles(warehouse.spark, market),
            "duplicates": duplicate_counts(warehouse.spark, market),
            "orphans": orphan_key_counts(warehouse.spark, market),
        }
    )


def rejected_records(spark: SparkSession, source: RawSource) -> DataFrame:
    """Return each rejected record in a delivery with its file, record number and reason."""
    return union_rejected_records(spark, read_delivery(spark, source))


def ingest_table(
    spark: SparkSession, source: RawSource, table: str, output: Output = None
) -> DataFrame:
    """Return a table's valid records, typed, and write its bad records to ``rejected/<table>``."""
    raw_delivery = read_delivery(spark, source, [table])
    delivery = {
        name: validated.parsed_once() for name, validated in raw_delivery.items()
    }
    materialize(
        union_rejected_records(spark, delivery),
        Warehouse.open(spark, output).path("rejected", table),
    )
    return _get_valid_rows(spark, delivery, [table])[table]


def ingest_orders_csv(
    spark: SparkSession, source: RawSource, output: Output = None
) -> DataFrame:
    """Ingest raw orders, parsing the five timestamp columns as wall-clock times."""
    orders = ingest_table(spark, source, "market_orders", output)
    return orders.select(*CORE_SCHEMAS["market_orders"].names)


def ingest_reviews_csv(
    spark: SparkSession, source: RawSource, output: Output = None
) -> DataFrame:
    """Ingest raw reviews, preserving commas, quotes and line breaks in their text."""
    reviews = ingest_table(spark, source, "order_reviews", output)
    return reviews.select(*CORE_SCHEMAS["order_reviews"].names)


def ingest_products_csv(
    spark: SparkSession, source: RawSource, output: Output = None
) -> DataFrame:
    """Ingest raw products, with columns in schema order followed by any extra columns.

    The extra columns always include ``product_brand``, which is null if the delivery omits it.
    """
    products = ingest_table(spark, source, "products", output)
    if "product_brand" in products.columns:
        return products
    return products.withColumn("product_brand", lit(None).cast(STRING))


def _get_valid_rows(
    spark: SparkSession,
    delivery: Mapping[str, ValidatedTable],
    tables: Sequence[str] = CORE_TABLES,
) -> dict[str, DataFrame]:
    return {
        name: (
            delivery[name].good()
            if name in delivery
            else create_empty_df(spark, CORE_SCHEMAS[name])
        )
        for name in tables
    }
