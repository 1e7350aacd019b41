"""Storage layout and writers for job output.

A warehouse is a single directory::

    processed/<table>/                 cleaned CSV datasets
    rejected/                          raw records that failed validation
    staging/<table>.parquet            typed tables; catalog schema ``staging``
    checked/<table>.parquet            staging without duplicates and orphans; schema ``checked``
    quarantine/<table>.parquet         rows excluded from ``checked``, each with its outcome
    lookups/<table>.parquet            lookup tables for stream joins; catalog schema ``lookups``
    analytics/<table>.parquet          star schema and aggregates; catalog schema ``analytics``
    reports/<report>/<table>.parquet   result tables and check results
    streams/<stream>/                  streaming checkpoints and running totals

``<warehouse>/staging`` is itself a valid source for every query.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from stallbook.session import map_concurrently, new_scratch_path
from stallbook.sources.files import exists, glob_names, qualify_path
from stallbook.sources.marketplace import table_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Layer:
    """A directory of Parquet tables, also registered in the catalog if ``schema`` is set."""

    spark: SparkSession
    folder: str
    schema: str | None = None

    def holds(self, name: str) -> bool:
        """Return whether the table exists in this layer."""
        return exists(self.spark, table_path(self.folder, name))

    def read(self, name: str) -> DataFrame:
        """Read a table from this layer."""
        return self.spark.read.parquet(table_path(self.folder, name))

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite a table and read it back."""
        return self._save(name, df.write, df.schema)

    def replace_partitioned(self, name: str, df: DataFrame, by: str) -> DataFrame:
        """Overwrite a partitioned table, rebalancing to avoid small files and split large partitions."""
        writer = df.hint("rebalance", by).write.partitionBy(by)
        return self._save(name, writer, df.schema).select(*df.columns)

    def replace_bucketed(
        self, name: str, df: DataFrame, by: str, buckets: int
    ) -> DataFrame:
        """Overwrite a table with one sorted file per bucket. Only catalog reads use the bucketing."""
        writer = df.repartition(buckets, by).write.bucketBy(buckets, by).sortBy(by)
        return self._save(name, writer, df.schema)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently."""
        return map_concurrently(
            self.spark, lambda name: self.replace(name, tables[name]), tables
        )

    def register(self) -> None:
        """Register missing tables in the layer's catalog schema and recover table partitions."""
        catalog = self.spark.catalog
        for entry in glob_names(self.spark, table_path(self.folder, "*")):
            name = f"{self.schema}.{entry.removesuffix('.parquet')}"
            if not catalog.tableExists(name):
                catalog.createTable(name, f"{self.folder}/{entry}", "parquet")
            if any(column.isPartition for column in catalog.listColumns(name)):
                catalog.recoverPartitions(name)

    def _save(
        self, name: str, writer: DataFrameWriter, table_schema: StructType
    ) -> DataFrame:
        path = table_path(self.folder, name)
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "STATIC")
        if self.schema:
            writer.saveAsTable(f"{self.schema}.{name}", format="parquet", path=path)
        else:
            writer.parquet(path)
        log.info("Wrote %s", path)
        return self.spark.read.schema(table_schema).parquet(path)


@dataclass(frozen=True)
class Warehouse:
    """The layers under one root directory. ``schema_prefix`` namespaces their catalog schemas."""

    spark: SparkSession
    root: str
    schema_prefix: str = ""

    @classmethod
    def open(cls, spark: SparkSession, output: Output) -> Warehouse:
        """Open the warehouse at ``output``, or a new scratch warehouse if ``output`` is None.

        A scratch warehouse is located under the shared checkpoint directory and has its own
        catalog schemas, so a trial run never overwrites production tables.
        """
        if isinstance(output, Warehouse):
            return output
        if output is not None:
            return cls(spark, qualify_path(spark, os.fspath(output)))
        root = qualify_path(spark, new_scratch_path(spark))
        return cls(spark, root, schema_prefix=root.rsplit("/", 1)[1] + "_")

    def path(self, *parts: str) -> str:
        """Return a path under the warehouse root."""
        return "/".join((self.root.rstrip("/"), *parts))

    def staging(self) -> Layer:
        """Return the layer of typed copies of the exported tables."""
        return self._catalog_layer("staging")

    def analytics(self) -> Layer:
        """Return the layer of star schema and aggregate tables."""
        return self._catalog_layer("analytics")

    def checked(self) -> Layer:
        """Return the layer of staged tables with duplicates and orphan rows removed."""
        return self._catalog_layer("checked")

    def quarantine(self) -> Layer:
        """Return the layer of rows excluded from the checked tables."""
        return Layer(self.spark, self.path("quarantine"))

    def lookups(self) -> Layer:
        """Return the layer of bucketed lookup tables that streaming micro-batches join to."""
        return self._catalog_layer("lookups")

    def report(self, name: str) -> Layer:
        """Return the layer of result tables for one report."""
        return Layer(self.spark, self.path("reports", name))

    def register(self) -> None:
        """Register all stored staging and analytics tables in the catalog for SQL access.

        Needed in a new session that has no metastore, and for tables that jobs update
        incrementally instead of overwriting.
        """
        self.staging().register()
        self.analytics().register()

    def _catalog_layer(self, name: str) -> Layer:
        layer = Layer(self.spark, self.path(name), self.schema_prefix + name)
        self.spark.sql(
            "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:schema) LOCATION :folder",
            args={"schema": layer.schema, "folder": layer.folder},
        )
        return layer


Output = str | os.PathLike | Warehouse | None
