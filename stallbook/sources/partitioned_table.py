"""A partitioned Parquet table that supports crash-safe partition overwrites."""

import datetime
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stallbook.operators.reshape import create_empty_df
from stallbook.sources import files
from stallbook.sources.marketplace import table_path

# A partition value: a month or a hash bucket ID.
Partition = datetime.date | int | None

HASH_BUCKETS = 16

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionedTable:
    """The table ``name`` in ``folder``, partitioned by the column ``by``.

    Overwriting several partitions is not atomic, and the new rows are usually derived from the
    existing ones. They are therefore staged next to the table first, with a journal entry for the
    pending overwrite. If the overwrite is interrupted, the next ``read`` completes it from the
    journal. Concurrent writers are not supported.
    """

    spark: SparkSession
    folder: str
    name: str
    by: str

    def exists(self) -> bool:
        """Return whether ``create`` has completed."""
        return (
            files.read_json_state(self.spark, self._journal("schema.json")) is not None
        )

    def create(self, df: DataFrame) -> None:
        """Write the initial data and record its schema."""
        self._write(df, "STATIC")
        files.write_json_state(
            self.spark, self._journal("schema.json"), df.schema.jsonValue()
        )

    def create_hashed(self, schema_ddl: str, key: str, buckets: int) -> Column:
        """Create an empty table hash-partitioned by ``key`` if missing; return the bucket expression.

        An existing table keeps the bucket count that it was created with.
        """
        buckets_path = self._journal("buckets.json")
        if not self.exists():
            files.write_json_state(self.spark, buckets_path, buckets)
            self.create(
                create_empty_df(
                    self.spark, StructType.fromDDL(f"{schema_ddl}, {self.by} int")
                )
            )
        return pmod(
            xxhash64(key), lit(files.read_json_state(self.spark, buckets_path))
        ).cast("int")

    def read(self, partitions: Collection[Partition] | None = None) -> DataFrame:
        """Read the table, or only ``partitions``. A None element selects the null partition."""
        self._finish_replacement()
        schema = self._schema()
        df = self.spark.read.schema(schema).parquet(self._path).select(*schema.names)
        if partitions is None:
            return df
        partition_col = col(self.by)
        is_selected = partition_col.isin(
            [value for value in partitions if value is not None]
        )
        return df.filter(
            is_selected | partition_col.isNull() if None in partitions else is_selected
        )

    def replace(self, partitions: Collection[Partition], df: DataFrame) -> None:
        """Overwrite ``partitions`` with ``df``, leaving the files of other partitions untouched."""
        if not partitions:
            return
        self._finish_replacement()
        staged_df = files.materialize(df, self._journal("rows"))
        empty_partitions = set(partitions) - get_distinct_partitions(staged_df, self.by)
        pending = {
            "emptied": [
                _NULL_PARTITION if value is None else str(value)
                for value in empty_partitions
            ]
        }
        files.write_json_state(self.spark, self._journal("pending.json"), pending)
        self._finish_replacement()

    def _finish_replacement(self) -> None:
        pending = files.read_json_state(self.spark, self._journal("pending.json"))
        if pending is None:
            return
        staged_df = self.spark.read.schema(self._schema()).parquet(
            self._journal("rows")
        )
        self._write(staged_df, "DYNAMIC")
        # Dynamic partition overwrite skips partitions with no new rows, so clear them explicitly.
        for partition in pending["emptied"]:
            empty_df = staged_df.drop(self.by).limit(0)
            empty_df.write.mode("overwrite").parquet(
                f"{self._path}/{self.by}={partition}"
            )
        files.write_json_state(self.spark, self._journal("pending.json"), None)

    def _write(self, df: DataFrame, overwrite_mode: str) -> None:
        writer = (
            df.hint("rebalance", self.by).write.partitionBy(self.by).mode("overwrite")
        )
        writer.option("partitionOverwriteMode", overwrite_mode).parquet(self._path)

    def _schema(self) -> StructType:
        return StructType.fromJson(
            files.read_json_state(self.spark, self._journal("schema.json"))
        )

    def _journal(self, entry: str) -> str:
        return f"{self.folder}/_journal/{self.name}/{entry}"

    @property
    def _path(self) -> str:
        return table_path(self.folder, self.name)


def get_distinct_partitions(df: DataFrame, partition_col: str) -> set[Partition]:
    """Collect the distinct partition values, which are bounded by the month or bucket count."""
    return {row[0] for row in df.select(partition_col).distinct().collect()}
