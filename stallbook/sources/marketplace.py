"""Access to the source tables that every query reads."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from stallbook.schemas import SCHEMAS

TableReader = Callable[[str], DataFrame]


def table_path(base_dir: str | os.PathLike, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``base_dir``."""
    return f"{os.fspath(base_dir).rstrip('/')}/{name}.parquet"


class Marketplace:
    """A collection of lazily loaded tables, accessed by name: ``market["order_items"]``.

    Every query accepts either a directory of Parquet tables or an instance of this class, so it
    can also run on catalog tables, database tables or caller-provided DataFrames.
    """

    def __init__(
        self,
        read: TableReader,
        read_whole: TableReader | None = None,
        provided: Mapping[str, DataFrame] | None = None,
    ):
        self._read = cache(read)
        self._read_whole = cache(read_whole) if read_whole else self._read
        self._provided = dict(provided or {})

    @classmethod
    def open(cls, spark: SparkSession, source: Source) -> Marketplace:
        """Return ``source`` if it is already a ``Marketplace``; otherwise open it as a directory."""
        return (
            source
            if isinstance(source, Marketplace)
            else cls.from_folder(spark, source)
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, base_dir: str | os.PathLike
    ) -> Marketplace:
        """Open ``<base_dir>/<name>.parquet`` tables. Declared schemas avoid an inference job each."""
        return cls(
            read=lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                table_path(base_dir, name)
            ),
            read_whole=lambda name: spark.read.parquet(table_path(base_dir, name)),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, schema: str) -> Marketplace:
        """Open catalog tables registered as ``<schema>.<name>``."""
        return cls(lambda name: spark.table(f"{schema}.{name}"))

    @classmethod
    def from_tables(cls, **tables: DataFrame) -> Marketplace:
        """Create an instance that contains only the given DataFrames."""
        return cls(tables.__getitem__, provided=tables)

    def with_tables(self, **tables: DataFrame) -> Marketplace:
        """Return a copy with the given DataFrames added, overriding tables of the same name."""
        return Marketplace(self._read, self._read_whole, {**self._provided, **tables})

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table with at least its declared columns."""
        return self._provided[name] if name in self._provided else self._read(name)

    def tables(self, names: Iterable[str]) -> dict[str, DataFrame]:
        """Return the requested tables, keyed by name."""
        return {name: self[name] for name in names}

    def whole(self, name: str) -> DataFrame:
        """Return a table with all of its stored columns, including undeclared ones."""
        return (
            self._provided[name] if name in self._provided else self._read_whole(name)
        )

    def provided(self, name: str) -> DataFrame | None:
        """Return the caller-provided DataFrame with this name, or None."""
        return self._provided.get(name)


Source = str | os.PathLike | Marketplace
