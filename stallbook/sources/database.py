"""JDBC access to a schema in a relational database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from stallbook.functions.numbers import coalesce_zero

JDBC_CONFIG_PREFIX = "spark.stallbook.jdbc."


@dataclass(frozen=True)
class Database:
    """A database identified by its JDBC URL and options such as ``user`` and ``password``.

    ``connections`` limits the number of concurrent write tasks per table, and ``transaction_rows``
    limits the rows per transaction. The schema must exist, unless the database creates it on
    first use.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    schema: str = "staging"
    connections: int = 8
    transaction_rows: int = 1_000_000

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """Create an instance from ``spark.stallbook.jdbc.url``, ``.user`` and ``.password``.

        ``.connections`` and ``.transaction_rows`` may be set under the same prefix.
        """

        def get_settings(*keys: str) -> dict[str, str]:
            values = {
                key: spark.conf.get(JDBC_CONFIG_PREFIX + key, None) for key in keys
            }
            return {key: value for key, value in values.items() if value}

        if not (url_settings := get_settings("url")):
            raise ValueError(
                f"Set {JDBC_CONFIG_PREFIX}url to a database that all executors can reach"
            )
        limit_settings = get_settings("connections", "transaction_rows")
        limits = {key: int(value) for key, value in limit_settings.items()}
        return cls(url_settings["url"], get_settings("user", "password"), **limits)

    def check_connection(self, spark: SparkSession) -> None:
        """Run a trivial query from an executor, raising the database's error if it fails."""
        from_clause = " FROM SYSIBM.SYSDUMMY1" if self._is_derby else ""
        self._query(spark, f"SELECT 1 AS reachable{from_clause}").first()

    def replace(self, name: str, df: DataFrame) -> None:
        """Drop, recreate and load a table.

        Each task inserts its rows in one transaction, so a failed task leaves no partial writes.
        """
        writer = df.write.options(batchsize=10_000, numPartitions=self.connections)
        writer.jdbc(self.url, self._qualified(name), "overwrite", dict(self.options))

    def absorb(self, spark: SparkSession, name: str, work_table: str) -> None:
        """Append ``work_table`` to the target table and drop the work table, in one transaction."""
        properties = spark._jvm.java.util.Properties()
        for option, value in self.options.items():
            properties.setProperty(option, value)
        connection = spark._jvm.java.sql.DriverManager.getConnection(
            self.url, properties
        )
        try:
            connection.setAutoCommit(False)
            statement = connection.createStatement()
            source_table = self._qualified(work_table)
            statement.executeUpdate(
                f"INSERT INTO {self._qualified(name)} SELECT * FROM {source_table}"
            )
            statement.executeUpdate(f"DROP TABLE {source_table}")
            connection.commit()
        finally:
            connection.rollback()
            connection.close()

    def read(
        self, spark: SparkSession, name: str, predicates: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a table, with one partition for each of the SQL ``predicates`` if given."""
        return spark.read.jdbc(
            self.url,
            self._qualified(name),
            predicates=list(predicates) if predicates else None,
            properties={
                "preferTimestampNTZ": "true",
                "fetchsize": "10000",
                **self.options,
            },
        )

    def measure(self, spark: SparkSession, name: str) -> DataFrame:
        """Return one row with a table's ``column_count``, ``row_count`` and ``null_cells``.

        The aggregation is pushed down to the database to avoid transferring the table over JDBC.
        """
        columns = self.read(spark, name).columns
        quoted_cols = ('"' + col.replace('"', '""') + '"' for col in columns)
        null_count_sql = " + ".join(
            f"CASE WHEN {col} IS NULL THEN 1 ELSE 0 END" for col in quoted_cols
        )
        totals_df = self._query(
            spark,
            f"SELECT SUM(CAST(1 AS BIGINT)) AS row_count,"
            f" SUM(CAST({null_count_sql} AS BIGINT)) AS null_cells FROM {self._qualified(name)}",
        )
        counts = (coalesce_zero(col).cast("bigint") for col in totals_df.columns)
        stats_df = totals_df.select(lit(len(columns)), *counts)
        return stats_df.toDF("column_count", "row_count", "null_cells")

    def _query(self, spark: SparkSession, sql: str) -> DataFrame:
        return spark.read.load(format="jdbc", url=self.url, query=sql, **self.options)

    def _qualified(self, name: str) -> str:
        return f"{self.schema}.{name}"

    @property
    def _is_derby(self) -> bool:
        return self.url.startswith("jdbc:derby:")
