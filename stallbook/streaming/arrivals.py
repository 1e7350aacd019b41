"""Streaming helpers that process each distinct row of an append-only table exactly once."""

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp

from stallbook.schemas import SCHEMAS
from stallbook.session import default_settings, is_local
from stallbook.sources.marketplace import table_path

# The state holds one entry per distinct row ever seen, so use RocksDB to keep it off the heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Pace:
    """Trigger and micro-batch size settings for a streaming query.

    By default the query processes all available files and then terminates, which suits a
    scheduled job. Set ``every`` to a trigger interval, such as ``"1 minute"``, to run until stopped.
    """

    files_per_batch: int = 10_000
    every: str | None = None


DEFAULT_PACE = Pace()


def read_stream(
    spark: SparkSession, source_dir: str | os.PathLike, table_name: str, pace: Pace
) -> DataFrame:
    """Read a table in ``source_dir`` as a stream, using its declared schema."""
    # By default Spark skips a file whose timestamp is a week older than the newest it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=pace.files_per_batch, maxFileAge="36500d"
    )
    # Unlike a plain path, a glob can match a single file as well as a directory.
    return reader.schema(SCHEMAS[table_name]).parquet(
        table_path(source_dir, "{" + table_name + "}")
    )


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the first micro-batch it appears in. Requires update mode.

    There is no watermark: duplicates may arrive at any time, and late rows are never dropped.
    Unlike a streaming ``dropDuplicates``, an aggregation combines duplicates before the shuffle,
    so a heavily duplicated row does not overload a single task.
    """
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return (
        stream_df.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(is_new.alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def for_new_rows(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint_path: str,
    pace: Pace,
) -> None:
    """Call ``process_batch`` with the new distinct rows and the id of each micro-batch.

    After a restart, the last batch may be replayed with the same rows and id, so
    ``process_batch`` must be idempotent and overwrite whatever it wrote for that id.
    """
    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    writer = (
        deduplicate_stream(stream_df)
        .writeStream.outputMode("update")
        .foreachBatch(process_batch)
    )
    # A streaming query copies the session config when it starts.
    with default_settings(
        stream_df.sparkSession, _get_state_store_config(stream_df.sparkSession)
    ):
        query = writer.trigger(**trigger).start(checkpointLocation=checkpoint_path)
    try:
        query.awaitTermination()
    finally:
        query.stop()


def materialize_batch(spark: SparkSession, batch_df: DataFrame, path: str) -> DataFrame:
    """Write a micro-batch to Parquet and read it back in ``spark`` for use in joins.

    A stateful query's own session has no adaptive query execution or size statistics, so a
    join planned there could neither broadcast a small batch nor split a skewed key.
    """
    batch_df.write.mode("overwrite").parquet(path)
    return spark.read.schema(batch_df.schema).parquet(path)


def _get_state_store_config(spark: SparkSession) -> dict[str, str]:
    """Return the state store config, with one shuffle partition per core in local mode.

    Each shuffle partition has its own state store, and a single machine needs only one per core.
    """
    if not is_local(spark):
        return STATE_STORE_CONFIG
    num_cores = spark.sparkContext.defaultParallelism
    return {**STATE_STORE_CONFIG, "spark.sql.shuffle.partitions": str(num_cores)}
