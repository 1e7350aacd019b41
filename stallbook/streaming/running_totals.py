"""Persistent running totals, updated idempotently by each micro-batch."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stallbook.operators.reshape import create_empty_df
from stallbook.sources import files

_COMMIT_MARKER_PREFIX = "_finished_"


@dataclass(frozen=True)
class RunningTotals:
    """Partial aggregates stored as one Parquet directory per batch and merged on read.

    ``combine`` aggregates rows of ``schema`` to one row of ``schema`` per key. Each batch writes
    only its own keys, to a directory derived from its id, so a replayed batch overwrites its
    previous attempt. Every ``compact_every`` batches, earlier results are compacted into one
    directory. Directory names are reused after two cycles, which bounds read cost and storage.

    A batch is committed once its directory contains a commit marker with its id. Only the
    marker's file name is read, so readers see either this batch or the previous one, never a
    partially written pointer.
    """

    spark: SparkSession
    path: str
    schema: str
    combine: Callable[[DataFrame], DataFrame]
    compact_every: int = 20

    def add(self, df: DataFrame, batch_id: int) -> None:
        """Write and commit the partial aggregates of one batch, compacting when due."""
        if batch_id > 0 and batch_id % self.compact_every == 0:
            previous_df = self._parts(batch_id - 1)
            df = df.select(*previous_df.columns).unionByName(previous_df)
        self.combine(df).write.mode("overwrite").parquet(self._folder(batch_id))
        files.write_json_state(
            self.spark,
            f"{self._folder(batch_id)}/{_COMMIT_MARKER_PREFIX}{batch_id}",
            True,
        )

    def read(self) -> DataFrame:
        """Return the totals across all committed batches."""
        markers = files.glob_names(
            self.spark, f"{self.path}/part_*/{_COMMIT_MARKER_PREFIX}*"
        )
        last_batch_id = max(
            (int(marker.removeprefix(_COMMIT_MARKER_PREFIX)) for marker in markers),
            default=None,
        )
        if last_batch_id is None:
            return create_empty_df(self.spark, StructType.fromDDL(self.schema))
        partials_df = self._parts(last_batch_id)
        return (
            partials_df
            if last_batch_id % self.compact_every == 0
            else self.combine(partials_df)
        )

    def _parts(self, last_batch_id: int) -> DataFrame:
        batch_ids = range(
            last_batch_id - last_batch_id % self.compact_every, last_batch_id + 1
        )
        return self.spark.read.schema(self.schema).parquet(
            *map(self._folder, batch_ids)
        )

    def _folder(self, batch_id: int) -> str:
        return f"{self.path}/part_{batch_id % (2 * self.compact_every)}"
