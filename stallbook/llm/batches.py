"""Helpers for running Python functions on executors over size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BatchIterator = Iterator[pa.RecordBatch]

BLOCK_BYTES = 1 << 18
MAX_BATCH_ROWS = 256
MAX_BATCH_CHARS = 4 << 20


def split_text_batches(
    batches: BatchIterator, max_bytes: int = BLOCK_BYTES
) -> BatchIterator:
    """Split batches on row boundaries so ``text`` holds at most ``max_bytes`` plus one row."""
    for batch in filter(len, batches):
        block_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // max_bytes
        for start, end in pairwise(
            [0, *np.flatnonzero(np.diff(block_ids)) + 1, len(batch)]
        ):
            yield batch.slice(start, end - start)


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[list]],
    schema: str,
    max_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func``, which yields lists of output columns, to each ``split_text_batches`` batch."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def process_partition(batches: BatchIterator) -> BatchIterator:
        for batch in split_text_batches(batches, max_bytes):
            for columns in func(batch):
                yield pa.record_batch(columns, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows through ``func`` as tuples, preserving their order."""
    arrow_schema = ddl_to_arrow_schema(schema)

    def iter_rows(batches: BatchIterator) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), MAX_BATCH_ROWS):
                yield from zip(*batch.slice(start, MAX_BATCH_ROWS).to_pydict().values())

    def process_partition(batches: BatchIterator) -> BatchIterator:
        for chunk in chunk_rows(
            func(iter_rows(batches)), MAX_BATCH_ROWS, MAX_BATCH_CHARS
        ):
            yield pa.record_batch(list(zip(*chunk)), schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def chunk_rows(
    rows: Iterable[tuple], max_rows: int, max_chars: int
) -> Iterator[list[tuple]]:
    """Yield chunks of up to ``max_rows`` rows, flushing early once text reaches ``max_chars``."""
    chunk, char_count = [], 0
    for row in rows:
        chunk.append(row)
        char_count += sum(len(value) for value in row if isinstance(value, str | bytes))
        if len(chunk) == max_rows or char_count >= max_chars:
            yield chunk
            chunk, char_count = [], 0
    if chunk:
        yield chunk


def ddl_to_arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array whose element ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def get_binary_buffers(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's data and offsets; the inverse of ``build_binary_array``."""
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert element lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
