"""Compact serialisation of word windows for shuffling.

A corpus has about as many windows as words, so one Spark row per window would be several times
the size of the text. Instead, each task packs all windows with the same shuffle key (``route``)
into one row: eight bytes per hash, and about three per position, stored as delta-encoded varints.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stallbook.llm.batches import (
    BatchIterator,
    build_binary_array,
    get_binary_buffers,
    lengths_to_offsets,
)

PACKED_WINDOWS_SCHEMA = (
    "route long, size long, hashes binary, docs binary, starts binary, buckets binary"
)
WINDOWS_AT_ONCE = 1 << 20
_VARINT_THRESHOLDS = np.uint64(1) << np.arange(7, 64, 7, dtype=np.uint64)


class Windows(NamedTuple):
    """Parallel arrays of each window's hash, document, first word index and count bucket."""

    hashes: np.ndarray
    docs: np.ndarray
    starts: np.ndarray
    buckets: np.ndarray

    @classmethod
    def joined(cls, *parts: "Windows") -> "Windows":
        """Concatenate the windows of all parts. The result is empty if no parts are given."""
        return cls(*map(np.concatenate, zip([np.zeros(0, np.int64)] * 4, *parts)))

    def take(self, indices: np.ndarray) -> "Windows":
        """Return the windows at the given indices."""
        return Windows(*(values[indices] for values in self))


def pack_windows(routes: np.ndarray, **columns: np.ndarray) -> list:
    """Build the ``PACKED_WINDOWS_SCHEMA`` columns, one row per route. Omitted columns stay empty."""
    order = np.argsort(routes, kind="stable")
    unique_routes, first_indices = np.unique(routes[order], return_index=True)
    row_offsets = np.append(first_indices, len(order))
    packed = dict.fromkeys(Windows._fields, [b""] * len(unique_routes))
    for name, values in columns.items():
        if name == "hashes":
            packed[name] = build_binary_array(values[order], 8 * row_offsets)
        else:
            packed[name] = _encode_delta_varints(values[order], row_offsets)
    return [unique_routes, np.diff(row_offsets), *packed.values()]


def unpack_windows(batches: BatchIterator) -> Iterator[Windows]:
    """Yield unpacked windows, about ``WINDOWS_AT_ONCE`` at a time. Empty columns decode to zeros."""
    for batch in filter(len, batches):
        chunk_ids = np.cumsum(batch["size"].to_numpy()) // WINDOWS_AT_ONCE
        _, starts, counts = np.unique(chunk_ids, return_index=True, return_counts=True)
        for start, count in zip(starts, counts):
            yield _unpack_rows(batch.slice(start, count))


def _unpack_rows(batch: pa.RecordBatch) -> Windows:
    sizes = batch["size"].to_numpy()

    def decode_column(name: str) -> np.ndarray:
        data, _ = get_binary_buffers(batch[name])
        if not len(data):
            return np.zeros(sizes.sum(), np.int64)
        return (
            data.view(np.int64)
            if name == "hashes"
            else _decode_delta_varints(data, sizes)
        )

    return Windows(*map(decode_column, Windows._fields))


def _encode_delta_varints(values: np.ndarray, row_offsets: np.ndarray) -> pa.Array:
    """Encode each row's deltas as zigzag varints: seven data bits and a continuation bit per byte."""
    deltas = np.diff(values, prepend=0)
    deltas[row_offsets[:-1]] = values[row_offsets[:-1]]
    remaining = (deltas << 1 ^ deltas >> 63).view(np.uint64)
    byte_offsets = lengths_to_offsets(
        np.searchsorted(_VARINT_THRESHOLDS, remaining, side="right") + 1
    )
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        has_more = remaining > 127
        data[positions] = (
            remaining.astype(np.uint8) & 127 | has_more.view(np.uint8) << 7
        )
        remaining = remaining[has_more] >> np.uint64(7)
        positions = positions[has_more] + 1
    return build_binary_array(data, byte_offsets[row_offsets])


def _decode_delta_varints(data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    end_positions = np.flatnonzero(data < 128)
    lengths = np.diff(end_positions, prepend=-1)
    zigzag = data[end_positions].astype(np.uint64)
    for offset_from_end in range(1, lengths.max()):
        pending = np.flatnonzero(lengths > offset_from_end)
        zigzag[pending] = (
            zigzag[pending] << np.uint64(7)
            | data[end_positions[pending] - offset_from_end] & 127
        )
    prefix_sums = lengths_to_offsets(
        (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag.view(np.int64) & 1)
    )
    return prefix_sums[1:] - np.repeat(
        prefix_sums[lengths_to_offsets(sizes)[:-1]], sizes
    )
