"""Substring deduplication using Rabin-Karp hashes of sliding word windows.

1. Each window of ``window_words`` words gets a rolling hash. A second, independent hash selects
   its bucket, so collisions are limited to the million or so windows in one bucket, regardless of
   corpus size. They affect about one window in 10**13.
2. Windows are shuffled to their buckets, where all but the first occurrence of each hash are marked
   as duplicates. Each task first deduplicates map-side, so even a passage that appears in a third
   of all documents is shuffled to its bucket only once per block of text.
3. The duplicates are shuffled by document and merged into maximal intervals.

Words are split on ASCII whitespace and compared without normalization. Windows are ordered by
document id, then by start position. All windows are evaluated against the original input.

Null text has no words. A row with a null id cannot be ordered, so it is left unchanged and causes
no removals elsewhere. Rows that share an id are treated as copies of one document: they do not
count as duplicates of each other, and the same intervals are removed from each. An empty input
produces an empty result, and other columns are ignored.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    lit,
    octet_length,
    pmod,
    sort_array,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from stallbook.llm.batches import (
    BatchIterator,
    ddl_to_arrow_schema,
    map_text_batches,
    map_rows,
    lengths_to_offsets,
)
from stallbook.llm.bloom import BloomFilter
from stallbook.llm.hashing import SECONDARY_BASE, RollingHash, mix_bits
from stallbook.llm.rows import as_utf8_bytes, as_long_id, checkpoint_table
from stallbook.llm.windows import (
    PACKED_WINDOWS_SCHEMA,
    Windows,
    pack_windows,
    unpack_windows,
)
from stallbook.operators.joins import lookup_join
from stallbook.operators.salting import hot_keys
from stallbook.session import (
    default_settings,
    has_deterministic_order,
    shuffle_partitions,
)

WINDOW_WORDS = 20
BLOCK_BYTES = 4 << 20
BUCKET_BYTES = 6 << 20
MAX_FAN_OUT = 1 << 14

# The shuffle files are larger than the corpus and unneeded once the intervals are checkpointed.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_IS_SPACE = np.array([bytes([byte]).isspace() for byte in range(256)])


def find_duplicate_spans(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return the maximal word spans to remove, as ``doc_id``, ``start`` and exclusive ``end``.

    Each task sends windows to at most ``fan_out`` routes. If there are more buckets than that, the
    shuffle runs in multiple stages, which keeps the shuffled rows compact without changing the
    result.
    """
    spark = docs.sparkSession
    texts = _select_texts(docs, id_column, text_column).filter("doc_id IS NOT NULL")
    if not has_deterministic_order(texts):
        # A retried task must form the same blocks, or a window could be routed differently.
        texts = checkpoint_table(texts)
    total_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(shuffle_partitions(spark), total_bytes // BUCKET_BYTES)
    stride = 1
    while stride * fan_out < buckets:
        stride *= fan_out

    hash_block = partial(
        _hash_batch_windows, width=window_words, buckets=buckets, stride=stride
    )
    packed_windows = map_text_batches(
        texts, hash_block, PACKED_WINDOWS_SCHEMA, BLOCK_BYTES
    )
    while stride:
        packed_windows = _count(packed_windows, buckets, stride, stride // fan_out)
        stride //= fan_out
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return checkpoint_table(_windows_to_intervals(packed_windows, window_words))


def remove_duplicate_spans(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    window_words: int = WINDOW_WORDS,
    fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Return ``doc_id``, the deduplicated ``text``, ``n_words`` and ``n_removed`` for every row.

    Words are removed along with their trailing whitespace; all other whitespace is preserved. A
    Bloom filter lets documents without duplicate spans skip the shuffle.
    """
    intervals = find_duplicate_spans(
        docs, id_column, text_column, window_words, fan_out
    )
    doc_spans = intervals.groupBy("doc_id").agg(
        flatten(sort_array(collect_list(array("start", "end")))).alias("cuts")
    )
    texts = _select_texts(docs, id_column, text_column)
    candidates, unaffected = BloomFilter.of(intervals, xxhash64("doc_id")).split(
        texts, xxhash64("doc_id")
    )
    with_spans = lookup_join(
        candidates, doc_spans, "doc_id", hot=hot_keys(texts, "doc_id")
    )
    deduplicated = map_rows(
        with_spans.unionByName(unaffected, allowMissingColumns=True),
        lambda rows: (
            (doc_id, *_remove_word_spans(text, bounds or []))
            for doc_id, text, bounds in rows
        ),
        "doc_id long, text binary, n_words long, n_removed long",
    )
    return deduplicated.withColumn("text", col("text").cast("string"))


def _select_texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return docs.select(
        as_long_id(id_column).alias("doc_id"), as_utf8_bytes(text_column).alias("text")
    )


def _hash_batch_windows(
    block: pa.RecordBatch, width: int, buckets: int, stride: int
) -> Iterator[list]:
    texts = block["text"].to_pylist()
    hashes_per_doc = [
        np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64) for text in texts
    ]
    word_hashes = np.concatenate(hashes_per_doc)
    lengths = np.array([len(hashes) for hashes in hashes_per_doc])
    window_counts = np.maximum(lengths - width + 1, 0)
    starts = np.arange(window_counts.sum()) - np.repeat(
        lengths_to_offsets(window_counts)[:-1], window_counts
    )
    positions = starts + np.repeat(lengths_to_offsets(lengths)[:-1], window_counts)
    windows = Windows(
        RollingHash(word_hashes).windows(width)[positions].view(np.int64),
        np.repeat(block["doc_id"].to_numpy(), window_counts),
        starts,
        _hash_mod(
            buckets, RollingHash(word_hashes, SECONDARY_BASE).windows(width)[positions]
        ),
    )
    first_seen, duplicates = _split_first_and_duplicates(windows)
    yield _route_by_bucket(first_seen, stride)
    yield _route_by_document(duplicates, buckets)


def _count(
    packed_windows: DataFrame, buckets: int, stride: int, next_stride: int
) -> DataFrame:
    """Run one shuffle stage, in which each route covers ``stride`` buckets, and flag duplicates.

    Each route is salted into ``stride`` lanes, so every task receives about one bucket of data. A
    task buffers first occurrences until its input is exhausted, so the windows it forwards do not
    depend on arrival order. Known duplicates have negative routes and pass through.
    """
    schema = ddl_to_arrow_schema(PACKED_WINDOWS_SCHEMA)

    def deduplicate_group(
        key: tuple[pa.Scalar, ...], batches: BatchIterator
    ) -> BatchIterator:
        if key[0].as_py() < 0:
            yield from (batch.drop_columns("lane") for batch in batches)
            return
        first_seen = Windows.joined()
        for incoming in unpack_windows(batches):
            first_seen, duplicates = _split_first_and_duplicates(
                Windows.joined(first_seen, incoming)
            )
            yield pa.record_batch(
                _route_by_document(duplicates, buckets), schema=schema
            )
        if next_stride:
            first_seen = first_seen.take(
                np.lexsort((first_seen.starts, first_seen.docs))
            )
            yield pa.record_batch(
                _route_by_bucket(first_seen, next_stride), schema=schema
            )

    salted = packed_windows.withColumn("lane", pmod(xxhash64("docs"), lit(stride)))
    return salted.groupBy("route", "lane").applyInArrow(
        deduplicate_group, PACKED_WINDOWS_SCHEMA
    )


def _split_first_and_duplicates(windows: Windows) -> tuple[Windows, Windows]:
    """Split windows into the first occurrence of each hash and its later duplicates."""
    order = np.argsort(windows.hashes)
    ties = np.flatnonzero(np.diff(windows.hashes[order]) == 0)
    is_first = np.ones(len(order), bool)
    is_first[order[ties]] = is_first[order[ties + 1]] = False

    indices = np.flatnonzero(~is_first)
    repeated = windows.take(indices)
    indices = indices[np.lexsort((repeated.starts, repeated.docs, repeated.hashes))]
    repeated = windows.take(indices)
    _, group_starts, counts = np.unique(
        repeated.hashes, return_index=True, return_counts=True
    )
    is_first[indices[group_starts]] = True
    first_idx = np.repeat(group_starts, counts)
    is_duplicate = (repeated.docs != repeated.docs[first_idx]) | (
        repeated.starts != repeated.starts[first_idx]
    )
    return windows.take(is_first), repeated.take(is_duplicate)


def _route_by_bucket(windows: Windows, stride: int) -> list:
    columns = windows._asdict()
    if stride == 1:
        del columns["buckets"]
    return pack_windows(windows.buckets // stride, **columns)


def _route_by_document(duplicates: Windows, buckets: int) -> list:
    routes = -1 - _hash_mod(buckets, mix_bits(duplicates.docs.view(np.uint64)))
    return pack_windows(routes, docs=duplicates.docs, starts=duplicates.starts)


def _hash_mod(modulus: int, hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(modulus)).view(np.int64)


def _windows_to_intervals(duplicates: DataFrame, width: int) -> DataFrame:
    def merge_windows(batches: BatchIterator) -> BatchIterator:
        merged = np.zeros((3, 0), np.int64)
        for incoming in unpack_windows(batches):
            intervals = np.stack(
                [incoming.docs, incoming.starts, incoming.starts + width]
            )
            merged = _merge_intervals(*np.hstack([merged, intervals]))
        yield pa.record_batch(list(merged), names=["doc_id", "start", "end"])

    return duplicates.groupBy("route").applyInArrow(
        merge_windows, "doc_id long, start long, end long"
    )


def _merge_intervals(
    docs: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge each document's overlapping or adjacent intervals.

    Positions are offset by document rank so that all documents are merged in a single pass.
    """
    doc_ids, ranks = np.unique(docs, return_inverse=True)
    starts = np.sort((ranks << 32) + starts)
    ends = np.sort((ranks << 32) + ends)
    is_gap = starts[1:] > ends[:-1]
    ranks, starts = np.divmod(starts[np.append(True, is_gap)], 1 << 32)
    return np.stack(
        [doc_ids[ranks], starts, ends[np.append(is_gap, True)] - (ranks << 32)]
    )


def _remove_word_spans(text: bytes, span_bounds: list[int]) -> tuple[bytes, int, int]:
    """Return the text without the given spans, its original word count and the number removed.

    ``span_bounds`` is a flat list of alternating start and end word indices.
    """
    is_space = _IS_SPACE[np.frombuffer(b" " + text, np.uint8)]
    word_starts = np.flatnonzero(is_space[:-1] > is_space[1:])
    if not span_bounds:
        return text, len(word_starts), 0
    word_bounds = np.minimum(span_bounds, len(word_starts))
    byte_bounds = [0, *np.append(word_starts, len(text))[word_bounds], len(text)]
    remaining = b"".join(
        text[start:end] for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
    )
    return (
        remaining,
        len(word_starts),
        int((word_bounds[1::2] - word_bounds[::2]).sum()),
    )
