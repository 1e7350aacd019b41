"""Near-duplicate detection with SimHash (Charikar, 2002) and pivot distance tables.

Documents whose fingerprints are within a small Hamming distance are linked, and each connected
component forms a group. Fingerprints are deduplicated before the search, so exact copies are never
compared pairwise.

Null or blank text has fingerprint zero and is matched like any other. Duplicate rows are counted
individually. A row with a null id is grouped as usual and sorts after all non-null ids. An empty
input produces an empty result.
"""

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, xxhash64
from xxhash import xxh64_intdigest

from stallbook.llm.batches import map_text_batches
from stallbook.llm.bloom import BloomFilter
from stallbook.llm.pivots import MAX_CELL_ROWS, find_spanning_edges
from stallbook.llm.rows import (
    as_utf8_bytes,
    row_key,
    checkpoint_table,
    unique_column_name,
)
from stallbook.operators.components import connected_components
from stallbook.operators.joins import lookup_join
from stallbook.operators.salting import hot_keys

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
SEED = 42


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` and ``component_size`` for every row.

    The 64-bit fingerprint is stored as a signed long. ``component_id`` is the group's smallest id,
    or null if all its ids are null. ``cell_rows`` bounds the work per task and does not affect the
    result. Other columns are ignored.
    """
    fingerprints = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    return _assign_components(fingerprints, max_distance, cell_rows).select(
        "key.doc_id",
        "fingerprint",
        col("keeper.doc_id").alias("component_id"),
        "component_size",
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Keep exactly one row per group, the one with the smallest id, preserving all columns.

    A Bloom filter lets documents without near duplicates skip the shuffle.
    """
    fingerprints = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    duplicates = checkpoint_table(
        _assign_components(fingerprints, max_distance, cell_rows).filter(
            "component_size > 1"
        )
    )
    key_col = unique_column_name(docs, "key")
    candidates, unique_docs = BloomFilter.of(duplicates, xxhash64("key")).split(
        docs.withColumn(key_col, row_key(id_column, text_column)), xxhash64(key_col)
    )
    keys_to_drop = duplicates.filter("key <> keeper").select(col("key").alias(key_col))
    deduplicated = candidates.dropDuplicates([key_col]).join(
        keys_to_drop, key_col, "left_anti"
    )
    return unique_docs.drop(key_col).union(deduplicated.drop(key_col))


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the signed SimHash: the bits set in over half of the XXH64 hashes of the shingles.

    The text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than
    ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _compute_fingerprints(
    docs: DataFrame, id_column: str, text_column: str, width: int
) -> DataFrame:
    def hash_batch(batch: pa.RecordBatch) -> Iterator[list]:
        yield [
            batch["key"],
            [compute_simhash(text, width) for text in batch["text"].to_pylist()],
        ]

    texts = docs.select(
        row_key(id_column, text_column).alias("key"),
        as_utf8_bytes(text_column).alias("text"),
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, fingerprint long"
    return checkpoint_table(map_text_batches(texts, hash_batch, schema))


def _assign_components(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Add ``keeper`` (the component's smallest key, null ids last) and ``component_size`` to each row."""
    sort_key = struct(col("key.doc_id").isNull().alias("unnamed"), "key")
    nodes = checkpoint_table(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )
    roots = connected_components(
        find_spanning_edges(nodes, max_distance, cell_rows), "one", "other"
    )
    with_roots = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_roots.withColumn("root", coalesce("root", "fingerprint"))
    components = with_roots.groupBy("root").agg(
        F.min("first")["key"].alias("keeper"), F.sum("rows").alias("component_size")
    )
    hot_roots = hot_keys(roots, "root")
    assignments = lookup_join(
        with_roots.select("fingerprint", "root"), components, "root", "inner", hot_roots
    )
    return lookup_join(fingerprints, assignments.drop("root"), "fingerprint", "inner")
