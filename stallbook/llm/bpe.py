"""Distributed byte-level BPE encoding by tree concatenation, and decoding.

A long text is recursively halved into leaf chunks, ignoring word boundaries. The leaves are
shuffled across tasks, encoded in parallel and merged bottom-up. At each boundary, an expanding
window is re-encoded until it matches the tokens on both sides, so the token ids are identical to
those from encoding the whole text. A short text fits in a single leaf and is encoded in its input
partition, without a shuffle.

Token ids are packed as little-endian unsigned 32-bit integers, the format that training data
loaders memory-map. ``unpack_token_ids`` converts them to a Spark array.
"""

from collections.abc import Callable, Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    arrow_udf,
    coalesce,
    collect_list,
    concat,
    conv,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    transform,
)

from stallbook.functions.columns import column
from stallbook.llm.batches import map_rows
from stallbook.llm.rows import as_utf8_bytes, as_long_id, as_valid_text
from stallbook.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    read_tokenizer_definition,
)

LEAF_BYTES = 1 << 15


def encode(
    docs_df: DataFrame,
    tokenizer_file: str,
    id_column: str = "doc_id",
    text_column: str = "text",
    leaf_bytes: int = LEAF_BYTES,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each row's text, returning ``doc_id``, ``n_tokens`` and packed ``token_ids``.

    With ``round_trip``, the same task also decodes the token ids into a ``decoded`` column. Special
    token strings in the text map to their tokens, but none are added. Null text yields no tokens.
    Null document ids and duplicate rows are preserved, other columns are ignored, and empty input
    returns an empty result. ``leaf_bytes`` does not affect the result.
    """
    get_vocabulary = _broadcast_vocabulary(docs_df.sparkSession, tokenizer_file)
    schema = (
        "doc_id long, n_tokens long, token_ids binary" + ", decoded string" * round_trip
    )

    def build_row(doc_id: int | None, packed_ids: bytes) -> tuple:
        decoded = (
            get_vocabulary().decode(pa.array([packed_ids], pa.large_binary()))
            if round_trip
            else ()
        )
        return doc_id, len(packed_ids) // TOKEN_ID_DTYPE.itemsize, packed_ids, *decoded

    def encode_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            build_row(doc_id, get_vocabulary().encode(text)) for doc_id, text in rows
        )

    def encode_leaves(rows: Iterator[tuple]) -> Iterator[tuple]:
        return (
            (*leaf_key, get_vocabulary().encode(text), num_copies)
            for *leaf_key, text, num_copies in rows
        )

    def merge_leaves(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, _, num_copies, leaves in rows:
            yield from repeat(
                build_row(doc_id, get_vocabulary().concatenate(leaves).tobytes()),
                num_copies,
            )

    is_long = octet_length(as_utf8_bytes(text_column)) > leaf_bytes
    columns = as_long_id(id_column).alias("doc_id"), as_valid_text(text_column).alias(
        "text"
    )
    short_df, long_df = (
        docs_df.filter(condition).select(*columns) for condition in (~is_long, is_long)
    )
    leaves_df = map_rows(
        _split_into_leaves(long_df, leaf_bytes),
        encode_leaves,
        "doc_id long, digest string, place int, ids binary, copies long",
    )
    grouped_leaves_df = leaves_df.groupBy("doc_id", "digest", "copies").agg(
        sort_array(collect_list(struct("place", "ids")))["ids"].alias("leaves")
    )
    return map_rows(short_df, encode_documents, schema).union(
        map_rows(grouped_leaves_df, merge_leaves, schema)
    )


def decode(
    tokens_df: DataFrame,
    tokenizer_file: str,
    ids_column: str = "token_ids",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace ``text_column`` with the decoded token ids, including special tokens.

    Null ids decode to an empty string, unknown ids are skipped, and incomplete UTF-8 sequences
    become U+FFFD.
    """
    get_vocabulary = _broadcast_vocabulary(tokens_df.sparkSession, tokenizer_file)

    @arrow_udf("string")
    def decode_udf(packed_ids: pa.Array) -> pa.Array:
        return pa.array(get_vocabulary().decode(packed_ids), pa.string())

    return tokens_df.withColumn(
        text_column, decode_udf(coalesce(column(ids_column), lit(b"")))
    )


def unpack_token_ids(packed_ids: Column) -> Column:
    """Convert packed token ids to an array of integers."""

    def read_token_id(_: Column, index: Column) -> Column:
        offset = TOKEN_ID_DTYPE.itemsize * index
        big_endian_bytes = (
            substring(packed_ids, offset + k, 1)
            for k in range(TOKEN_ID_DTYPE.itemsize, 0, -1)
        )
        return conv(F.hex(concat(*big_endian_bytes)), 16, 10).cast("int")

    num_tokens = (octet_length(packed_ids) / TOKEN_ID_DTYPE.itemsize).cast("int")
    return transform(array_repeat(lit(0), num_tokens), read_token_id)


def _split_into_leaves(docs_df: DataFrame, leaf_bytes: int) -> DataFrame:
    """Split texts into leaves and shuffle them across tasks, collapsing duplicates into a count."""

    def split_documents(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, digest, num_bytes in rows:
            num_leaves = 1 << ((num_bytes - 1) // leaf_bytes).bit_length()
            for leaf_index in range(num_leaves):
                start, end = (
                    len(text) * boundary // num_leaves
                    for boundary in (leaf_index, leaf_index + 1)
                )
                yield doc_id, digest, leaf_index, text[start:end]

    hashed_df = docs_df.withColumns(
        {"digest": sha2("text", 256), "size": octet_length("text")}
    )
    leaves_df = map_rows(
        hashed_df, split_documents, "doc_id long, digest string, place int, text string"
    )
    return leaves_df.groupBy(*leaves_df.columns).count()


def _broadcast_vocabulary(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Vocabulary]:
    """Broadcast the tokenizer and return a getter that builds its vocabulary once per worker."""
    broadcast = spark.sparkContext.broadcast(
        {"definition": read_tokenizer_definition(tokenizer_file)}
    )

    def get_vocabulary() -> Vocabulary:
        if "built" not in broadcast.value:
            broadcast.value["built"] = Vocabulary(*broadcast.value["definition"])
        return broadcast.value["built"]

    return get_vocabulary
