"""Exact deduplication with a two-pass Bloom filter, using only DataFrame functions.

The first pass hashes every text and builds a filter of the hashes that may be duplicated. The
second pass probes it. Rows not in the filter are unique and skip the shuffle; only the remaining
candidates are shuffled and compared by SHA-256. Duplicates are aggregated map-side before that
shuffle, so even a text that makes up a third of the table reaches its reducer as one row per input
partition.

Texts are compared byte for byte, and null is treated as empty. Within each duplicate group the row
with the largest id is kept; a null id sorts lowest. Empty input produces an empty result.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    monotonically_increasing_id,
    sha2,
    shiftright,
    struct,
    xxhash64,
)

from stallbook.functions.columns import column
from stallbook.llm.bloom import MAX_FILTER_WORDS, BloomFilter
from stallbook.llm.rows import as_utf8_bytes, as_long_id, checkpoint_table

# Duplicates are joined to their group's aggregates on a salted key to limit skew. Each salt
# bucket (the "lane" column) holds at most 2**16 rows from a single task.
LANE_BITS = 16


def drop_exact_duplicates(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return exactly one row per distinct text, keeping all columns.

    Fully identical rows are deduplicated too. Size ``max_filter_words`` at one filter word per four
    texts that have duplicates. A smaller filter shuffles more rows but gives the same result.
    """
    candidates_df, unique_df = _split_duplicate_candidates(
        docs_df, text_column, max_filter_words
    )
    max_id_row = max_by(
        struct(*map(column, docs_df.columns)), struct(column(id_column))
    )
    grouped_by_digest = candidates_df.groupBy(sha2(as_utf8_bytes(text_column), 256))
    return unique_df.union(
        grouped_by_digest.agg(max_id_row.alias("row")).select("row.*")
    )


def find_exact_duplicates(
    docs_df: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every row.

    Fully identical rows each count towards ``group_size``, and only one row per group is marked
    ``kept``. Other columns are ignored.
    """
    candidates_df, unique_df = (
        df.select(
            as_long_id(id_column).alias("doc_id"),
            sha2(as_utf8_bytes(text_column), 256).alias("digest"),
        )
        for df in _split_duplicate_candidates(docs_df, text_column, max_filter_words)
    )
    # "serial" breaks ties between identical rows. Checkpoint it so task retries cannot change it.
    candidates_df = checkpoint_table(
        candidates_df.withColumn("serial", monotonically_increasing_id())
    )
    candidates_df = candidates_df.withColumn("lane", shiftright("serial", LANE_BITS))
    sort_key = struct("doc_id", "serial")
    digest_window = Window.partitionBy("digest")
    group_stats_df = candidates_df.groupBy("digest", "lane").agg(
        F.max(F.max(sort_key)).over(digest_window).alias("last"),
        F.sum(count("*")).over(digest_window).alias("size"),
    )
    candidate_results_df = candidates_df.join(
        group_stats_df, ["digest", "lane"]
    ).select("doc_id", "last.doc_id", "size", sort_key == col("last"), "digest")
    unique_results_df = unique_df.select(
        "doc_id", "doc_id", lit(1).cast("long"), lit(True), "digest"
    )
    return unique_results_df.union(candidate_results_df).toDF(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def _split_duplicate_candidates(
    docs_df: DataFrame, text_column: str, max_filter_words: int
) -> tuple[DataFrame, DataFrame]:
    text_hash = xxhash64(as_utf8_bytes(text_column))
    return BloomFilter.of_repeats(docs_df, text_hash, max_filter_words).split(
        docs_df, text_hash
    )
