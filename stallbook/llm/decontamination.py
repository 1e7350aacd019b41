"""Detect benchmark items in a corpus, including copies with substituted names, numbers and units.

Items and documents are converted to templates (see ``build_templates``), and their token windows
are joined by hash. A Bloom filter of the benchmark windows prefilters the document windows, so
only likely hits leave the task that read the document. Hits that align the same item to the same
document offset form a match. A match is accepted if its slots are consistent: wherever the item
repeats a value the document also repeats one, and vice versa.

Case and punctuation are ignored. An item shorter than one window must match in full. Null items
and items shorter than ``min_tokens`` are ignored as insufficient evidence. Each hit is checked
against every item that contains its window. Items with the same template and the same repeated
slots share a pattern (the ``shape`` column) and are checked together. The result for a row depends
only on its text, so null ids and duplicate rows need no special handling. A null text is never
flagged, and an empty benchmark flags nothing.

A window that is mostly placeholders is not sufficient evidence on its own. An item with only such
windows must match on its full template, and an item with no literal words must match on its
original values.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    least,
    lit,
    size,
    sort_array,
    try_divide,
    xxhash64,
)
from xxhash import xxh3_64_digest

from stallbook.llm.batches import map_text_batches, lengths_to_offsets
from stallbook.llm.bloom import MAX_FILTER_WORDS, BloomFilter, probe_bloom_filter
from stallbook.llm.rows import (
    as_long_id,
    row_key,
    checkpoint_table,
    unique_column_name,
    as_valid_text,
)
from stallbook.llm.templates import Template, build_templates
from stallbook.operators.joins import lookup_join
from stallbook.operators.salting import hot_keys

# Nearly all corpus windows are clean, so the false positive rate must be lower than usual.
FILTER_WORDS_PER_WINDOW = 8


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a document to a benchmark item.

    ``min_consistency`` is the minimum consistency score: the number of distinct slot values in the
    item or the document, whichever is smaller, divided by the number of distinct (item value,
    document value) pairs. A one-to-one substitution scores 1.
    """

    window_tokens: int = 10
    min_tokens: int = 6
    min_consistency: float = 0.75


def detect_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``item_ids`` and ``n_changed_slots`` for every row.

    ``item_ids`` lists the matched items. ``n_changed_slots`` is the maximum number of values
    substituted in any one match, or 0 if all matches are unmodified copies. ``benchmark_df`` must
    have ``item_id`` and ``text`` columns. Other columns are ignored.
    """
    matches_df = find_benchmark_matches(
        docs_df, benchmark_df, config, id_column, text_column
    )
    contaminated_df = matches_df.groupBy("key").agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.max("n_changed_slots").alias("n_changed_slots"),
    )
    keys_df = checkpoint_table(
        docs_df.select(row_key(id_column, text_column).alias("key"))
    )
    return lookup_join(keys_df, contaminated_df, "key").select(
        "key.doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array().cast("array<long>")).alias("item_ids"),
        coalesce("n_changed_slots", lit(0)).alias("n_changed_slots"),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return rows with no benchmark match, keeping all columns. Few of them are shuffled."""
    matches_df = _find_pattern_matches(
        docs_df, benchmark_df, config, id_column, text_column
    )
    key_column = unique_column_name(docs_df, "key")
    contaminated_df = checkpoint_table(
        matches_df.select(col("key").alias(key_column)).distinct()
    )
    keyed_df = docs_df.withColumn(key_column, row_key(id_column, text_column))
    candidates_df, clean_df = BloomFilter.of(
        contaminated_df, xxhash64(key_column)
    ).split(keyed_df, xxhash64(key_column))
    false_positives_df = lookup_join(
        candidates_df,
        contaminated_df,
        key_column,
        "left_anti",
        hot_keys(keyed_df, key_column),
    )
    return clean_df.drop(key_column).union(false_positives_df.drop(key_column))


def find_benchmark_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig = MatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every consistent match of a benchmark item, keyed by the document's ``row_key``.

    ``shift`` is the token offset in the document at which the item would start, in the template
    variant identified by ``reading``.
    """
    matches_df = _find_pattern_matches(
        docs_df, benchmark_df, config, id_column, text_column
    )
    item_matches_df = lookup_join(
        matches_df,
        checkpoint_table(_map_items_to_patterns(benchmark_df)),
        "shape",
        "inner",
    )
    changed_pairs = F.filter(
        "pairs", lambda p: get("item_values", p["item_slots"]) != p["slots"]
    )
    result_df = item_matches_df.withColumn("n_changed_slots", size(changed_pairs))
    return result_df.select(
        "key", "item_id", "reading", "shift", "consistency", "n_changed_slots"
    )


def _find_pattern_matches(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    config: MatchConfig,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return each consistent pattern match with its (slot index, document value) ``pairs``."""
    item_windows_df = checkpoint_table(_build_item_windows(benchmark_df, config))
    texts_df = docs_df.select(
        row_key(id_column, text_column).alias("key"),
        as_valid_text(text_column).alias("text"),
    )
    hits_df = lookup_join(
        checkpoint_table(_find_candidate_windows(texts_df, item_windows_df, config)),
        item_windows_df,
        "window",
        "inner",
    )
    shift = (col("place") - col("item_place")).alias("shift")
    slot_pairs = array_distinct(flatten(collect_set(arrays_zip("item_slots", "slots"))))
    aligned_df = hits_df.groupBy("key", "shape", "reading", shift).agg(
        slot_pairs.alias("pairs")
    )

    def count_distinct_values(field_name: str) -> Column:
        return size(array_distinct(f"pairs.{field_name}"))

    consistency = try_divide(
        least(count_distinct_values("item_slots"), count_distinct_values("slots")),
        size("pairs"),
    )
    scored_df = aligned_df.withColumn("consistency", coalesce(consistency, lit(1.0)))
    return scored_df.filter(col("consistency") >= config.min_consistency)


def _extract_patterns(template: Template) -> tuple[pa.Array, Template, list[list[int]]]:
    """Dictionary-encode the slot values of each text and hash the resulting pattern.

    Returns the pattern hashes, the template with its slot values replaced by indices, and each
    text's distinct values in index order.
    """
    slot_indices = np.zeros(len(template.values), np.int64)
    pattern_hashes = []
    distinct_values = []
    non_empty = np.flatnonzero(np.diff(template.offsets))
    template_hashes = np.zeros(len(template.offsets) - 1, np.uint64)
    template_hashes[non_empty] = template.rolling.spans(
        template.offsets[non_empty], template.offsets[non_empty + 1]
    )
    for template_hash, (start, end) in zip(
        template_hashes.tolist(), pairwise(template.offsets)
    ):
        slot_positions, index_by_value = (
            start + np.flatnonzero(template.is_slot[start:end]),
            {},
        )
        slot_values = template.values[slot_positions].view(np.int64).tolist()
        slot_indices[slot_positions] = [
            index_by_value.setdefault(value, len(index_by_value))
            for value in slot_values
        ]
        pattern_hashes.append(
            xxh3_64_digest(slot_indices[start:end].tobytes(), seed=template_hash)
        )
        distinct_values.append(list(index_by_value))
    return (
        pa.array(pattern_hashes, pa.binary()),
        template._replace(values=slot_indices),
        distinct_values,
    )


def _map_items_to_patterns(benchmark_df: DataFrame) -> DataFrame:
    """Return each item's pattern hash and distinct slot values for every template variant."""

    def extract_batch_patterns(batch: pa.RecordBatch) -> Iterator[list]:
        for template in build_templates(batch["text"].to_pylist()):
            pattern_hashes, _, distinct_values = _extract_patterns(template)
            yield [pattern_hashes, batch["item_id"], distinct_values]

    items_df = benchmark_df.select(
        as_long_id("item_id").alias("item_id"), as_valid_text("text").alias("text")
    )
    item_patterns_df = map_text_batches(
        items_df,
        extract_batch_patterns,
        "shape binary, item_id long, item_values array<long>",
    )
    return item_patterns_df.distinct()


def _select_informative_spans(
    template: Template, config: MatchConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and widths of windows in which at least half the tokens are literals.

    A text with no such window is returned as a single span, provided it has at least
    ``min_tokens`` tokens and one literal.
    """
    offsets = template.offsets
    lengths = np.diff(template.offsets)
    literal_cumsum = lengths_to_offsets(~template.is_slot)
    positions = np.arange(offsets[-1])
    item_indices = template.texts_at(positions)
    widths = np.minimum(lengths[item_indices], config.window_tokens)
    starts = positions[
        (widths >= config.min_tokens)
        & (positions + widths <= offsets[item_indices + 1])
    ]
    starts = starts[
        2 * (literal_cumsum[starts + widths[starts]] - literal_cumsum[starts])
        >= widths[starts]
    ]
    use_full_text = (lengths >= config.min_tokens) & (
        np.diff(literal_cumsum[offsets]) > 0
    )
    use_full_text[item_indices[starts]] = False
    return np.append(starts, offsets[:-1][use_full_text]), np.append(
        widths[starts], lengths[use_full_text]
    )


def _build_item_windows(benchmark_df: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each pattern's informative spans as hashed windows, with their slot indices.

    Spans come from ``_select_informative_spans``. ``opening`` is the hash of a window's prefix:
    its first ``window_tokens`` tokens.
    """

    def extract_windows(batch: pa.RecordBatch) -> Iterator[list]:
        for template in build_templates(batch["text"].to_pylist()):
            pattern_hashes, indexed_template, _ = _extract_patterns(template)
            span_starts, widths = _select_informative_spans(template, config)
            for width in np.unique(widths):
                starts = span_starts[widths == width]
                prefix_width = min(width, config.window_tokens)
                item_indices = template.texts_at(starts)
                yield [
                    template.rolling.spans(starts, starts + width).view(np.int64),
                    template.rolling.spans(starts, starts + prefix_width).view(
                        np.int64
                    ),
                    np.full(len(starts), template.reading),
                    np.full(len(starts), width),
                    pattern_hashes.take(item_indices),
                    starts - template.offsets[item_indices],
                    indexed_template.slots(starts, width),
                ]

    windows_df = map_text_batches(
        benchmark_df.select(as_valid_text("text").alias("text")),
        extract_windows,
        "window long, opening long, reading long, width long, shape binary, item_place long,"
        " item_slots array<long>",
    )
    return windows_df.distinct()


def _find_candidate_windows(
    texts_df: DataFrame, item_windows_df: DataFrame, config: MatchConfig
) -> DataFrame:
    """Return the document windows that pass a Bloom filter of the benchmark windows.

    Long windows are probed only where their prefix passes the filter, so they need no extra scan.
    """
    window_counts_by_width = dict(item_windows_df.groupBy("width").count().collect())
    widths_by_prefix_width = defaultdict(list)
    for width in window_counts_by_width:
        widths_by_prefix_width[min(width, config.window_tokens)].append(width)
    filter_words = min(
        FILTER_WORDS_PER_WINDOW * sum(window_counts_by_width.values()) + 1,
        MAX_FILTER_WORDS,
    )
    item_hashes_df = item_windows_df.select(
        explode(array("window", "opening")).alias("hash")
    )
    bloom = BloomFilter.of(item_hashes_df, col("hash"), filter_words).to_array()
    bloom_broadcast = texts_df.sparkSession.sparkContext.broadcast(bloom)

    def probe_batch(batch: pa.RecordBatch) -> Iterator[list]:
        for template in build_templates(batch["text"].to_pylist()):
            for prefix_width, widths in widths_by_prefix_width.items():
                prefix_hits = probe_bloom_filter(
                    bloom_broadcast.value,
                    template.rolling.windows(prefix_width).view(np.int64),
                )
                remaining_tokens = (
                    template.offsets[template.texts_at(prefix_hits) + 1] - prefix_hits
                )
                for width in widths:
                    starts = prefix_hits[remaining_tokens >= width]
                    hashes = template.rolling.spans(starts, starts + width).view(
                        np.int64
                    )
                    window_hits = probe_bloom_filter(bloom_broadcast.value, hashes)
                    if len(starts := starts[window_hits]):
                        row_indices = template.texts_at(starts)
                        yield [
                            batch["key"].take(row_indices),
                            hashes[window_hits],
                            starts - template.offsets[row_indices],
                            template.slots(starts, width),
                        ]

    key_type = texts_df.schema["key"].dataType.simpleString()
    return map_text_batches(
        texts_df,
        probe_batch,
        f"key {key_type}, window long, place long, slots array<long>",
    )
