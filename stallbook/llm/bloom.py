"""Blocked Bloom filters stored as DataFrames, built and probed with native Spark functions.

A hash's low bits select one 64-bit word of the filter, and its top 16 bits select one bit in each
quarter of that word, so a membership test is a single lookup. Only non-zero words are stored,
up to ``max_words``, which bounds the broadcast size. An undersized filter has a higher false
positive rate but never produces false negatives.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    shiftright,
)

from stallbook.llm.rows import checkpoint_table, unique_column_name

NUM_PROBES = 4
HASHES_PER_WORD = 4
MAX_FILTER_WORDS = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of ``words`` 64-bit words, stored sparsely as ``(word, bits)`` rows."""

    table: DataFrame
    words: int

    @classmethod
    def of(
        cls, df: DataFrame, hash_expr: Column, max_words: int = MAX_FILTER_WORDS
    ) -> "BloomFilter":
        """Build a filter containing the hash of every row."""
        masks_df = df.select(
            hash_expr.alias("word"), _probe_mask(hash_expr).alias("bits")
        )
        return cls._folded(masks_df, max_words)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, hash_expr: Column, max_words: int = MAX_FILTER_WORDS
    ) -> "BloomFilter":
        """Build a filter containing every hash that occurs more than once.

        All hashes go into a counting Bloom filter sized for the full input, which stays distributed
        across executors. A duplicate hash sets each of its bits at least twice. Only words with at
        least ``NUM_PROBES`` such bits are kept, so the result needs capacity only for duplicates.
        """
        required_words = max(df.count() // HASHES_PER_WORD, 1)
        num_words = min(required_words, max_words)
        num_counting_words = num_words * -(-required_words // num_words)
        hash_value = col("hash")
        probes_df = df.select(hash_expr.alias("hash")).select(
            pmod(hash_value, lit(num_counting_words)).alias("word"),
            explode(array(*_probe_bits(hash_value))).alias("bit"),
        )
        repeated_bits_df = probes_df.groupBy("word", "bit").count().filter("count > 1")
        masks_df = repeated_bits_df.groupBy("word").agg(bit_or("bit").alias("bits"))
        return cls._folded(masks_df.filter(bit_count("bits") >= NUM_PROBES), num_words)

    @classmethod
    def _folded(cls, masks_df: DataFrame, num_words: int) -> "BloomFilter":
        by_word = masks_df.groupBy(pmod("word", lit(num_words)).alias("word"))
        return cls(
            checkpoint_table(by_word.agg(bit_or("bits").alias("bits"))), num_words
        )

    def split(self, df: DataFrame, hash_expr: Column) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches, without a shuffle."""
        hash_col, word_col, bits_col = (
            unique_column_name(df, name) for name in ("hash", "word", "bits")
        )
        joined_df = df.withColumn(hash_col, hash_expr).join(
            broadcast(self.table.toDF(word_col, bits_col)),
            pmod(hash_col, lit(self.words)) == col(word_col),
            "left",
        )
        mask = _probe_mask(col(hash_col))
        is_match = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
        return tuple(
            joined_df.filter(condition).drop(hash_col, word_col, bits_col)
            for condition in (is_match, ~is_match)
        )

    def to_array(self) -> np.ndarray:
        """Collect the filter into a dense array for ``probe_bloom_filter`` in Python workers."""
        arrow_table = self.table.toArrow()
        words = np.zeros(self.words, np.int64)
        words[arrow_table["word"].to_numpy()] = arrow_table["bits"].to_numpy()
        return words


def probe_bloom_filter(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the signed hashes that may be in a filter exported by ``to_array``."""
    bits = words[hashes % len(words)]
    indices = np.flatnonzero(bits)
    for probe in range(NUM_PROBES):
        bit_position = 16 * probe + (hashes[indices] >> (60 - 4 * probe) & 15)
        indices = indices[bits[indices] >> bit_position & 1 == 1]
    return indices


def _probe_bits(hash_expr: Column) -> list[Column]:
    positions = (
        shiftright(hash_expr, 60 - 4 * k).bitwiseAND(15) + 16 * k
        for k in range(NUM_PROBES)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in positions
    ]


def _probe_mask(hash_expr: Column) -> Column:
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), _probe_bits(hash_expr))
