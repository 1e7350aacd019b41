"""Bloom filters that select candidate rows for an exact check without shuffling the rest.

A Bloom filter is stored as ``(word, bits)`` rows. It has at most ``SCREEN_WORDS`` rows regardless
of how many hashes it holds, so it can always be broadcast. The false positive rate grows beyond a
few million hashes, but there are never false negatives.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from stallbook.functions.columns import column
from stallbook.operators.reshape import union_with_label
from stallbook.session import new_scratch_path
from stallbook.sources.files import materialize

HASH_COLUMN = "hash"
SCREEN_WORDS = 1 << 19
BITS_PER_HASH = 4


def row_hash(df: DataFrame) -> Column:
    """Return a hash of each row, excluding map columns because Spark cannot hash them."""
    return xxhash64(*(column(name) for name, dtype in df.dtypes if "map<" not in dtype))


def find_duplicate_hashes(df: DataFrame) -> DataFrame:
    """Return each ``row_hash`` shared by multiple rows, whether duplicates or hash collisions."""
    counts = df.groupBy(row_hash(df).alias(HASH_COLUMN)).count()
    return counts.filter("count > 1").select(HASH_COLUMN)


def build_bloom_filters(hashes: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build a Bloom filter from each table's ``hash`` column, materializing all in one job."""
    hash_col = col(HASH_COLUMN)
    by_word = union_with_label("name", hashes).groupBy(
        "name", _word_index(hash_col).alias("word")
    )
    words = by_word.agg(bit_or(_bit_mask(hash_col)).alias("bits"))
    filters_df = materialize(words, new_scratch_path(words.sparkSession))
    return {
        name: filters_df.filter(col("name") == name).drop("name") for name in hashes
    }


def split_by_bloom_filter(
    df: DataFrame, bloom_filter: DataFrame, *hashes: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those where any of ``hashes`` may be in the Bloom filter, and the rest."""
    probed_df, is_candidate = df, lit(False)
    for i, hash_col in enumerate(hashes):
        value, word, bits = (
            f"_screen_{part}_{i}" for part in (HASH_COLUMN, "word", "bits")
        )
        probed_df = probed_df.withColumn(value, hash_col).join(
            broadcast(bloom_filter.toDF(word, bits)),
            _word_index(col(value)) == col(word),
            "left",
        )
        is_candidate |= (
            _bit_mask(col(value)).bitwiseAND(bitwise_not(bits)).eqNullSafe(0)
        )
    columns = [column(name) for name in df.columns]
    return probed_df.filter(is_candidate).select(*columns), probed_df.filter(
        ~is_candidate
    ).select(*columns)


def _word_index(hash_col: Column) -> Column:
    return pmod(hash_col, lit(SCREEN_WORDS))


def _bit_mask(hash_col: Column) -> Column:
    """Build the bit mask from the high bits of the hash, since the low bits select the word."""
    mask, one = lit(0), lit(1).cast("bigint")
    for probe in range(1, BITS_PER_HASH + 1):
        bit_index = shiftright(hash_col, 64 - 6 * probe).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(call_function("shiftleft", one, bit_index))
    return mask
