"""Hot key detection and salting for skewed joins.

Adaptive query execution (AQE) alone is not enough. It detects skew by compressed size, and a
billion identical rows compress to almost nothing. It also skips skew handling if one side of the
join was just aggregated by the join key, which is the usual case here.
"""

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from stallbook.functions.columns import column
from stallbook.session import (
    has_deterministic_order,
    estimate_input_bytes,
    shuffle_partitions,
    will_be_broadcast,
)

# Inputs up to this size are cheap to process even in a single task, so they are not sampled.
SMALL_INPUT_BYTES = 8 << 20
SAMPLE_FRACTION = 0.01
MIN_HOT_ROWS = 10_000
COPIES_PER_CHUNK = 1000

# Hashes of the hot key values.
HotKeys = frozenset[int]
NO_HOT_KEYS: HotKeys = frozenset()


def is_small_table(table: DataFrame) -> bool:
    """Return whether the table's input is too small to benefit from extra optimization steps."""
    return estimate_input_bytes(table) <= SMALL_INPUT_BYTES


@lru_cache(maxsize=32)
def hot_keys(table: DataFrame, *keys: str, partitions: int | None = None) -> HotKeys:
    """Return the hashes of keys, including null, that would each fill at least half a partition.

    Counts are estimated from a sample. There are at most twice as many hot keys as ``partitions``,
    which defaults to the session's shuffle partitions. The result only affects data distribution,
    never join output. It is cached per DataFrame, so a report's queries sample each table once.
    """
    if is_small_table(table):
        return NO_HOT_KEYS
    sample = table.select(*map(column, keys)).sample(SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy(xxhash64(*map(column, keys)).alias("hash")).count()
    max_hot_keys = 2 * (partitions or shuffle_partitions(table.sparkSession))
    threshold = greatest(
        F.sum("count") / max_hot_keys, lit(MIN_HOT_ROWS * SAMPLE_FRACTION)
    )
    hot_keys_df = counts.filter(col("count") >= counts.agg(threshold).scalar())
    return frozenset(row.hash for row in hot_keys_df.collect())


def find_hot_join_keys(df: DataFrame, other_df: DataFrame, key: str) -> HotKeys:
    """Return the ``hot_keys`` of ``df``; skip sampling if it is small or the join is broadcast."""
    if is_small_table(df) or will_be_broadcast(other_df):
        return NO_HOT_KEYS
    return hot_keys(df, key)


def salt_join_sides(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot: HotKeys,
    salt_col: str = "_salt",
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt both sides of a join and return them with the additional columns to join on.

    Rows of ``skewed`` with a hot key get one of many salt values, and matching rows in ``other``
    are replicated for every salt. The salt is derived from the partition ID and, for rows read
    directly from files, the position in the partition. Unlike a row hash, this separates exact
    duplicates, and unlike a random number, it is deterministic across task retries.
    """
    if not hot:
        return skewed, other, []
    while salt_col in map(str.lower, skewed.columns + other.columns):
        salt_col = f"_{salt_col}"
    num_salts = shuffle_partitions(skewed.sparkSession)
    # Equal values only produce the same hash if they have the same data type.
    key_hash = xxhash64(
        *(column(key).try_cast(skewed.schema[key].dataType) for key in keys)
    )
    salt_factor = when(key_hash.isin(sorted(hot)), num_salts).otherwise(1)
    salt_base = spark_partition_id()
    if has_deterministic_order(skewed):
        salt_base += (monotonically_increasing_id() % (1 << 30)).cast("int")
    return (
        skewed.withColumn(salt_col, salt_base % salt_factor),
        other.withColumn(salt_col, explode(sequence(lit(0), salt_factor - 1))),
        [salt_col],
    )


def replicate_rows(df: DataFrame, chunk_size: int = COPIES_PER_CHUNK) -> DataFrame:
    """Replicate each row ``_copies`` times, with a zero-based index in ``_copy``.

    Only rows with more than ``chunk_size`` copies are split into chunks and repartitioned, so
    that many tasks write them in parallel. The partition count is explicit because Spark would
    otherwise coalesce this small shuffle into a single task.
    """
    last_index = col("_copies") - 1
    is_large = col("_copies") > chunk_size
    chunks = (
        df.filter(is_large)
        .withColumn("_origin", spark_partition_id())
        .withColumn("_start", explode(sequence(lit(0), last_index, lit(chunk_size))))
    )
    repartitioned = chunks.repartition(
        shuffle_partitions(df.sparkSession), *map(column, chunks.columns)
    )
    all_chunks = repartitioned.drop("_origin").unionByName(
        df.filter(~is_large).withColumn("_start", lit(0))
    )
    chunk_end = least(col("_start") + (chunk_size - 1), last_index)
    return all_chunks.withColumn("_copy", explode(sequence("_start", chunk_end))).drop(
        "_start", "_copies"
    )
