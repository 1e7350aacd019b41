"""Size-bounded sharding with extendible hashing (Fagin et al., 1979).

Each row's address is the hash of its id and text. A directory maps the leading bits of the address
to a bucket, and only buckets over the byte limit are split on an additional bit. As the corpus
grows, shards are therefore only ever split; no row moves to another branch.

The directory is a sparse multi-level index. Each deeper level stores only the slots under buckets
that are still oversized, so one huge document does not double the whole directory. Prefixes are
stored as integers with a leading sentinel 1 bit, so right-shifting a prefix yields its ancestors.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    octet_length,
    overlay,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from stallbook.functions.columns import column
from stallbook.llm.rows import as_utf8_bytes, checkpoint_table, unique_column_name
from stallbook.operators.joins import lookup_join

MAX_SHARD_BYTES = 32 << 20
ADDRESS_BITS = 62
LEVEL_BITS = 8
MAX_BROADCAST_SLOTS = 1 << 21

# Index levels keyed by depth. A slot with a null bucket is resolved at a deeper level.
ShardIndex = dict[int, DataFrame]


def assign_shards(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Add or replace the ``shard`` column: the letter b followed by the bucket's prefix bits.

    A shard holds at most ``max_bytes`` of UTF-8 text, with null text counting as zero bytes. The
    only exception is a single text over the limit, which gets its own shard. Null ids are hashed
    like any other. Duplicate rows share a shard unless they alone would exceed the limit, in which
    case their addresses are salted. An empty input has no shards.
    """
    address_col = unique_column_name(docs, "address")
    df = docs.withColumn(
        address_col, _hash_address(column(id_column), as_utf8_bytes(text_column))
    )
    size = octet_length(as_utf8_bytes(text_column))
    shard_index = _build_shard_index(
        df.select(address_col, size).toDF("address", "bytes"), max_bytes
    )

    slots = reduce(DataFrame.union, shard_index.values())
    unsplittable = slots.filter(
        f"lowest = highest AND rows > 1 AND bytes > {max_bytes:d}"
    )
    if not unsplittable.isEmpty():
        unsplittable = unsplittable.select(col("lowest").alias(address_col))
        salted = _hash_address(col(address_col), monotonically_increasing_id())
        salted_df = checkpoint_table(
            lookup_join(df, unsplittable, address_col, "left_semi").withColumn(
                address_col, salted
            )
        )
        df = lookup_join(df, unsplittable, address_col, "left_anti").unionByName(
            salted_df
        )
        shard_index = _build_shard_index(
            df.select(address_col, size).toDF("address", "bytes"), max_bytes
        )

    bucket_cols = [unique_column_name(df, f"bucket_{depth}") for depth in shard_index]
    for (depth, level), bucket_col in zip(shard_index.items(), bucket_cols):
        df = _join_bucket(df, address_col, level, depth, bucket_col)
    shard_name = overlay(F.bin(coalesce(*bucket_cols)), lit("b"), 1)
    return df.withColumn("shard", shard_name).drop(address_col, *bucket_cols)


def write_shards(
    docs: DataFrame,
    folder: str,
    max_bytes: int = MAX_SHARD_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Write each shard as one Parquet file, under ``shard=<name>`` in a new ``folder``.

    Rows are written in a deterministic pseudorandom order. Returns the written rows.
    """
    sharded = assign_shards(docs, max_bytes, id_column, text_column)
    sort_key = xxhash64(column(id_column))
    partitioned = sharded.repartition("shard").sortWithinPartitions("shard", sort_key)
    partitioned.write.partitionBy("shard").parquet(folder, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(folder)


def _hash_address(*cols: Column) -> Column:
    hashed = shiftrightunsigned(xxhash64(*cols), 64 - ADDRESS_BITS)
    return hashed.bitwiseOR(1 << ADDRESS_BITS)


def _build_shard_index(sizes: DataFrame, max_bytes: int) -> ShardIndex:
    pending = checkpoint_table(sizes)
    total_bytes = pending.agg(F.sum("bytes")).first()[0] or 0
    shard_index: ShardIndex = {}
    min_depth = 0
    depth = (total_bytes // max_bytes).bit_length() + 1
    while True:
        level = shard_index[depth] = checkpoint_table(
            _build_index_level(pending, min_depth, depth, max_bytes)
        )
        if level.filter("bucket IS NULL").isEmpty():
            return shard_index
        with_buckets = _join_bucket(pending, "address", level, depth, "bucket")
        pending = checkpoint_table(with_buckets.filter("bucket IS NULL").drop("bucket"))
        min_depth = depth + 1
        depth = min(depth + LEVEL_BITS, ADDRESS_BITS)


def _build_index_level(
    sizes: DataFrame, min_depth: int, depth: int, max_bytes: int
) -> DataFrame:
    """Map each occupied ``depth``-bit slot to its shortest prefix of ``min_depth`` or more bits that fits."""

    def build_aggregates(min_col: str, max_col: str) -> list[Column]:
        bounds = F.min(min_col).alias("lowest"), F.max(max_col).alias("highest")
        return [F.sum("bytes").alias("bytes"), *bounds]

    slots = sizes.groupBy(
        shiftright("address", ADDRESS_BITS - depth).alias("slot")
    ).agg(count("*").alias("rows"), *build_aggregates("address", "address"))
    prefixes = array(
        *(shiftright("slot", shift) for shift in range(depth - min_depth + 1))
    )
    slot_prefixes = slots.withColumn("prefix", explode(prefixes))
    buckets = slot_prefixes.groupBy("prefix").agg(
        *build_aggregates("lowest", "highest")
    )
    eligible = buckets.filter(f"bytes <= {max_bytes:d} OR lowest = highest")
    joined = slot_prefixes.join(
        eligible.select("prefix", col("prefix").alias("bucket")), "prefix", "left"
    )
    return joined.groupBy(*slots.columns).agg(F.min("bucket").alias("bucket"))


def _join_bucket(
    df: DataFrame, address_col: str, level: DataFrame, depth: int, bucket_col: str
) -> DataFrame:
    slot_col = unique_column_name(df, "slot")
    lookup = level.select("slot", "bucket").toDF(slot_col, bucket_col)
    if level.count() <= MAX_BROADCAST_SLOTS:
        lookup = broadcast(lookup)
    with_slots = df.withColumn(slot_col, shiftright(address_col, ADDRESS_BITS - depth))
    return with_slots.join(lookup, slot_col, "left").drop(slot_col)
