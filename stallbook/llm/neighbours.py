"""Range partitioning with overlap, so that each wide row shares a task with its neighbours.

A window partitioned by host would send every page of a large site to one task. Instead, the sorted
rows are split into ranges of roughly equal size regardless of host, and each range also receives
copies of the few rows just beyond its boundaries. A row's neighbours are therefore independent of
where the boundaries fall.
"""

from bisect import bisect_right
from collections import defaultdict, deque
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, posexplode

from stallbook.llm.batches import map_rows
from stallbook.llm.rows import checkpoint_table
from stallbook.session import shuffle_partitions

ROWS_PER_RANGE = 2048
MAX_RANGES = 1 << 17


def range_partition_with_overlap(
    df: DataFrame, overlap: int, range_rows: int = ROWS_PER_RANGE
) -> DataFrame:
    """Shuffle the rows once into overlapping ranges, sorted by binary ``key`` within each ``range``.

    Each row has ``at_home`` set in exactly one range, its primary range, which also contains the
    rows of the ``overlap`` distinct keys before and after it. There are at most ``MAX_RANGES``
    ranges, and only their boundary keys are collected and broadcast.
    """
    spark = df.sparkSession
    keys = checkpoint_table(df.select("key").distinct())
    num_ranges = min(
        max(shuffle_partitions(spark), keys.count() // range_rows), MAX_RANGES
    )

    def get_boundary_keys(sorted_keys: Iterator[tuple]) -> Iterator[tuple]:
        if head := list(islice(sorted_keys, overlap)):
            yield ([key for (key,) in [*head, *deque(sorted_keys, overlap)]],)

    ranged_keys = keys.repartitionByRange(num_ranges, "key").sortWithinPartitions("key")
    bounds = sorted(
        row.ends
        for row in map_rows(
            ranged_keys, get_boundary_keys, "ends array<binary>"
        ).collect()
    )
    key_ranges = [
        (bytes(key), range_id)
        for range_id, edge_keys in enumerate(bounds)
        for key in edge_keys
    ]
    replicas = defaultdict(set)
    for index, (key, primary_range) in enumerate(key_ranges):
        neighbours = key_ranges[max(index - overlap, 0) : index + overlap + 1]
        replicas[key].update(
            range_id for _, range_id in neighbours if range_id != primary_range
        )
    routing = spark.sparkContext.broadcast(
        ([bytes(edge_keys[0]) for edge_keys in bounds[1:]], dict(replicas))
    )

    @arrow_udf("array<int>")
    def assign_ranges(batch: pa.Array) -> pa.Array:
        range_starts, replica_ranges = routing.value
        range_ids = [
            [bisect_right(range_starts, key), *replica_ranges.get(key, ())]
            for key in batch.to_pylist()
        ]
        return pa.array(range_ids, pa.list_(pa.int32()))

    replicated = df.select(
        "*", posexplode(assign_ranges("key")).alias("visit", "range")
    )
    replicated = replicated.withColumn("at_home", col("visit") == 0).drop("visit")
    return replicated.repartitionById(num_ranges, "range").sortWithinPartitions(
        "range", "key"
    )
