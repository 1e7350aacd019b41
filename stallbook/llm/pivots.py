"""Hamming-distance similarity search over 64-bit fingerprints, using pivot distance tables.

The table stores each fingerprint's distance to 64 reference fingerprints, the pivots. By the
triangle inequality, the largest difference between two fingerprints' rows is a lower bound on
their distance, so pairs are pruned using the table and only the remaining candidates are compared.
The pivots are the rows of a Hadamard matrix. They are orthogonal, which guarantees that every pair
further apart than the square of the allowed distance is pruned.

Each task searches a cell of at most ``cell_rows`` fingerprints. Larger cells are split without
losing matches: given ``max_distance + 1`` disjoint bit masks, matching fingerprints agree on at
least one, so each mask defines one partitioning into smaller cells. The most balanced bits are
used first, which splits dense clusters of near duplicates as well as large corpora.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    call_function,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from stallbook.llm.rows import checkpoint_table
from stallbook.operators.joins import lookup_join
from stallbook.operators.salting import hot_keys

FINGERPRINT_BITS = 64
MAX_CELL_ROWS = 1024
# Number of pivots applied to all pairs in a cell; the rest only filter the remaining candidates.
NUM_LEADING_PIVOTS = 8
PIVOTS = np.array(
    [
        sum((row & bit).bit_count() % 2 << bit for bit in range(FINGERPRINT_BITS))
        for row in range(FINGERPRINT_BITS)
    ],
    np.uint64,
)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return edges ``(one, other)`` spanning the connected components of the similarity graph.

    Two fingerprints are adjacent in that graph if they are within ``max_distance``. The input's
    ``fingerprint`` column must be distinct. Each cell emits fewer edges than it has rows, however
    many pairs match.
    """

    def search_cell(cell: pa.Table) -> pa.Table:
        # Sort so that a retried task emits identical edges.
        values = np.sort(cell["fingerprint"].to_numpy())
        roots = _find_component_roots(
            len(values), *find_close_pairs(values.view(np.uint64), max_distance)
        )
        is_non_root = roots != np.arange(len(values))
        return pa.table(
            {"one": values[is_non_root], "other": values[roots[is_non_root]]}
        )

    cells = partition_into_cells(fingerprints, max_distance, cell_rows)
    return cells.groupBy("cell").applyInArrow(search_cell, "one long, other long")


def find_candidate_pairs(
    values: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs whose distances to every pivot differ by at most ``max_distance``."""
    pivot_table = np.bitwise_count(PIVOTS[:, None] ^ values).astype(np.int8)
    is_candidate = np.tri(len(values), k=-1, dtype=bool)
    for distances in pivot_table[:NUM_LEADING_PIVOTS]:
        is_candidate &= np.abs(distances[:, None] - distances) <= max_distance
    left, right = np.divmod(np.flatnonzero(is_candidate), len(values))
    within_bound = (
        np.abs(pivot_table[:, left] - pivot_table[:, right]).max(axis=0) <= max_distance
    )
    return left[within_bound], right[within_bound]


def find_close_pairs(
    values: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs whose exact Hamming distance is at most ``max_distance``."""
    left, right = find_candidate_pairs(values, max_distance)
    is_match = np.bitwise_count(values[left] ^ values[right]) <= max_distance
    return left[is_match], right[is_match]


def partition_into_cells(
    fingerprints: DataFrame, max_distance: int, cell_rows: int
) -> DataFrame:
    """Return ``(cell, fingerprint)`` rows such that every pair within ``max_distance`` shares a cell.

    Each cell has at most ``max(cell_rows, 2 ** max_distance)`` rows.
    """
    cell_rows = max(cell_rows, 2**max_distance)
    members = checkpoint_table(
        fingerprints.select(lit(0).cast("long").alias("cell"), "fingerprint")
    )
    finalized = []
    while True:
        oversized = checkpoint_table(
            members.groupBy("cell").count().filter(col("count") > cell_rows)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, members)
        hot_cells = hot_keys(members, "cell")
        finalized.append(
            lookup_join(members, oversized, "cell", "left_anti", hot_cells)
        )
        oversized_members = lookup_join(
            members, oversized, "cell", "left_semi", hot_cells
        )
        masks = _select_partition_masks(
            oversized_members, max_distance + 1, cell_rows // 2
        )
        with_masks = lookup_join(members, masks, "cell", "inner", hot_cells)
        masked_bits = col("fingerprint").bitwiseAND(col("mask"))
        members = checkpoint_table(
            with_masks.select(
                xxhash64("cell", "mask", masked_bits).alias("cell"), "fingerprint"
            )
        )


def _select_partition_masks(
    members: DataFrame, num_masks: int, target_rows: int
) -> DataFrame:
    """Select ``num_masks`` disjoint masks per cell, targeting subcells of at most ``target_rows``."""
    bit_means = ", ".join(
        f"avg(bit_get(fingerprint, {bit}))" for bit in range(FINGERPRINT_BITS)
    )
    cell_stats = members.groupBy("cell").agg(
        count("*").cast("double").alias("rows"),
        expr(f"array({bit_means})").alias("means"),
    )

    def score_bit(mean: Column, position: Column) -> Column:
        bit = call_function("shiftleft", lit(1).cast("long"), position)
        return struct(greatest(mean, 1 - mean).alias("majority"), bit.alias("bit"))

    def extend_mask(acc: Column, candidate: Column) -> Column:
        extended = struct(
            acc["mask"].bitwiseOR(candidate["bit"]).alias("mask"),
            (acc["rows"] * candidate["majority"]).alias("rows"),
        )
        return when(acc["rows"] > target_rows, extended).otherwise(acc)

    ranked_bits = array_sort(transform("means", score_bit))
    mask_rows = cell_stats.withColumn(
        "turn", explode(sequence(lit(0), lit(num_masks - 1)))
    )
    candidate_bits = F.filter(
        ranked_bits, lambda _, rank: rank % num_masks == col("turn")
    )
    initial = struct(lit(0).cast("long").alias("mask"), "rows")
    return mask_rows.select(
        "cell", aggregate(candidate_bits, initial, extend_mask)["mask"].alias("mask")
    )


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
