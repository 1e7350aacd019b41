"""Connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). It
never increases the edge count, and each iteration roughly halves the length of a chain.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from stallbook.operators.joins import lookup_join
from stallbook.operators.reshape import unpivot_rows
from stallbook.operators.salting import HotKeys, hot_keys
from stallbook.session import new_scratch_path
from stallbook.sources.files import materialize


def connected_components(edges_df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its connected component.

    Roots and isolated nodes are omitted. Each iteration is written to the shared checkpoint
    directory, which truncates the lineage and limits recomputation after an executor failure to
    part of one iteration.
    """
    checkpoint_dir = new_scratch_path(edges_df.sparkSession)
    checkpoint_paths = cycle((f"{checkpoint_dir}/even", f"{checkpoint_dir}/odd"))
    directed_edges_df = edges_df.filter(col(src_col) != col(dst_col)).select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    while True:
        directed_edges_df = materialize(
            directed_edges_df.distinct(), next(checkpoint_paths)
        )
        if _has_converged(directed_edges_df):
            return directed_edges_df
        directed_edges_df = _small_star(
            _large_star(directed_edges_df), hot_keys(directed_edges_df, "node")
        )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    return lookup_join(
        edges_df, min_neighbour_df.withColumnRenamed("node", "root"), "root"
    ).select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges_df: DataFrame, hot_nodes: HotKeys) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    new_node = when(col("root") == col("smallest"), col("node")).otherwise(col("root"))
    return lookup_join(edges_df, min_neighbour_df, "node", "inner", hot_nodes).select(
        new_node.alias("node"), col("smallest").alias("root")
    )


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edge."""
    endpoints_df = unpivot_rows(
        edges_df,
        (
            {"end": col(endpoint), "upper": endpoint == "node"}
            for endpoint in ("node", "root")
        ),
    )
    is_unconverged = bool_or("upper") & (count("*") > 1)
    return (
        endpoints_df.groupBy("end")
        .agg(is_unconverged.alias("unfinished"))
        .filter("unfinished")
        .isEmpty()
    )
