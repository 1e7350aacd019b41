"""Mergeable sketches for approximate distinct counts in bounded memory."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, when, xxhash64

from stallbook.functions.columns import ColumnOrName, column

# 2^14 registers: at most 16 KB per sketch, and a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def build_hll_sketch(value: ColumnOrName) -> Column:
    """Aggregate: build a HyperLogLog sketch of the non-null values.

    Values are hashed first because ``hll_sketch_agg`` supports few types and skips empty strings.
    """
    value = column(value)
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), HLL_LG_CONFIG_K)
