"""Spark session configuration and helpers for plan inspection, concurrency and caching."""

import os
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
LOCAL_SCRATCH_ENV_VAR = "STALLBOOK_LOCAL_SCRATCH"
MAX_CONCURRENT_JOBS = 12

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Prefer a shuffled hash join to a sort-merge join when all partitions of one side fit this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording the Python call site of every column costs more than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config, overridden by ``settings``."""
    builder = SparkSession.builder.appName("stallbook").config(
        map={**SPARK_CONFIG, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in a single process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's inputs; very large if Spark has no statistics."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size()))


def will_be_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the auto-broadcast join threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def has_deterministic_order(df: DataFrame) -> bool:
    """Return whether a retried task sees its rows in the same order (no upstream shuffle)."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() in ("Project", "Filter", "Generate"):
        plan = plan.child()
    if plan.nodeName() == "LogicalRelation":
        return plan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    return plan.nodeName() in ("Range", "LocalRelation")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory shared by all executors.

    The checkpoint directory is optional only in local mode, which falls back to the
    ``STALLBOOK_LOCAL_SCRATCH`` environment variable and then to the SQL warehouse directory.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        base_dir = os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    return f"{base_dir.rstrip('/')}/stallbook/run_{uuid.uuid4().hex[:16]}"


def map_concurrently(
    spark: SparkSession, func: Callable[[str], T], names: Iterable[str]
) -> dict[str, T]:
    """Call ``func`` for each table name concurrently, so that small jobs use idle executors."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(func), name)
            for name in names
        }
        return {name: future.result() for name, future in futures.items()}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, skipping any key that the user has already set."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


@contextmanager
def cached(*tables: DataFrame) -> Iterator[None]:
    """Cache DataFrames within the context. Any query built on the same plan reads the cache."""
    # Let AQE coalesce the cached plan, or even a tiny aggregate keeps all its shuffle partitions.
    coalesce_conf = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    uncached_dfs = [df for df in tables if df.storageLevel == StorageLevel.NONE]
    for df in uncached_dfs:
        with default_settings(df.sparkSession, coalesce_conf):
            df.persist()
    try:
        yield
    finally:
        for df in reversed(uncached_dfs):
            df.unpersist()
