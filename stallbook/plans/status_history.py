"""Maintain a history table of each order's statuses and their durations."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hour,
    lag,
    max_by,
    min_by,
    row_number,
    when,
)

from stallbook.functions.times import date_of, seconds_between
from stallbook.operators.reshape import unpivot_rows
from stallbook.session import new_scratch_path
from stallbook.sources.files import materialize
from stallbook.sources.marketplace import Marketplace, Source
from stallbook.sources.partitioned_table import (
    HASH_BUCKETS,
    PartitionedTable,
    get_distinct_partitions,
)
from stallbook.sources.warehouse import Output, Warehouse

UPDATES_SCHEMA = (
    "order_id string, changed_at timestamp_ntz, update_id bigint, order_status string"
)
HISTORY_SCHEMA = (
    "order_id string, period_no int, order_status string, update_count bigint,"
    " valid_from timestamp_ntz, valid_to timestamp_ntz, hours_in_status double"
)


def build_status_history(
    spark: SparkSession,
    source: Source,
    output: Output = None,
    buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Merge ``order_updates`` into ``analytics/status_history`` and return the full history.

    A late-arriving update can split an existing period, so all processed updates are retained in
    ``status_updates``. Both tables are hash-partitioned by order id into ``buckets`` partitions,
    and only partitions with new updates are rewritten. Batches may arrive out of order or be
    replayed.
    """
    analytics_path = Warehouse.open(spark, output).path("analytics")
    updates_table = PartitionedTable(spark, analytics_path, "status_updates", "bucket")
    history_table = PartitionedTable(spark, analytics_path, "status_history", "bucket")
    bucket_expr = updates_table.create_hashed(UPDATES_SCHEMA, "order_id", buckets)
    history_table.create_hashed(HISTORY_SCHEMA, "order_id", buckets)

    processed_updates = updates_table.read()
    batch = Marketplace.open(spark, source)["order_updates"].withColumn(
        "bucket", bucket_expr
    )
    new_updates = (
        batch.select(*processed_updates.columns)
        .distinct()
        .join(processed_updates, "update_id", "left_anti")
    )
    new_updates = materialize(new_updates, new_scratch_path(spark))
    affected_buckets = get_distinct_partitions(new_updates, "bucket")
    updates = updates_table.read(affected_buckets).unionByName(new_updates)
    # Write the updates last, so they are reprocessed if the job fails between the two writes.
    history_table.replace(
        affected_buckets,
        build_status_periods(updates).withColumn("bucket", bucket_expr),
    )
    updates_table.replace(affected_buckets, updates)
    return history_table.read().drop("bucket")


def build_status_periods(updates: DataFrame) -> DataFrame:
    """Collapse deduplicated updates into status periods matching ``HISTORY_SCHEMA``.

    Consecutive updates with the same status, including null, form one period. To limit skew, an
    order's updates are sorted within each hour and numbered using per-hour offsets, so no single
    task holds all updates of a frequently changing order.
    """
    hour_keys = ["order_id", "day", "hour"]
    hour_window = Window.partitionBy(*hour_keys).orderBy("changed_at", "update_id")
    status = col("order_status")
    runs = (
        updates.withColumns({"day": date_of("changed_at"), "hour": hour("changed_at")})
        .withColumn("starts", 1 - _matches_previous_row(status, status, hour_window))
        .withColumn("run", F.sum("starts").over(hour_window))
        .groupBy(*hour_keys, "run", status)
        .agg(count("*").alias("updates"), F.min("changed_at").alias("since"))
    )
    order_window = Window.partitionBy("order_id").orderBy("day", "hour")
    offsets = (
        runs.groupBy(*hour_keys)
        .agg(
            count("*").alias("runs"),
            min_by(status, "run").alias("first"),
            max_by(status, "run").alias("last"),
        )
        .withColumn(
            "added",
            col("runs")
            - _matches_previous_row(col("last"), col("first"), order_window),
        )
        .select(
            *hour_keys,
            (F.sum("added").over(order_window) - col("runs")).alias("offset")
        )
    )
    period_no = (col("offset") + col("run")).cast("int")
    # Emit each run twice: once for its own period and once to set the previous period's valid_to.
    row_specs = [
        {"period_no": period_no, "is_own": True},
        {"period_no": period_no - 1, "is_own": False},
    ]
    is_own = col("is_own")
    return (
        unpivot_rows(
            runs.join(offsets, hour_keys),
            row_specs,
            ["order_id", "order_status", "updates", "since"],
        )
        .filter("period_no > 0")
        .groupBy("order_id", "period_no")
        .agg(
            F.max(when(is_own, status)).alias("order_status"),
            F.sum(when(is_own, col("updates"))).alias("update_count"),
            F.min(when(is_own, col("since"))).alias("valid_from"),
            F.min(when(~is_own, col("since"))).alias("valid_to"),
        )
        .withColumn("hours_in_status", seconds_between("valid_from", "valid_to") / 3600)
    )


def _matches_previous_row(
    previous_col: Column, current_col: Column, window: WindowSpec
) -> Column:
    """Return 1 if the previous row's ``previous_col`` equals this row's ``current_col``, else 0.

    The comparison is null-safe. The first row of a window partition always returns 0.
    """
    is_equal = lag(previous_col).over(window).eqNullSafe(current_col)
    return (is_equal & (row_number().over(window) > 1)).cast("int")
