"""Structured Streaming jobs.

Each job streams one table from the ``source`` directory, stores its checkpoint under
``streams/`` in the warehouse and returns the output table. Rerunning with the same ``output``
resumes from the checkpoint. Results are independent of row order and micro-batch boundaries,
and late rows are never dropped.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from stallbook.functions import orders as terms
from stallbook.functions.numbers import sum_or_zero
from stallbook.operators.joins import skew_safe_left_join, lookup_join
from stallbook.session import shuffle_partitions
from stallbook.sources.files import read_or_empty, materialize
from stallbook.sources.marketplace import Marketplace, table_path
from stallbook.sources.partitioned_table import (
    HASH_BUCKETS,
    PartitionedTable,
    get_distinct_partitions,
)
from stallbook.sources.warehouse import Output, Warehouse
from stallbook.streaming.arrivals import (
    DEFAULT_PACE,
    Pace,
    for_new_rows,
    materialize_batch,
    read_stream,
)
from stallbook.streaming.running_totals import RunningTotals

Folder = str | os.PathLike

DAILY_ORDERS_SCHEMA = (
    "purchase_date date, orders bigint, delivered_orders bigint, late_orders bigint"
)
MONTHLY_SALES_SCHEMA = (
    "month date, payment_type string, payments bigint, sales decimal(20,2)"
)
ORDER_STATUS_SCHEMA = (
    "order_id string, order_status string, update_count bigint,"
    " first_changed_at timestamp_ntz, last_changed_at timestamp_ntz, last_update_id bigint,"
    " batch_id bigint"
)
ALERTS_SCHEMA = "review_id string, order_id string, review_score int, seller_id string"


def stream_daily_orders(
    spark: SparkSession,
    source: Folder,
    output: Output = None,
    pace: Pace = DEFAULT_PACE,
) -> DataFrame:
    """Update ``analytics.daily_orders`` with total, delivered and late order counts per day."""
    warehouse = Warehouse.open(spark, output)
    stream_dir = warehouse.path("streams", "daily_orders")
    analytics = warehouse.analytics()
    count_conditions = {
        "orders": lit(True),
        "delivered_orders": terms.is_delivered(),
        "late_orders": terms.is_delivered() & terms.is_late(),
    }

    def aggregate_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy("purchase_date").agg(
            *(F.sum(name).alias(name) for name in count_conditions)
        )

    totals = RunningTotals(
        spark, f"{stream_dir}/totals", DAILY_ORDERS_SCHEMA, aggregate_by_day
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(batch_df, batch_id)
        analytics.replace("daily_orders", totals.read())

    orders_df = (
        read_stream(spark, source, "market_orders", pace)
        .filter(col(terms.PURCHASED_AT_COL).isNotNull())
        .select(
            "order_id",
            terms.purchase_date().alias("purchase_date"),
            *(
                when(condition, 1).otherwise(0).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
    )
    for_new_rows(orders_df, update_totals, f"{stream_dir}/checkpoint", pace)
    return read_or_empty(
        spark, table_path(analytics.folder, "daily_orders"), DAILY_ORDERS_SCHEMA
    )


def stream_monthly_sales(
    spark: SparkSession,
    source: Folder,
    output: Output = None,
    pace: Pace = DEFAULT_PACE,
) -> DataFrame:
    """Update ``analytics.monthly_payments`` with sales per purchase month and payment type.

    Duplicate payments count once. The month is null if the order is unknown or has no purchase date.
    """
    warehouse = Warehouse.open(spark, output)
    stream_dir = warehouse.path("streams", "monthly_payments")
    analytics = warehouse.analytics()
    orders_df = Marketplace.open(spark, source)["market_orders"]
    order_months_df = orders_df.select(
        "order_id", terms.purchase_month().alias("month")
    )
    month_lookup_df = _write_bucketed_by_order(
        warehouse, "order_months", order_months_df
    )

    def aggregate_by_month(df: DataFrame) -> DataFrame:
        return df.groupBy("month", "payment_type").agg(
            F.sum("payments").alias("payments"), sum_or_zero("sales").alias("sales")
        )

    totals = RunningTotals(
        spark, f"{stream_dir}/totals", MONTHLY_SALES_SCHEMA, aggregate_by_month
    )

    def update_totals(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = materialize_batch(
            spark, batch_df, f"{stream_dir}/batch"
        ).withColumn("payments", lit(1))
        totals.add(
            lookup_join(
                staged_df,
                _filter_to_batch_orders(month_lookup_df, staged_df),
                "order_id",
            ),
            batch_id,
        )
        analytics.replace("monthly_payments", totals.read())

    payments_df = read_stream(spark, source, "order_payments", pace).select(
        "order_id",
        "payment_sequential",
        "payment_type",
        col("payment_value").alias("sales"),
    )
    for_new_rows(payments_df, update_totals, f"{stream_dir}/checkpoint", pace)
    return read_or_empty(
        spark, table_path(analytics.folder, "monthly_payments"), MONTHLY_SALES_SCHEMA
    )


def stream_order_status(
    spark: SparkSession,
    source: Folder,
    output: Output = None,
    pace: Pace = DEFAULT_PACE,
    buckets: int = HASH_BUCKETS,
) -> DataFrame:
    """Upsert late, out-of-order and duplicate status updates into ``analytics/order_status``.

    The target is a plain Parquet table with one row per order, in ``buckets`` hash partitions.
    Each batch rewrites only the affected partitions. The bucket count is fixed on the first run;
    allow one bucket for every few million orders.
    """
    warehouse = Warehouse.open(spark, output)
    stream_dir = warehouse.path("streams", "order_status")
    table = PartitionedTable(
        spark, warehouse.path("analytics"), "order_status", "bucket"
    )
    bucket_expr = table.create_hashed(ORDER_STATUS_SCHEMA, "order_id", buckets)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = materialize_batch(
            spark, batch_df.withColumn("bucket", bucket_expr), f"{stream_dir}/batch"
        )
        affected_buckets = get_distinct_partitions(staged_df, "bucket")
        combined_df = table.read(affected_buckets).unionByName(
            staged_df, allowMissingColumns=True
        )
        table.replace(affected_buckets, _merge_latest_statuses(combined_df, batch_id))

    updates_df = read_stream(spark, source, "order_updates", pace).select(
        "order_id",
        "order_status",
        lit(1).alias("update_count"),
        col("changed_at").alias("first_changed_at"),
        col("changed_at").alias("last_changed_at"),
        col("update_id").alias("last_update_id"),
    )
    for_new_rows(updates_df, upsert_batch, f"{stream_dir}/checkpoint", pace)
    return table.read().drop("last_update_id", "batch_id", "bucket")


def _merge_latest_statuses(df: DataFrame, batch_id: int) -> DataFrame:
    """Merge existing rows and new updates (null ``batch_id``) into one row per order.

    An existing row with the current batch id was written just before a restart, so its
    ``update_count`` already includes the replayed batch.
    """
    latest_update = F.max(struct("last_changed_at", "last_update_id", "order_status"))
    already_merged_count = F.sum(when(col("batch_id") == batch_id, col("update_count")))
    return df.groupBy("order_id", "bucket").agg(
        latest_update["order_status"].alias("order_status"),
        coalesce(already_merged_count, F.sum("update_count")).alias("update_count"),
        F.min("first_changed_at").alias("first_changed_at"),
        latest_update["last_changed_at"].alias("last_changed_at"),
        latest_update["last_update_id"].alias("last_update_id"),
        lit(batch_id).cast("bigint").alias("batch_id"),
    )


def stream_negative_reviews(
    spark: SparkSession,
    source: Folder,
    output: Output = None,
    pace: Pace = DEFAULT_PACE,
) -> DataFrame:
    """Append one alert per negative review and seller to ``analytics/review_alerts``.

    A review whose order has no known seller produces one alert with a null ``seller_id``.
    """
    warehouse = Warehouse.open(spark, output)
    stream_dir = warehouse.path("streams", "review_alerts")
    alerts_path = table_path(warehouse.path("analytics"), "review_alerts")
    items_df = Marketplace.open(spark, source)["order_items"]
    seller_lookup_df = _write_bucketed_by_order(
        warehouse, "order_sellers", items_df.select("order_id", "seller_id").dropna()
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        staged_df = materialize_batch(spark, batch_df, f"{stream_dir}/batch")
        sellers_df = materialize(
            _filter_to_batch_orders(seller_lookup_df, staged_df),
            f"{stream_dir}/sellers",
        )
        alerts_df = skew_safe_left_join(staged_df, sellers_df, "order_id").select(
            *staged_df.columns, "seller_id"
        )
        alerts_df.write.mode("overwrite").parquet(f"{alerts_path}/batch_id={batch_id}")

    negative_reviews_df = (
        read_stream(spark, source, "order_reviews", pace)
        .filter(terms.is_negative_review())
        .select("review_id", "order_id", "review_score")
    )
    for_new_rows(negative_reviews_df, write_alerts, f"{stream_dir}/checkpoint", pace)
    return read_or_empty(spark, alerts_path, ALERTS_SCHEMA)


def _write_bucketed_by_order(
    warehouse: Warehouse, table_name: str, df: DataFrame
) -> DataFrame:
    """Write the distinct rows as this run's lookup table, bucketed and sorted by ``order_id``."""
    layer = warehouse.lookups()
    num_buckets = shuffle_partitions(warehouse.spark)
    layer.replace_bucketed(table_name, df.distinct(), "order_id", num_buckets)
    return warehouse.spark.table(f"{layer.schema}.{table_name}")


def _filter_to_batch_orders(bucketed_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Semi-join a bucketed table to the batch. At any batch size, only the batch's ids are shuffled."""
    return bucketed_df.join(
        batch_df.select("order_id").distinct(), "order_id", "left_semi"
    )
