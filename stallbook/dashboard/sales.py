"""Sales page: trends, payment mix, new and repeat customers, order spikes and the order table."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    lit,
    sequence,
    when,
)

from stallbook.dashboard import measures
from stallbook.dashboard.slicers import NO_SLICERS, Slicers, apply_slicers
from stallbook.functions import times
from stallbook.functions.numbers import (
    cast_amount,
    coalesce_zero,
    percent,
    ratio,
    sum_or_zero,
)
from stallbook.functions.orders import PERSON_ID_COL, PURCHASED_AT_COL, purchase_date
from stallbook.model.dimensions import calendar_days
from stallbook.model.persons import person_purchase_months
from stallbook.operators.joins import lookup_join
from stallbook.operators.ranking import group_total
from stallbook.operators.reshape import RowSpec, unpivot_rows
from stallbook.sources.marketplace import Marketplace, Source


def sales_analysis_page(
    spark: SparkSession, source: Source, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return sales, orders and customers for every calendar day, month, quarter and year.

    Empty periods are zero-filled. A month slicer also filters the calendar.

    Distinct customer counts are not additive across days. Flagging each person's first purchase
    day in every period makes them additive, so all four grains roll up from one daily aggregate.
    Each person's window partition has at most one row per calendar day.
    """
    market = Marketplace.open(spark, source)
    person_daily_df = (
        apply_slicers(
            market,
            slicers,
            "order_id",
            PERSON_ID_COL,
            PURCHASED_AT_COL,
            "payment_total",
        )
        .filter(col(PURCHASED_AT_COL).isNotNull())
        .groupBy(PERSON_ID_COL, purchase_date().alias("day"))
        .agg(*measures.alias_measures(measures.sales, measures.orders))
        .withColumn(
            "day_before",
            lag("day").over(Window.partitionBy(PERSON_ID_COL).orderBy("day")),
        )
    )
    daily_df = person_daily_df.groupBy("day").agg(
        F.sum("sales").alias("sales"),
        F.sum("orders").alias("orders"),
        *(
            count_if(_is_first_purchase_in_period(grain)).alias(f"first_in_{grain}")
            for grain in times.TIME_GRAINS
        ),
    )
    is_selected = slicers.selects_month(times.month_start("day"))
    calendar_df = calendar_days(market).toDF("day").filter(is_selected)
    period_specs = (
        {
            "grain": grain,
            "period_start": times.period_start("day", grain),
            "customers": col(f"first_in_{grain}"),
        }
        for grain in times.TIME_GRAINS
    )
    gap_filled_df = daily_df.unionByName(calendar_df, allowMissingColumns=True)
    return (
        unpivot_rows(gap_filled_df, period_specs, keep=["sales", "orders"])
        .groupBy("grain", "period_start")
        .agg(
            sum_or_zero("sales").alias("sales"),
            coalesce_zero(F.sum("orders")).alias("orders"),
            coalesce_zero(F.sum("customers")).alias("customers"),
        )
    )


def payment_mix(
    spark: SparkSession, source: Source, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return each payment method's share of sales per month and overall (period ``all``)."""
    market = Marketplace.open(spark, source)
    orders_df = apply_slicers(market, slicers, "order_id", "purchase_month")
    payments_df = lookup_join(market["order_payments"], orders_df, "order_id", "inner")
    sales_expr = sum_or_zero("payment_value").alias("sales")
    return measures.aggregate_monthly_and_overall(
        payments_df, [sales_expr], by=["payment_type"]
    ).withColumn("share_pct", percent("sales", group_total("sales", by=["period"])))


def payment_method_trends(
    spark: SparkSession, source: Source, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return sales, orders and sales share per payment method by day, month, quarter and year.

    An order with multiple payment methods counts under each. ``previous_share_pct`` is the share
    in the previous calendar period of the filtered data: 0 if the method was not used in that
    period, null if nothing was paid.
    """
    market = Marketplace.open(spark, source)
    orders_df = apply_slicers(market, slicers, "order_id", PURCHASED_AT_COL).dropna()
    daily_df = (
        market["order_payments"]
        .groupBy("order_id", "payment_type")
        .agg(F.sum("payment_value").alias("paid"))
        .join(orders_df, "order_id")
        .groupBy(purchase_date().alias("day"), "payment_type")
        .agg(F.sum("paid").alias("sales"), count("*").alias("orders"))
    )

    def build_period_spec(grain: str) -> RowSpec:
        start = times.period_start("day", grain)
        return {
            "grain": grain,
            "period_start": start,
            "place": times.period_index(start, grain),
        }

    def previous_period_sales(*partition_cols: str) -> Column:
        return F.sum("sales").over(
            Window.partitionBy(*partition_cols).orderBy("place").rangeBetween(-1, -1)
        )

    previous_method_sales = coalesce_zero(
        previous_period_sales("grain", "payment_type")
    )
    return (
        unpivot_rows(
            daily_df,
            map(build_period_spec, times.TIME_GRAINS),
            keep=["payment_type", "sales", "orders"],
        )
        .groupBy("grain", "period_start", "payment_type", "place")
        .agg(sum_or_zero("sales").alias("sales"), F.sum("orders").alias("orders"))
        .withColumn(
            "share_pct", percent("sales", group_total("sales", by=["grain", "place"]))
        )
        .withColumn(
            "previous_share_pct",
            percent(previous_method_sales, previous_period_sales("grain")),
        )
        .drop("place")
    )


def new_vs_repeat_customers(
    spark: SparkSession, source: Source, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Count new and repeat customers per month.

    A repeat customer has a purchase in an earlier month. Slicers determine which customers are
    counted, but the classification always uses their full order history.
    """
    market = Marketplace.open(spark, source)
    person_months_df = person_purchase_months(market)
    if slicers.any_set:
        join_keys = [PERSON_ID_COL, "purchase_month"]
        person_months_df = person_months_df.join(
            apply_slicers(market, slicers, *join_keys).distinct(),
            join_keys,
            "left_semi",
        )
    is_new = col("purchase_month") == col("cohort_month")
    return person_months_df.groupBy(col("purchase_month").alias("month")).agg(
        count("*").alias("customers"),
        count_if(is_new).alias("new_customers"),
        count_if(~is_new).alias("repeat_customers"),
    )


def order_spike_days(
    spark: SparkSession,
    source: Source,
    slicers: Slicers = NO_SLICERS,
    baseline_days: int = 28,
) -> DataFrame:
    """Compare each day's order count with the mean of the preceding ``baseline_days`` days.

    Gaps between order dates are zero-filled.
    """
    day = col("purchase_date")
    date_window = Window.orderBy(day)
    next_order_date = coalesce(lead(day).over(date_window), day + 1)
    daily_df = (
        apply_slicers(Marketplace.open(spark, source), slicers, PURCHASED_AT_COL)
        .filter(col(PURCHASED_AT_COL).isNotNull())
        .groupBy(purchase_date().alias("purchase_date"))
        .count()
        .withColumn("days_covered", datediff(next_order_date, day))
        .withColumn("days_later", explode(sequence(lit(0), col("days_covered") - 1)))
        .select(
            date_add(day, "days_later").alias("purchase_date"),
            when(col("days_later") == 0, col("count")).otherwise(0).alias("orders"),
        )
    )
    trailing_window = date_window.rowsBetween(-baseline_days, -1)
    baseline = when(
        count("*").over(trailing_window) == baseline_days,
        avg("orders").over(trailing_window),
    )
    return daily_df.select(
        day,
        times.weekday_name(times.weekday_number(day)).alias("day_of_week"),
        "orders",
        baseline.alias("baseline"),
        ratio("orders", baseline).alias("lift"),
    )


def order_table_view(
    spark: SparkSession, source: Source, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Return one row per filtered order with location, total sales, delay and mean review score."""
    attribute_cols = (
        "order_id",
        "order_status",
        PURCHASED_AT_COL,
        "customer_city",
        "customer_state",
    )
    metric_cols = ("payment_total", "delay_days", "avg_review_score")
    return apply_slicers(
        Marketplace.open(spark, source), slicers, *attribute_cols, *metric_cols
    ).select(
        *attribute_cols,
        cast_amount(coalesce_zero("payment_total")).alias("sales"),
        "delay_days",
        col("avg_review_score").alias("review_score"),
    )


def _is_first_purchase_in_period(grain: str) -> Column:
    """Return true for a person's first purchase day in the period, and false for null IDs."""
    previous_purchase_day = col("day_before")
    period_start = times.period_start("day", grain)
    return col(PERSON_ID_COL).isNotNull() & (
        previous_purchase_day.isNull() | (previous_purchase_day < period_start)
    )
