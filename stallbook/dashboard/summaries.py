"""Pre-aggregated summaries that let a dashboard apply slicers without rescanning the orders."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
)

from stallbook.dashboard import measures
from stallbook.functions.numbers import total
from stallbook.functions.orders import PERSON_ID_COL
from stallbook.functions.sketches import build_hll_sketch
from stallbook.functions.times import period_start, year_month
from stallbook.model.dimensions import CATEGORY_COL, product_categories
from stallbook.model.orders import order_facts
from stallbook.operators.joins import lookup_join
from stallbook.operators.ranking import row_number_within_group, asc_nulls_last_order
from stallbook.operators.reshape import RowSpec, unpivot_rows
from stallbook.sources.marketplace import Marketplace, Source
from stallbook.sources.warehouse import Output, Warehouse

ADDITIVE_MEASURES = (measures.sales, measures.orders, measures.delivered_orders)

# Grouping sets over the month and state slicers. Only the first of the four requires a shuffle.
SLICER_GROUPING_SETS = {
    "neither": (),
    "month_only": ("month",),
    "both": ("month", "state"),
    "state_only": ("state",),
}


def slicer_cube(spark: SparkSession, source: Source) -> DataFrame:
    """Build a cube of the core measures over month, state and category.

    A null dimension means that the slicer is unset. An order counts in full in each of its
    categories, so category rows do not sum to the null-category row.

    Distinct customer counts are not additive across months or states either. Flagging one row
    per person in each group of every grouping set makes them additive, so only the aggregated
    cells, rather than the orders, are replicated four times.
    """
    measure_names = [measure.__name__ for measure in ADDITIVE_MEASURES]
    per_person_df = (
        _explode_order_categories(Marketplace.open(spark, source))
        .groupBy(PERSON_ID_COL, CATEGORY_COL, "month", "state")
        .agg(*measures.alias_measures(*ADDITIVE_MEASURES))
    )
    for set_name, grouping_cols in SLICER_GROUPING_SETS.items():
        is_first_row = (
            row_number_within_group(
                asc_nulls_last_order("month", "state"),
                by=[PERSON_ID_COL, CATEGORY_COL, *grouping_cols],
            )
            == 1
        )
        per_person_df = per_person_df.withColumn(
            set_name, is_first_row & col(PERSON_ID_COL).isNotNull()
        )
    cells_df = per_person_df.groupBy(CATEGORY_COL, "month", "state").agg(
        *(F.sum(name).alias(name) for name in measure_names),
        *(count_if(set_name).alias(set_name) for set_name in SLICER_GROUPING_SETS),
    )
    return (
        unpivot_rows(
            cells_df,
            map(_cube_row, SLICER_GROUPING_SETS),
            keep=[CATEGORY_COL, *measure_names],
        )
        .filter("matches")
        .groupBy(year_month("month").alias("year_month"), "state", CATEGORY_COL)
        .agg(
            total("sales").alias("sales"),
            *(
                F.sum(name).alias(name)
                for name in ("orders", "delivered_orders", "customers")
            ),
        )
    )


def approx_customer_rollup(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Return exact order counts and approximate distinct customers per month, quarter and year.

    Results are given by state and overall. Writes ``analytics.monthly_customer_sketches`` and
    computes the rollup from that table alone.
    """
    sketches_df = monthly_customer_sketches(Marketplace.open(spark, source))
    analytics = Warehouse.open(spark, output).analytics()
    return roll_up_sketches(analytics.replace("monthly_customer_sketches", sketches_df))


def monthly_customer_sketches(market: Marketplace) -> DataFrame:
    """Compute the order count and an HLL sketch of person IDs per month and state.

    Orders with a null person ID or purchase month are excluded.
    """
    return (
        order_facts(market, (PERSON_ID_COL, "customer_state", "purchase_month"))
        .filter(col(PERSON_ID_COL).isNotNull() & col("purchase_month").isNotNull())
        .groupBy("purchase_month", "customer_state")
        .agg(
            count("*").alias("orders"), build_hll_sketch(PERSON_ID_COL).alias("persons")
        )
    )


def roll_up_sketches(sketches_df: DataFrame) -> DataFrame:
    """Merge monthly sketches by month, quarter and year; a null ``state`` means all states."""
    period_specs = (
        {"grain": grain, "period_start": period_start("purchase_month", grain)}
        for grain in ("month", "quarter", "year")
    )
    return (
        unpivot_rows(
            sketches_df, period_specs, keep=["customer_state", "orders", "persons"]
        )
        .withColumn("state", _explode_with_null(array("customer_state")))
        .groupBy("grain", "period_start", "state")
        .agg(
            F.sum("orders").alias("orders"),
            hll_sketch_estimate(hll_union_agg("persons")).alias("customers_estimate"),
        )
    )


def _explode_order_categories(market: Marketplace) -> DataFrame:
    """Explode each order into one row per category, plus one row with a null category."""
    # The size of each collected set is bounded by the number of translated categories.
    order_categories_df = (
        lookup_join(
            market["order_items"], product_categories(market), "product_id", "inner"
        )
        .filter(col(CATEGORY_COL).isNotNull())
        .groupBy("order_id")
        .agg(collect_set(CATEGORY_COL).alias("categories"))
    )
    column_renames = {"purchase_month": "month", "customer_state": "state"}
    return (
        order_facts(
            market,
            (
                "order_id",
                PERSON_ID_COL,
                "order_status",
                "payment_total",
                *column_renames,
            ),
        )
        .withColumnsRenamed(column_renames)
        .join(order_categories_df, "order_id", "left")
        .withColumn(CATEGORY_COL, _explode_with_null(coalesce("categories", array())))
    )


def _cube_row(choice: str) -> RowSpec:
    """Build the row spec for the grouping set named ``choice``.

    ``matches`` is true only if all of the set's grouping columns are non-null.
    """
    grouping_cols = SLICER_GROUPING_SETS[choice]
    return {
        **{
            name: col(name) if name in grouping_cols else None
            for name in ("month", "state")
        },
        "customers": col(choice),
        "matches": reduce(operator.and_, map(isnotnull, grouping_cols), lit(True)),
    }


def _explode_with_null(array_col: Column) -> Column:
    """Explode an array into one row per distinct non-null value, plus exactly one null row."""
    return explode(array_union(array_col, array(lit(None))))
