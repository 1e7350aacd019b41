"""The executive page: headline cards, month-over-month change, leaders and laggards."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, count, explode, lit, when

from stallbook.dashboard import measures
from stallbook.dashboard.slicers import NO_SLICERS, Slicers, apply_slicers
from stallbook.functions.numbers import (
    cast_amount,
    format_percent_change,
    percent_change,
    coalesce_zero,
    sum_or_zero,
)
from stallbook.functions.orders import PERSON_ID_COL, PURCHASED_AT_COL, item_revenue
from stallbook.model.dimensions import CATEGORY_COL, product_categories
from stallbook.operators.joins import lookup_join
from stallbook.operators.ranking import top_and_bottom_k, previous_month_value
from stallbook.operators.reshape import (
    create_literal_df,
    build_aggregate_report,
    union_with_label,
)
from stallbook.sources.marketplace import Marketplace, Source

HEADLINE_MEASURES = (measures.sales, measures.orders, measures.customers)


def kpi_cards(
    spark: SparkSession, source: Source, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """One row with the three headline and the four delivery cards for the whole slice."""
    columns = (
        "order_id",
        PERSON_ID_COL,
        "payment_total",
        "order_status",
        "is_late",
        "delay_days",
    )
    return apply_slicers(Marketplace.open(spark, source), slicers, *columns).agg(
        *measures.alias_measures(
            *HEADLINE_MEASURES,
            measures.delivered_pct,
            measures.on_time_pct,
            measures.avg_delay_days,
            measures.avg_late_delay_days,
        )
    )


def kpi_card_changes(
    spark: SparkSession, source: Source, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Each headline card for the selected months, against the same selection one month earlier.

    Without a month slicer, the month of the marketplace's latest purchase is selected. Customers
    are counted both as persons and, in ``customer_records``, by their id. The previous value and
    the changes are null if the earlier selection has no order.
    """
    market = Marketplace.open(spark, source)
    if not slicers.months:
        (latest,) = market["market_orders"].agg(F.max(PURCHASED_AT_COL)).first()
        slicers = replace(slicers, months=[latest.isoformat()[:7]] if latest else ())
    cards = (*HEADLINE_MEASURES, measures.customer_records)
    orders = _orders_by_month(market, slicers, PERSON_ID_COL, "customer_id")
    periods = (
        orders.withColumn("ago", explode(lit([0, 1])))
        .filter(slicers.selects_month(add_months("month", "ago")))
        .groupBy("ago")
        .agg(*measures.alias_measures(*cards))
    )

    def value(card: measures.Measure, ago: int) -> Column:
        return cast_amount(F.max(when(col("ago") == ago, col(card.__name__))))

    rows = (
        {
            "card": card.__name__,
            "value": coalesce_zero(value(card, 0)),
            "previous_value": value(card, 1),
        }
        for card in cards
    )
    return build_aggregate_report(periods, rows).withColumns(
        {
            "variance": cast_amount(col("value") - col("previous_value")),
            "mom_pct": percent_change("value", "previous_value"),
        }
    )


def executive_page(
    spark: SparkSession, source: Source, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Sales, orders and customers of each month with an order, against the month before.

    The month before is the previous calendar month under the state and category slicers,
    whether or not the month slicer selects it. Changes are null if it has no order.
    """
    names = [measure.__name__ for measure in HEADLINE_MEASURES]
    monthly = (
        _orders_by_month(Marketplace.open(spark, source), slicers, PERSON_ID_COL)
        .groupBy("month")
        .agg(*measures.alias_measures(*HEADLINE_MEASURES))
        .withColumns({f"previous_{name}": previous_month_value(name) for name in names})
    )
    changes = {name: percent_change(name, f"previous_{name}") for name in names}
    return (
        monthly.filter(slicers.selects_month(col("month")))
        .select(
            "month",
            *names,
            cast_amount(col("sales") - col("previous_sales")).alias("sales_variance"),
            (col("orders") - col("previous_orders")).alias("orders_variance"),
            *(change.alias(f"{name}_mom_pct") for name, change in changes.items()),
            *(
                format_percent_change(change).alias(f"{name}_mom_label")
                for name, change in changes.items()
            ),
        )
        .orderBy("month")
    )


def sliced_kpis(
    spark: SparkSession, source: Source, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """The cards of each selected month, even an empty one, with the change in sales."""
    orders = _orders_by_month(
        Marketplace.open(spark, source), slicers, PERSON_ID_COL, "order_status"
    )
    if slicers.months:
        # A row without an order keeps each selected month in the result and adds to no measure.
        selected = create_literal_df(
            spark, ({"month": start} for start in slicers.month_starts)
        )
        orders = orders.unionByName(selected, allowMissingColumns=True)
    return (
        orders.groupBy("month")
        .agg(*measures.alias_measures(*HEADLINE_MEASURES, measures.delivered_pct))
        .withColumn(
            "previous_sales",
            previous_month_value(when(col("orders") > 0, col("sales"))),
        )
        .withColumn("sales_mom_pct", percent_change("sales", "previous_sales"))
        .filter(slicers.selects_month(col("month")))
        .orderBy("month")
    )


def city_growth(
    spark: SparkSession, source: Source, slicers: Slicers = NO_SLICERS
) -> DataFrame:
    """Monthly sales of every city against its previous calendar month."""
    orders = _orders_by_month(
        Marketplace.open(spark, source), slicers, "customer_city", "customer_state"
    )
    return (
        measures.group_by_city(orders, "month")
        .agg(*measures.alias_measures(measures.sales))
        .withColumn(
            "previous_sales", previous_month_value("sales", by=["city", "state"])
        )
        .withColumns(
            {
                "sales_variance": cast_amount(col("sales") - col("previous_sales")),
                "sales_mom_pct": percent_change("sales", "previous_sales"),
            }
        )
        .filter(slicers.selects_month(col("month")))
    )


def leaders_and_laggards(
    spark: SparkSession, source: Source, slicers: Slicers = NO_SLICERS, k: int = 5
) -> DataFrame:
    """The top and bottom ``k`` named categories and cities.

    Cities rank by what was paid. Payments cannot be split by category, so categories rank by
    the revenue of their items.
    """
    market = Marketplace.open(spark, source)
    items = lookup_join(
        market["order_items"],
        apply_slicers(market, slicers, "order_id"),
        "order_id",
        "left_semi",
    )
    categories = (
        items.groupBy("product_id")
        .agg(F.sum(item_revenue()).alias("revenue"))
        .join(
            product_categories(market).filter(col(CATEGORY_COL).isNotNull()),
            "product_id",
        )
        .groupBy(
            col(CATEGORY_COL).alias("name"), lit(None).cast("string").alias("state")
        )
        .agg(sum_or_zero("revenue").alias("amount"))
    )
    paid = apply_slicers(
        market, slicers, "customer_city", "customer_state", "payment_total"
    )
    cities = (
        measures.group_by_city(paid)
        .agg(measures.sales().alias("amount"))
        .withColumnRenamed("city", "name")
    )
    return union_with_label(
        "dimension",
        {
            dimension: top_and_bottom_k(amounts, k, "amount", ["name", "state"])
            for dimension, amounts in (("category", categories), ("city", cities))
        },
    )


def product_extremes(
    spark: SparkSession, source: Source, slicers: Slicers = NO_SLICERS, k: int = 5
) -> DataFrame:
    """The top and bottom ``k`` single products, by revenue and by units sold.

    All products in the orders of the slice compete, also those that the product table lacks.
    """
    market = Marketplace.open(spark, source)
    orders = apply_slicers(market, slicers, "order_id")
    sold = (
        lookup_join(market["order_items"], orders, "order_id", "left_semi")
        .filter(col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(
            count("*").alias("units_sold"), sum_or_zero(item_revenue()).alias("revenue")
        )
        .join(product_categories(market), "product_id", "left")
        .select("product_id", CATEGORY_COL, "units_sold", "revenue")
    )
    rankings = {
        name: top_and_bottom_k(sold, k, name, ["product_id"])
        for name in ("revenue", "units_sold")
    }
    return union_with_label("ranked_by", rankings)


def _orders_by_month(market: Marketplace, slicers: Slicers, *columns: str) -> DataFrame:
    """Paid amounts and ``month`` of the orders in the selected months and those just before."""
    widened = slicers.with_previous_months()
    orders = apply_slicers(
        market, widened, "order_id", "purchase_month", "payment_total", *columns
    )
    return orders.withColumnRenamed("purchase_month", "month").filter(
        col("month").isNotNull()
    )
