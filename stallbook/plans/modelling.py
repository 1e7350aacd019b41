"""Build the analytics layer from the staging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from stallbook.functions.orders import PURCHASED_AT_COL
from stallbook.model.dimensions import dim_date, dim_products
from stallbook.model.items import fact_order_items
from stallbook.model.orders import ORDER_FACTS_TABLE, order_facts
from stallbook.operators.reshape import union_with_label
from stallbook.sources.marketplace import Marketplace, Source
from stallbook.sources.warehouse import Output, Warehouse


def build_star_schema(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Overwrite the product and date dimensions, the order item fact table and the reviews.

    Returns the stored ``fact_order_items``. The ``star_schema`` report compares its row count with
    that of ``order_items``; it is higher if and only if a sold product has duplicate rows.
    """
    market = Marketplace.open(spark, source)
    warehouse = Warehouse.open(spark, output)
    stored = warehouse.analytics().replace_all(
        {
            "dim_products": dim_products(spark, market),
            "fact_order_items": fact_order_items(spark, market),
            "order_reviews": market["order_reviews"],
            "dim_date": dim_date(spark, market),
        }
    )
    fact = stored["fact_order_items"]
    tables_to_compare = {"order_items": market["order_items"], "fact_order_items": fact}
    row_counts = {
        name: df.agg(count("*").alias("row_count"))
        for name, df in tables_to_compare.items()
    }
    warehouse.report("star_schema").replace(
        "row_counts", union_with_label("table_name", row_counts)
    )
    return fact


def build_order_facts(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Replace ``analytics.order_facts``: each order with its customer, delay and totals.

    The table is partitioned by purchase month, so a month slicer reads only its own files. It
    also keeps the purchase time for daily trends; the rows returned leave that out.
    """
    facts = order_facts(Marketplace.open(spark, source))
    analytics = Warehouse.open(spark, output).analytics()
    return analytics.replace_partitioned(
        ORDER_FACTS_TABLE, facts, by="purchase_month"
    ).drop(PURCHASED_AT_COL)
