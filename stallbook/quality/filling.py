"""Impute missing product attributes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    struct,
    when,
)

from stallbook.model.dimensions import SOURCE_CATEGORY_COL
from stallbook.operators.joins import lookup_join
from stallbook.operators.ordering import exact_quantiles
from stallbook.operators.salting import hot_keys
from stallbook.schemas import INT, SCHEMAS
from stallbook.session import new_scratch_path
from stallbook.sources.files import materialize
from stallbook.sources.marketplace import Marketplace, Source

IMPUTED_COLUMNS = [field.name for field in SCHEMAS["products"] if field.dataType == INT]


def fill_missing_product_values(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate product rows and impute missing listing metrics, weights and dimensions.

    Nulls are filled with the category median, falling back to the global median. The lower median
    is used for an even number of values. ``filled_columns`` lists the imputed columns.
    """
    raw_products = Marketplace.open(spark, source)["products"].select(
        *SCHEMAS["products"].names
    )
    products = raw_products.distinct()
    # Each value contributes to its category's median and, under a null scope, to the global median.
    scopes = explode(array_distinct(array(lit(None), SOURCE_CATEGORY_COL)))
    unpivoted = products.withColumn("scope", scopes).unpivot(
        "scope", IMPUTED_COLUMNS, "figure", "value"
    )
    medians = exact_quantiles(
        unpivoted, "value", {"median": 0.5}, ["scope", "figure"], interpolate=False
    )
    pivot_exprs = (
        F.max(when(col("figure") == name, col("median").cast(INT))).alias(name)
        for name in IMPUTED_COLUMNS
    )
    category_medians = (
        medians.groupBy("scope")
        .agg(struct(*pivot_exprs))
        .toDF(SOURCE_CATEGORY_COL, "usual")
    )
    category_medians = materialize(category_medians, new_scratch_path(spark))
    global_medians = (
        category_medians.filter(isnull(SOURCE_CATEGORY_COL)).select("usual").scalar()
    )

    joined = lookup_join(
        products,
        category_medians,
        SOURCE_CATEGORY_COL,
        hot=hot_keys(raw_products, SOURCE_CATEGORY_COL),
    )
    imputed_exprs = {
        name: coalesce(name, f"usual.{name}", f"overall.{name}")
        for name in IMPUTED_COLUMNS
    }
    imputed_names = (
        when(isnull(name) & value.isNotNull(), name)
        for name, value in imputed_exprs.items()
    )
    return (
        joined.withColumn("overall", global_medians)
        .withColumns(
            {**imputed_exprs, "filled_columns": concat_ws(",", *imputed_names)}
        )
        .select(*raw_products.columns, "filled_columns")
    )
