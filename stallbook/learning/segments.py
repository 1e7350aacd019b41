"""Customer segmentation by recency, frequency and monetary value (RFM).

Segments are k-means clusters. Spark ML's ``KMeans`` samples its initial centroids, so its
result depends on partitioning even with a fixed seed. This implementation uses rule-based
initialization and fixed-point integer sums to make the segments reproducible.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    datediff,
    lit,
    log,
    rint,
    stddev_pop,
    struct,
    when,
)

from stallbook.functions.numbers import clamped_log1p, sum_or_zero
from stallbook.functions.orders import PERSON_ID_COL, PURCHASED_AT_COL, purchase_date
from stallbook.model.orders import order_facts
from stallbook.operators.ordering import exact_quantiles
from stallbook.operators.profiling import QUARTILES
from stallbook.session import new_scratch_path
from stallbook.sources.files import materialize
from stallbook.sources.marketplace import Marketplace, Source

# Convergence tolerance: stop once an iteration lowers the mean squared distance by less than this.
MIN_GAIN = 1e-3
FIXED_POINT_SCALE = 1_000_000


class Clustering(NamedTuple):
    """Cluster centroids and the variance they explain per buyer."""

    explained: float
    centres: list[tuple[float, ...]]


def customer_segments(spark: SparkSession, source: Source) -> DataFrame:
    """Return RFM metrics and one of four segments for every buyer with a timestamped order.

    Buyers are clustered on ``ln(1 + total_paid)``, ``ln(total_orders)`` and ``recency_days``,
    each scaled to unit variance. Segments are numbered by ascending spend, and their
    within-cluster variance never exceeds that of a split by spend quartile.
    """
    buyers_df = materialize(
        _build_buyer_features(Marketplace.open(spark, source)), new_scratch_path(spark)
    )
    features = _standardise_features(
        buyers_df,
        [clamped_log1p("total_paid"), log("total_orders"), col("recency_days")],
    )
    spend, frequency, recency = features

    # Iterations never increase within-cluster variance, so the quartile baseline bounds the result.
    quartiles = exact_quantiles(buyers_df, "total_paid", QUARTILES).first()
    quartile_init = sum(
        (col("total_paid") > lit(quartile)).cast("int") for quartile in quartiles
    )
    # Initial clusters: repeat buyers, lapsed buyers, recent high spenders, recent low spenders.
    rfm_init = (
        when(frequency > 0, 0).when(recency > 0.5, 1).when(spend > 0, 2).otherwise(3)
    )
    best = max(
        _compute_clustering(buyers_df, features, init)
        for init in (quartile_init, rfm_init)
    )

    while True:
        previous = best
        best = _compute_clustering(
            buyers_df, features, _nearest_centroid(features, best.centres)
        )
        if best.explained - previous.explained < MIN_GAIN:
            return buyers_df.withColumn(
                "segment", _nearest_centroid(features, best.centres)
            )


def _build_buyer_features(market: Marketplace) -> DataFrame:
    max_purchase_date = market["market_orders"].agg(F.max(purchase_date())).scalar()
    return (
        order_facts(market, (PERSON_ID_COL, PURCHASED_AT_COL, "payment_total"))
        .dropna(subset=[PERSON_ID_COL, PURCHASED_AT_COL])
        .groupBy(PERSON_ID_COL)
        .agg(
            F.max(purchase_date()).alias("last_day"),
            count("*").alias("total_orders"),
            sum_or_zero("payment_total").alias("total_paid"),
        )
        .select(
            PERSON_ID_COL,
            datediff(max_purchase_date, "last_day").alias("recency_days"),
            "total_orders",
            "total_paid",
        )
    )


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance. Constant features become 0."""
    moments = df.agg(
        *(
            struct(F.round(avg(feature), 6), F.round(stddev_pop(feature), 6))
            for feature in features
        )
    ).first()
    return [
        (feature - mean) / stddev if stddev else lit(0.0)
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    ]


def _compute_clustering(
    df: DataFrame, features: Sequence[Column], cluster_id: Column
) -> Clustering:
    """Compute centroids and explained variance in one pass, collecting at most four rows."""
    feature_sums = (
        F.sum(rint(feature * FIXED_POINT_SCALE).cast("bigint")) for feature in features
    )
    cluster_stats = (
        df.groupBy(cluster_id).agg(count("*"), array(*feature_sums)).collect()
    )
    clusters = sorted(
        (tuple(total / size / FIXED_POINT_SCALE for total in totals), size)
        for _, size, totals in cluster_stats
    )
    row_count = sum(size for _, size in clusters)
    explained_variance = sum(
        size / row_count * sum(x * x for x in centroid) for centroid, size in clusters
    )
    return Clustering(explained_variance, [centroid for centroid, _ in clusters])


def _nearest_centroid(
    features: Sequence[Column], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return the 1-based index of the centroid nearest to each row.

    The squared distance omits the row's squared norm, which is the same for every centroid.
    """
    distances = array(
        *(
            sum(
                x * (x - 2 * feature)
                for x, feature in zip(centroid, features, strict=True)
            )
            for centroid in centroids
        )
    ).cast("array<double>")
    return array_position(distances, array_min(distances)).cast("int")
