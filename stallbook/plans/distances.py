"""Compute shipment distances, geocoding sellers and customers by city."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct, when

from stallbook.functions.numbers import sum_or_zero
from stallbook.functions.orders import delivery_days
from stallbook.functions.places import normalize_city, haversine_km
from stallbook.model.orders import distinct_orders
from stallbook.operators.joins import deduplicate_by_key, lookup_join
from stallbook.operators.ordering import exact_quantiles
from stallbook.operators.reshape import union_with_label
from stallbook.operators.salting import hot_keys
from stallbook.session import map_concurrently, new_scratch_path
from stallbook.sources.files import materialize
from stallbook.sources.marketplace import Marketplace, Source
from stallbook.sources.warehouse import Output, Warehouse

COORDINATE_AXES = ("latitude", "longitude")


def build_delivery_distances(
    spark: SparkSession, source: Source, output: Output = None
) -> DataFrame:
    """Store ``analytics.places`` and ``analytics.delivery_distances``, and return the latter.

    A shipment is what one seller sends for one known order. Its row has the great-circle distance
    from the seller's city to the customer's, null if either is not among the places, with its
    units, freight and whole days to delivery. Report ``distances`` counts who was not located.
    """
    market = Marketplace.open(spark, source)
    warehouse = Warehouse.open(spark, output)
    analytics = warehouse.analytics()
    cities = analytics.replace("places", city_coordinates(market))
    geocoded = map_concurrently(
        spark,
        lambda party: materialize(
            _geocode_party(market, cities, party), new_scratch_path(spark)
        ),
        ("customer", "seller"),
    )
    counts = {
        party: df.agg(
            count("*").alias("total"),
            count_if(isnull(f"{party}_at")).alias("not_located"),
        )
        for party, df in geocoded.items()
    }
    warehouse.report("distances").replace("located", union_with_label("party", counts))

    orders = distinct_orders(
        market, "customer_id", delivery_days().alias("delivery_days")
    )
    items = market["order_items"]
    shipments = (
        items.filter(col("seller_id").isNotNull())
        .groupBy("order_id", "seller_id")
        .agg(count("*").alias("units"), sum_or_zero("freight_value").alias("freight"))
    )
    hot_customers = hot_keys(market["market_orders"], "customer_id")
    orders = lookup_join(orders, geocoded["customer"], "customer_id", hot=hot_customers)
    shipments = lookup_join(
        shipments, geocoded["seller"], "seller_id", hot=hot_keys(items, "seller_id")
    )
    shipments = lookup_join(
        shipments, orders, "order_id", "inner", hot_keys(items, "order_id")
    )
    distance = haversine_km(col("seller_at"), col("customer_at")).alias("distance_km")
    return analytics.replace(
        "delivery_distances",
        shipments.select(
            "order_id", "seller_id", distance, "units", "freight", "delivery_days"
        ),
    )


def city_coordinates(market: Marketplace) -> DataFrame:
    """Return the median coordinates of distinct valid points per normalized city and state."""
    points = (
        market["geolocations"]
        .select(_location_key("geolocation"), "geolocation_lat", "geolocation_lng")
        .toDF("place", *COORDINATE_AXES)
        .select("place.*", *COORDINATE_AXES)
        .dropna()
        .filter("abs(latitude) <= 90 AND abs(longitude) <= 180")
        .distinct()
    )
    unpivoted = points.unpivot(
        ["city", "state"], list(COORDINATE_AXES), "axis", "degrees"
    )
    medians = exact_quantiles(
        unpivoted, "degrees", {"median": 0.5}, ["city", "state", "axis"]
    )
    return medians.groupBy("city", "state").agg(
        *(
            F.max(when(col("axis") == axis, col("median"))).alias(axis)
            for axis in COORDINATE_AXES
        )
    )


def _location_key(prefix: str) -> Column:
    city = normalize_city(f"{prefix}_city")
    state = col(f"{prefix}_state")
    return struct(city.alias("city"), state.alias("state")).alias("place")


def _geocode_party(market: Marketplace, cities: DataFrame, party: str) -> DataFrame:
    """Return each customer or seller ID with its coordinates in ``<party>_at``."""
    locations = market[f"{party}s"].select(f"{party}_id", _location_key(party))
    coordinates = cities.select(
        struct("city", "state").alias("place"),
        struct(*COORDINATE_AXES).alias(f"{party}_at"),
    )
    deduplicated = deduplicate_by_key(locations, f"{party}_id", "place")
    return lookup_join(
        deduplicated, coordinates, "place", hot=hot_keys(locations, "place")
    ).drop("place")
