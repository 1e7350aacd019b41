"""City name normalization and great-circle distances."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    cos,
    lower,
    radians,
    regexp_replace,
    sin,
    sqrt,
    translate,
    trim,
    when,
)

from stallbook.functions.columns import ColumnOrName

EARTH_RADIUS_KM = 6371


def normalize_city(city: ColumnOrName) -> Column:
    """Lowercase and trim a city name and strip its accents, in any Unicode normalization form."""
    accented, unaccented = _build_accent_mapping()
    return lower(
        trim(regexp_replace(translate(city, accented, unaccented), r"\p{Mn}", ""))
    )


def haversine_km(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance in km between two ``latitude``/``longitude`` structs."""

    def haversine(axis: str) -> Column:
        return sin(radians(point_a[axis] - point_b[axis]) / 2) ** 2

    cos_product = cos(radians(point_a["latitude"])) * cos(radians(point_b["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1).otherwise(half_chord))


@cache
def _build_accent_mapping() -> tuple[str, str]:
    """Return accented characters and their NFD base characters as aligned ``translate`` strings."""
    base_by_char = {}
    for char in filter(unicodedata.decomposition, map(chr, range(1 << 16))):
        base, *marks = unicodedata.normalize("NFD", char)
        if base != char and all(unicodedata.category(mark) == "Mn" for mark in marks):
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())
