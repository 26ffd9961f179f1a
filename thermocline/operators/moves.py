"""Where devices moved to, by the coordinates that they report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .series import with_previous

EARTH_RADIUS_KM = 6371.0

_NUMBER = r" *([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)) *"
_PLACE = f"^{_NUMBER},{_NUMBER}$"


def great_circle_km(from_lat: Column, from_lon: Column, to_lat: Column, to_lon: Column) -> Column:
    """Distance of two places in degrees on a sphere, exact for close ones too."""
    lat_a, lat_b = F.radians(from_lat), F.radians(to_lat)
    half = F.pow(F.sin((lat_b - lat_a) / 2), 2) + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin(F.radians(to_lon - from_lon) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def location_moves(readings: DataFrame) -> DataFrame:
    """One row per reading whose coordinates differ from those before it in its
    device's series: ``chip_id``, ``moved_at``, both places and ``distance_km``.

    ``loc`` is "latitude,longitude"; readings without a device, an event time or
    such a place take no part.  Repeated readings count once.  Readings of one
    event time are ordered by latitude and longitude.
    """
    # Adding zero makes -0.0 the same place as 0.0.
    part = lambda i: F.regexp_extract("loc", _PLACE, i).cast("double") + F.lit(0.0)
    places = (
        readings.where(F.col("chip_id").isNotNull() & F.col("event_timestamp").isNotNull() & F.col("loc").rlike(_PLACE))
        .select("chip_id", "event_timestamp", part(1).alias("lat"), part(2).alias("lon"))
        .where(F.col("lat").between(-90, 90) & F.col("lon").between(-180, 180))
        .distinct()
    )
    order = [F.col(c) for c in ("event_timestamp", "lat", "lon")]
    both = with_previous(places, ["chip_id"], order, ["lat", "lon"])
    moved = both.where(F.col("has_prev") & ((F.col("lat") != F.col("prev_lat")) | (F.col("lon") != F.col("prev_lon"))))
    ends = [F.col("prev_lat"), F.col("prev_lon"), F.col("lat"), F.col("lon")]
    names = ["from_lat", "from_lon", "to_lat", "to_lon"]
    return moved.select(
        "chip_id", F.col("event_timestamp").alias("moved_at"), *[c.alias(n) for c, n in zip(ends, names)],
        great_circle_km(*ends).alias("distance_km"))
