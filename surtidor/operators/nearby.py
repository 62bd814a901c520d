"""The cheapest station within driving distance of each station."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surtidor.operators.analytics import station_coordinates

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Distance on a sphere between two points in degrees, in km to the metre."""
    half = lambda a, b: F.pow(F.sin((F.radians(b) - F.radians(a)) / 2), F.lit(2.0))
    h = half(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half(lon1, lon2)
    return F.round(2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0)))), 3)


def _cells(side_km: float) -> list[Column]:
    """Cell of a point (lat, lon) in a cubic grid through the globe.

    A straight line is never longer than the way over the surface, so points
    within ``side_km`` lie in touching cubes, at the poles and the date line too.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    axes = {"cx": F.cos(lat) * F.cos(lon), "cy": F.cos(lat) * F.sin(lon), "cz": F.sin(lat)}
    return [F.floor(axis * (EARTH_RADIUS_KM / side_km)).alias(name) for name, axis in axes.items()]


def cheapest_within(current: DataFrame, stations: DataFrame, km: float) -> DataFrame:
    """For every current price, the lowest one of the same product within ``km``.

    Stations without one valid pair of coordinates take no part. Each place
    stands for its stations with its lowest price, and is compared only with
    the places in the neighbouring grid cells. Ties go to the nearer station,
    then the smaller id.
    Columns: ideess, product, price_eur_l, cheapest_ideess, cheapest_price, distance_km.
    """
    valid = (F.abs("lat") <= 90) & (F.abs("lon") <= 180)
    placed = current.select("ideess", "product", "price_eur_l").join(station_coordinates(stations).filter(valid), "ideess")
    place = ["product", "lat", "lon"]
    places = placed.groupBy(*place).agg(F.min(F.struct("price_eur_l", "ideess")).alias("best"))
    # Rounding to the metre may bring a point just beyond the limit back to it.
    gridded = places.select("*", *_cells(km + 0.001))
    around = gridded.drop("best")
    for axis in ("cx", "cy", "cz"):
        around = around.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    there = gridded.withColumnsRenamed({"lat": "lat2", "lon": "lon2"})
    distance = great_circle_km(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
    near = around.join(there, ["product", "cx", "cy", "cz"]).withColumn("distance_km", distance).filter(F.col("distance_km") <= km)
    cheapest = near.groupBy(*place).agg(F.min(F.struct("best.price_eur_l", "distance_km", "best.ideess")).alias("c"))
    return placed.join(cheapest, place).select(
        "ideess", "product", "price_eur_l", F.col("c.ideess").alias("cheapest_ideess"), F.col("c.price_eur_l").alias("cheapest_price"), "c.distance_km"
    )
