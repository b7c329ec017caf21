"""Planar geometry on degrees and the fixed home geofence."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The fixed home of the geofence rule and its radius, in degrees.
HOME_LAT = 48.98561
HOME_LON = 8.39571
HOME_RADIUS_DEG = 0.00135


def planar_distance(lat1: Column, lon1: Column, lat2, lon2) -> Column:
    """Euclidean distance in degrees (not metres)."""
    lat2 = lat2 if isinstance(lat2, Column) else F.lit(float(lat2))
    lon2 = lon2 if isinstance(lon2, Column) else F.lit(float(lon2))
    dlat = lat1 - lat2
    dlon = lon1 - lon2
    return F.sqrt(dlat * dlat + dlon * dlon)


def point(lat: Column, lon: Column) -> Column:
    return F.struct(lat.cast("double").alias("lat"), lon.cast("double").alias("lon"))
