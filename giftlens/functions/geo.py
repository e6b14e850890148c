"""Coordinates and great-circle distance as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def _finite_number(part: Column) -> Column:
    x = F.trim(part).try_cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def parse_lat_lon(text: Column | str) -> Column:
    """'lat,lon' text to ``struct(lat, lon)``.

    Valid text has exactly two comma-separated parts, each a finite decimal
    number after trimming; anything else gives NULL. No range check.
    """
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(text, ",", -1)
    lat = _finite_number(F.get(parts, 0))
    lon = _finite_number(F.get(parts, 1))
    ok = (F.size(parts) == 2) & lat.isNotNull() & lon.isNotNull()
    return F.when(ok, F.struct(lat.alias("lat"), lon.alias("lon")))


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in miles; NULL when any input is NULL or the result is not a number."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    d = F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(a))
    return F.nanvl(d, F.lit(None).cast("double"))


def distance_between(text1: Column | str, text2: Column | str) -> Column:
    """Haversine miles between two 'lat,lon' texts; NULL if either is invalid."""
    a, b = parse_lat_lon(text1), parse_lat_lon(text2)
    return haversine_miles(a["lat"], a["lon"], b["lat"], b["lon"])
