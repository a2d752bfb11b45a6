"""Geometry as plain Spark columns.

A point is ``struct<x:double, y:double>`` (x = longitude in WGS84) and a line
is an ordered ``array`` of such points.  WKT parsing, the California Albers
projections, great-circle distances and WKB encoding are all column
expressions, so they stay inside the JVM and need no geometry library.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84 = "EPSG:4326"
CA_ALBERS_METRES = "EPSG:3310"
CA_ALBERS_FEET = "ESRI:102600"
SUPPORTED_CRS = (WGS84, CA_ALBERS_METRES, CA_ALBERS_FEET)

# Mean earth radius used for great-circle distances, in metres.
EARTH_RADIUS_M = 6_371_008.8

# GRS80 ellipsoid and the parameters of California Albers (EPSG:3310).
GRS80_A = 6_378_137.0
GRS80_INV_F = 298.257222101
ALBERS_PARALLELS_DEG = (34.0, 40.5)
ALBERS_ORIGIN_LAT_DEG = 0.0
ALBERS_CENTRAL_MERIDIAN_DEG = -120.0
ALBERS_FALSE_EASTING_M = 0.0
ALBERS_FALSE_NORTHING_M = -4_000_000.0
# One US survey foot in metres.
US_SURVEY_FOOT_M = 1200.0 / 3937.0

_NUM = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
WKT_POINT_PATTERN = r"(?i)^\s*POINT\s*\(\s*(" + _NUM + r")\s+(" + _NUM + r")\s*\)\s*$"

POINT_TYPE = "struct<x:double,y:double>"
LINE_TYPE = "array<struct<x:double,y:double>>"


def point(x: Column, y: Column) -> Column:
    """Point struct, null when either coordinate is null."""
    return F.when(x.isNotNull() & y.isNotNull(), F.struct(x.cast("double").alias("x"), y.cast("double").alias("y")))


def point_from_wkt(text: Column) -> Column:
    """Parse ``POINT (x y)`` text; null, ``POINT EMPTY`` or malformed text gives null."""
    ok = text.rlike(WKT_POINT_PATTERN)
    x = F.regexp_extract(text, WKT_POINT_PATTERN, 1).try_cast("double")
    y = F.regexp_extract(text, WKT_POINT_PATTERN, 2).try_cast("double")
    return F.when(ok, point(x, y))


def line_from_wkt(points: Column) -> Column:
    """Line from an ordered array of WKT points.

    Null when the array is null, has fewer than two points, or any point does
    not parse.  Vertex order and repeated vertices are kept.
    """
    parsed = F.transform(points, point_from_wkt)
    bad = F.exists(parsed, lambda p: p.isNull())
    return F.when((F.size(points) >= 2) & ~bad, parsed)


def _albers_constants(a: float, inv_f: float, lat1: float, lat2: float, lat0: float):
    f = 1.0 / inv_f
    e2 = 2 * f - f * f
    e = math.sqrt(e2)

    def q(phi: float) -> float:
        s = math.sin(phi)
        return (1 - e2) * (s / (1 - e2 * s * s) - (1 / (2 * e)) * math.log((1 - e * s) / (1 + e * s)))

    def m(phi: float) -> float:
        s = math.sin(phi)
        return math.cos(phi) / math.sqrt(1 - e2 * s * s)

    p1, p2, p0 = (math.radians(v) for v in (lat1, lat2, lat0))
    n = (m(p1) ** 2 - m(p2) ** 2) / (q(p2) - q(p1))
    c = m(p1) ** 2 + n * q(p1)
    rho0 = a * math.sqrt(c - n * q(p0)) / n
    return e, e2, n, c, rho0


def albers(lon: Column, lat: Column, a: float = GRS80_A, inv_f: float = GRS80_INV_F,
           parallels=ALBERS_PARALLELS_DEG, origin_lat: float = ALBERS_ORIGIN_LAT_DEG,
           central_meridian: float = ALBERS_CENTRAL_MERIDIAN_DEG,
           false_easting: float = ALBERS_FALSE_EASTING_M,
           false_northing: float = ALBERS_FALSE_NORTHING_M) -> tuple[Column, Column]:
    """Ellipsoidal Albers equal-area conic projection (x, y) in the ellipsoid's units.

    Closed-form equations of the projection; inputs are degrees of longitude
    and latitude on the same ellipsoid.
    """
    e, e2, n, c, rho0 = _albers_constants(a, inv_f, parallels[0], parallels[1], origin_lat)
    s = F.sin(F.radians(lat))
    q = F.lit(1 - e2) * (s / (1 - F.lit(e2) * s * s) - F.lit(1 / (2 * e)) * F.log((1 - F.lit(e) * s) / (1 + F.lit(e) * s)))
    rho = F.lit(a) * F.sqrt(F.lit(c) - F.lit(n) * q) / F.lit(n)
    theta = F.lit(n) * F.radians(lon - F.lit(central_meridian))
    x = F.lit(false_easting) + rho * F.sin(theta)
    y = F.lit(false_northing) + F.lit(rho0) - rho * F.cos(theta)
    return x, y


def reproject(geom: Column, crs: str) -> Column:
    """Reproject a WGS84 point to ``crs`` (one of :data:`SUPPORTED_CRS`)."""
    if crs == WGS84:
        return geom
    if crs not in SUPPORTED_CRS:
        raise ValueError(f"unsupported CRS {crs!r}; expected one of {SUPPORTED_CRS}")
    x, y = albers(geom["x"], geom["y"])
    if crs == CA_ALBERS_FEET:
        x, y = x / F.lit(US_SURVEY_FOOT_M), y / F.lit(US_SURVEY_FOOT_M)
    return F.when(geom.isNotNull(), F.struct(x.alias("x"), y.alias("y")))


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of the mean earth radius."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp = p2 - p1
    dl = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.least(F.sqrt(h), F.lit(1.0)))


def _le_double_hex(v: Column) -> Column:
    """Little-endian hex of a double's IEEE-754 bits."""
    raw =F.call_function("java_method", F.lit("java.lang.Double"), F.lit("doubleToLongBits"), v.cast("double"))
    h = F.lpad(F.hex(raw.cast("bigint")), 16, "0")
    return F.concat(*[F.substring(h, i, 2) for i in range(15, 0, -2)])


def wkb_point(x: Column, y: Column) -> Column:
    """ISO WKB of a 2D point, little-endian; null when either coordinate is null."""
    hex_text = F.concat(F.lit("0101000000"), _le_double_hex(x), _le_double_hex(y))
    return F.when(x.isNotNull() & y.isNotNull(), F.unhex(hex_text))
