"""Geodesic distance as native column arithmetic.

Spark has no spatial distance function. Each point is converted once to Earth-centred
WGS-84 coordinates (x, y, z in km); the distance between two points is the chord c
between them turned into an arc, ``2R·asin(c / 2R)`` with the mean radius R. At city
range this agrees with the ellipsoidal geodesic to well under a millimetre; it is an
approximation at continental range.

Because a chord is never longer than its arc, any pair within arc distance r lies in
neighbouring cubes of side r in (x, y, z). That turns radius and nearest-neighbour
searches into equi-joins on cube ids, with no pair lost at the poles or the
antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

WGS84_A_KM = 6378.137
WGS84_F = 1 / 298.257223563
WGS84_E2 = WGS84_F * (2 - WGS84_F)
MEAN_RADIUS_KM = 6371.0088

# City-centre landmark used for the distance-to-centre feature (latitude, longitude).
CENTRE_LAT, CENTRE_LON = 45.464211, 9.191383


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ecef(lat, lon) -> tuple[Column, Column, Column]:
    """Earth-centred (x, y, z) in km for WGS-84 latitude and longitude in degrees."""
    phi = F.radians(_col(lat))
    lam = F.radians(_col(lon))
    n = F.lit(WGS84_A_KM) / F.sqrt(F.lit(1.0) - F.lit(WGS84_E2) * F.pow(F.sin(phi), 2))
    x = n * F.cos(phi) * F.cos(lam)
    y = n * F.cos(phi) * F.sin(lam)
    z = n * F.lit(1 - WGS84_E2) * F.sin(phi)
    return x, y, z


def with_ecef(df, lat: str, lon: str, prefix: str):
    """Add ``{prefix}x``, ``{prefix}y``, ``{prefix}z`` columns for a point."""
    x, y, z = ecef(lat, lon)
    return df.withColumns({f"{prefix}x": x, f"{prefix}y": y, f"{prefix}z": z})


def chord_to_km(dx: Column, dy: Column, dz: Column) -> Column:
    chord = F.sqrt(dx * dx + dy * dy + dz * dz)
    return F.lit(2 * MEAN_RADIUS_KM) * F.asin(F.least(chord / F.lit(2 * MEAN_RADIUS_KM), F.lit(1.0)))


def distance_xyz(a: str, b: str) -> Column:
    """Distance in km between points stored as ``{a}x,{a}y,{a}z`` and ``{b}x,{b}y,{b}z``."""
    return chord_to_km(F.col(f"{a}x") - F.col(f"{b}x"), F.col(f"{a}y") - F.col(f"{b}y"),
                       F.col(f"{a}z") - F.col(f"{b}z"))


def distance_km(lat1, lon1, lat2, lon2) -> Column:
    """Distance in km between two (lat, lon) points given as columns or literals."""
    x1, y1, z1 = ecef(lat1, lon1)
    x2, y2, z2 = ecef(lat2, lon2)
    return chord_to_km(x1 - x2, y1 - y2, z1 - z2)


def distance_to_fixed(lat, lon, lat0: float, lon0: float) -> Column:
    """Distance in km from a point column to a fixed landmark (its coordinates folded once)."""
    x0, y0, z0 = ecef_py(lat0, lon0)
    x, y, z = ecef(lat, lon)
    return chord_to_km(x - F.lit(x0), y - F.lit(y0), z - F.lit(z0))


def ecef_py(lat: float, lon: float) -> tuple[float, float, float]:
    phi, lam = math.radians(lat), math.radians(lon)
    n = WGS84_A_KM / math.sqrt(1 - WGS84_E2 * math.sin(phi) ** 2)
    return (n * math.cos(phi) * math.cos(lam), n * math.cos(phi) * math.sin(lam),
            n * (1 - WGS84_E2) * math.sin(phi))


def distance_py(lat1: float, lon1: float, lat2: float, lon2: float) -> float:
    """The same distance in plain Python, for tests and small checks."""
    a, b = ecef_py(lat1, lon1), ecef_py(lat2, lon2)
    chord = math.dist(a, b)
    return 2 * MEAN_RADIUS_KM * math.asin(min(chord / (2 * MEAN_RADIUS_KM), 1.0))


def distance_sql(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """The same distance as a SQL expression (DuckDB or Spark SQL), for oracle queries."""
    def xyz(lat, lon):
        n = f"({WGS84_A_KM} / sqrt(1 - {WGS84_E2!r} * pow(sin(radians({lat})), 2)))"
        return (f"({n} * cos(radians({lat})) * cos(radians({lon})))",
                f"({n} * cos(radians({lat})) * sin(radians({lon})))",
                f"({n} * {1 - WGS84_E2!r} * sin(radians({lat})))")
    a, b = xyz(lat1, lon1), xyz(lat2, lon2)
    chord = "sqrt(" + " + ".join(f"pow({p} - {q}, 2)" for p, q in zip(a, b)) + ")"
    return f"(2 * {MEAN_RADIUS_KM} * asin(least({chord} / {2 * MEAN_RADIUS_KM}, 1.0)))"
