"""Geospatial functions for a spherical Earth.

A *point* is a struct of ``latitude`` and ``longitude``. Grids use 3D Cartesian coordinates, so the
poles and the antimeridian need no special handling.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    cos,
    expr,
    floor,
    least,
    lit,
    radians,
    sin,
    sqrt,
    transform,
)

EARTH_RADIUS_KM = 6371.0


def valid_geo_point() -> Column:
    """Return the row's coordinates as a point, or null if they are missing or out of range."""
    return expr(
        "IF(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180,"
        " struct(latitude, longitude), NULL)"
    )


def distance_km(point_a: Column, point_b: Column) -> Column:
    """Return the haversine distance between two points."""
    lat_a = point_a["latitude"]
    lat_b = point_b["latitude"]
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(point_b["longitude"] - point_a["longitude"]) / 2)
    cos_lat_product = cos(radians(lat_a)) * cos(radians(lat_b))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to its straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)


def to_cartesian(point: str) -> Column:
    """Convert a point to an Earth-centred ``[x, y, z]`` array in kilometres."""
    latitude = f"radians({point}.latitude)"
    longitude = f"radians({point}.longitude)"
    return expr(
        f"array({EARTH_RADIUS_KM}D * cos({latitude}) * cos({longitude}),"
        f" {EARTH_RADIUS_KM}D * cos({latitude}) * sin({longitude}),"
        f" {EARTH_RADIUS_KM}D * sin({latitude}))"
    )


def grid_cell(position: Column | str, cell_size: Column | float) -> Column:
    """Return the 3D index of the cubic grid cell containing a Cartesian position."""
    return transform(position, lambda coordinate: floor(coordinate / cell_size))


def neighbouring_cells(
    position: str, radius: str | float, cell_size: str | float
) -> Column:
    """Return the grid cells within ``radius`` of a position along each axis.

    There are at most eight if ``cell_size >= 2 * radius``.
    """
    x, y, z = (
        f"sequence(floor(({position}[{axis}] - {radius}) / {cell_size}),"
        f" floor(({position}[{axis}] + {radius}) / {cell_size}))"
        for axis in range(3)
    )
    return expr(
        f"flatten(transform({x}, i -> flatten(transform({y}, j ->"
        f" transform({z}, k -> array(i, j, k))))))"
    )


def z_order(point: str) -> Column:
    """Return the point's Z-order (Morton) code, which approximately preserves spatial locality."""
    # Parsing binary digits as base 4 inserts a zero bit between them, ready for interleaving.
    lat_bits, lon_bits = (
        f"bigint(conv(bin(floor(({point}.{axis} + 180) / 361 * {2**31})), 4, 10))"
        for axis in ("latitude", "longitude")
    )
    return expr(f"2 * {lat_bits} + {lon_bits}")
