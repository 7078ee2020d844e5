"""Geospatial expressions based on a spherical Earth model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000.0
CELLS_PER_DEGREE = 100


def is_valid_position(lat: Column, lon: Column) -> Column:
    """Check whether the coordinates are in range. (0, 0) is a placeholder and is treated as invalid."""
    return lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))


def grid_index(degrees: Column) -> Column:
    """Return the grid row or column index for a valid latitude or longitude."""
    return F.floor(degrees.cast("double") * CELLS_PER_DEGREE).try_cast("int")


def to_ecef(lat: Column, lon: Column) -> dict[str, Column]:
    """Convert to Earth-centred (ECEF) coordinates in metres, which are continuous at the poles and antimeridian."""
    lat_rad = _to_radians(lat)
    lon_rad = _to_radians(lon)
    return {
        "x": EARTH_RADIUS_METRES * F.cos(lat_rad) * F.cos(lon_rad),
        "y": EARTH_RADIUS_METRES * F.cos(lat_rad) * F.sin(lon_rad),
        "z": EARTH_RADIUS_METRES * F.sin(lat_rad),
    }


def great_circle_metres(
    lat: Column, lon: Column, other_lat: Column, other_lon: Column
) -> Column:
    """Compute the great-circle distance in metres using the haversine formula."""
    sin_half_dlat = F.sin(F.radians(other_lat.cast("double") - lat.cast("double")) / 2)
    sin_half_dlon = F.sin(F.radians(other_lon.cast("double") - lon.cast("double")) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(_to_radians(lat))
        * F.cos(_to_radians(other_lat))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_METRES * F.asin(F.sqrt(F.least(haversine, F.lit(1.0))))


def _to_radians(degrees: Column) -> Column:
    return F.radians(degrees.cast("double"))
