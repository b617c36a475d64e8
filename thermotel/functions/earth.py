"""Coordinate and distance expressions for a spherical Earth. Angles are in degrees, distances in kilometres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotel.functions.columns import ColumnOrName, as_column

RADIUS_KM = 6371.0


def is_valid_position(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Check that latitude is in [-90, 90] and longitude is in [-180, 180].

    Returns false for NaN or out-of-range values, and false or null if a coordinate is null.
    """
    return as_column(lat).between(-90, 90) & as_column(lng).between(-180, 180)


def lacks_valid_position(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    return ~is_valid_position(lat, lng).eqNullSafe(True)


def _to_radians(degrees: ColumnOrName) -> Column:
    return as_column(degrees).cast("double") * (math.pi / 180)


def distance_km(
    lat1: ColumnOrName, lng1: ColumnOrName, lat2: ColumnOrName, lng2: ColumnOrName
) -> Column:
    """Compute great-circle distance with the haversine formula, which stays accurate at very short distances."""
    phi1, phi2 = _to_radians(lat1), _to_radians(lat2)
    sin_half_dlat = F.sin((phi2 - phi1) / 2)
    sin_half_dlng = F.sin((_to_radians(lng2) - _to_radians(lng1)) / 2)
    half_chord = F.sqrt(
        F.pow(sin_half_dlat, 2) + F.cos(phi1) * F.cos(phi2) * F.pow(sin_half_dlng, 2)
    )
    # Clamp to 1, which rounding error can exceed for antipodal points. Unlike least(), when() preserves nulls.
    return 2 * RADIUS_KM * F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord))


def to_cartesian(lat: ColumnOrName, lng: ColumnOrName) -> tuple[Column, Column, Column]:
    """Convert to Earth-centred x, y and z, which need no special handling at the poles or the antimeridian."""
    phi, lam = _to_radians(lat), _to_radians(lng)
    xy_radius = RADIUS_KM * F.cos(phi)
    return xy_radius * F.cos(lam), xy_radius * F.sin(lam), RADIUS_KM * F.sin(phi)


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line (chord) distance between the same points."""
    return 2 * RADIUS_KM * math.sin(min(arc_km / (2 * RADIUS_KM), math.pi / 2))
