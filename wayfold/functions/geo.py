"""Geospatial expressions for positions on a sphere, in degrees.

A position is identified by the prefix of its ``lat`` and ``lon`` columns: ``""`` for no
prefix, ``"from_"`` for ``from_lat`` and ``from_lon``, ``"a."`` for the fields of struct ``a``.
"""

import math

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Proximity uses the mean Earth radius. Track lengths use the slightly smaller radius
# of SQL's ST_Distance_Sphere, so that they match totals computed in a database.
EARTH_RADIUS_KM = 6371.0
TRACK_RADIUS_KM = 6370.986
EARTH_RADIUS_M = EARTH_RADIUS_KM * 1000

AXES = ("x", "y", "z")

# Number of low bits in a cell key that encode the cell's offset within its tile.
TILE_BITS = 12

# Margin added to search bounds, well above the floating-point error of a coordinate.
TOLERANCE_M = 0.001


def chord_m(metres: float) -> float:
    """Convert an arc length on the Earth's surface to its chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(min(metres / EARTH_RADIUS_M, math.pi) / 2)


def degrees_of_latitude(metres: float) -> float:
    """Return the maximum latitude difference between two positions this far apart."""
    return math.degrees(metres / EARTH_RADIUS_M)


def has_valid_coordinates(at: str = "") -> Column:
    """Check whether both coordinates are in range; never true if either is null."""
    return expr(
        f"{at}lat >= -90 AND {at}lat <= 90 AND {at}lon >= -180 AND {at}lon <= 180"
    )


def haversine_distance(a: str, b: str, radius: float) -> Column:
    """Return the haversine distance in the unit of ``radius``; null if any coordinate is null.

    Coordinates are treated as plain angles, without range validation.
    """
    dlat = f"radians({b}lat - {a}lat)"
    dlon = f"radians({b}lon - {a}lon)"
    cos_lat_product = f"cos(radians({a}lat)) * cos(radians({b}lat))"
    haversine = f"pow(sin({dlat} / 2), 2) + {cos_lat_product} * pow(sin({dlon} / 2), 2)"
    # Clamp to [0, 1]: floating-point error can push the term just out of range and produce NaN.
    central_angle = f"2 * asin(sqrt(least(greatest({haversine}, 0), 1)))"
    return expr(f"IF(isnull({dlat} + {dlon}), NULL, {radius}D * {central_angle})")


def metres_between(a: str, b: str = "") -> Column:
    """Return the great-circle distance between two positions in metres."""
    return haversine_distance(a, b, EARTH_RADIUS_M)


def track_km(a: str, b: str = "") -> Column:
    """Return the length of the track segment between two positions in kilometres."""
    return haversine_distance(a, b, TRACK_RADIUS_KM)


def cartesian(radius: float = EARTH_RADIUS_M, at: str = "") -> dict[str, Column]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` columns with the same prefix.

    These coordinates have no discontinuity at the antimeridian and no singularity at the poles.
    """
    return {
        f"{at}x": expr(f"{radius}D * cos(radians({at}lat)) * cos(radians({at}lon))"),
        f"{at}y": expr(f"{radius}D * cos(radians({at}lat)) * sin(radians({at}lon))"),
        f"{at}z": expr(f"{radius}D * sin(radians({at}lat))"),
    }


def map_cell(
    cells_per_degree: int | str, name: str = "cell", at: str = ""
) -> tuple[Column, Column]:
    """Return the grid cell of a valid position as columns ``<name>_y`` and ``<name>_x``.

    ``cells_per_degree`` is either a number or a column name.
    """
    return (
        expr(f"int(floor({at}lat * {cells_per_degree})) AS {name}_y"),
        expr(f"int(floor({at}lon * {cells_per_degree})) AS {name}_x"),
    )


def cell_key(name: str = "cell") -> Column:
    """Encode the grid cell in ``<name>_y`` and ``<name>_x`` as a single integer key.

    Cells in a 64x64 tile get consecutive keys, so key ranges tend to preserve spatial
    locality. Shifting a key right by ``TILE_BITS`` gives its tile id.
    """
    y = f"bigint({name}_y)"
    x = f"({name}_x + {2**31}L)"
    return expr(f"({y} >> 6 << 38) + ({x} >> 6 << 12) + (({y} & 63) << 6) + ({x} & 63)")


def decode_cell_key(key: str, name: str = "cell") -> tuple[Column, Column]:
    """Decode a :func:`cell_key` column into columns ``<name>_y`` and ``<name>_x``."""
    return (
        expr(f"int(({key} >> 38 << 6) + (({key} >> 6) & 63)) AS {name}_y"),
        expr(
            f"int((pmod({key} >> 12, {2**26}) << 6) + ({key} & 63) - {2**31}L) AS {name}_x"
        ),
    )
