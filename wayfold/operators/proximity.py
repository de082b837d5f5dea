"""Grid-based spatial and spatiotemporal proximity joins.

The grid uses Earth-centred Cartesian coordinates, so the antimeridian and the poles need no
special handling. Chord distance never exceeds great-circle distance, so no nearby pair is missed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from wayfold.functions.clock import to_seconds
from wayfold.functions.geo import (
    AXES,
    TOLERANCE_M,
    cartesian,
    chord_m,
    degrees_of_latitude,
    has_valid_coordinates,
    metres_between,
)
from wayfold.operators.pairing import find_matching_pairs

# Wider cells replicate fewer rows across boundaries, but produce more false candidate pairs.
_CELL_WIDTH_IN_RADII = 6
# A patch spans 2**bits cells per axis: 38 kilometres and 35 days at the default contact thresholds.
_PATCH_BITS = dict.fromkeys(AXES, 7) | {"second": 14}
# Patches are hashed into regions, capping the directory count of a table partitioned by region.
N_REGIONS = 256


@dataclass(frozen=True)
class Closeness:
    """Maximum distance and time gap for two users' points to be a contact. Both are inclusive."""

    metres: float = 50.0
    seconds: int = 30


DEFAULT_CONTACT_THRESHOLDS = Closeness()

TRACK_PAIR_KEYS = ["activity_a", "activity_b", "user_a", "user_b"]


def find_nearby_pairs(
    rows: DataFrame,
    owner_col: str,
    metres: float,
    seconds: int | None = None,
    *,
    within: Sequence[str] = (),
    **options,
) -> DataFrame:
    """Return each pair of nearby rows with different owners exactly once.

    ``rows`` needs valid ``lat`` and ``lon`` and, if ``seconds`` is set, an integer ``second``.
    Pairs are returned as structs ``a`` (the lower owner value) and ``b``, with ``distance_m``.
    The ``within`` columns act as additional join keys. Remaining options are passed
    to :func:`~wayfold.operators.pairing.find_matching_pairs`.
    """
    cells = assign_grid_cells(rows, metres, seconds, within)
    return find_pairs_in_cells(cells, owner_col, metres, seconds, **options)


def assign_grid_cells(
    rows: DataFrame, metres: float, seconds: int | None, within: Sequence[str] = ()
) -> DataFrame:
    """Replicate rows so nearby ones share a ``bucket`` (step 1 of :func:`find_nearby_pairs`)."""
    replicated = _replicate_to_cells(
        rows.withColumns(cartesian()), _search_radii(metres, seconds), within
    )
    return replicated.drop(*AXES)


def find_pairs_in_cells(
    cells: DataFrame, owner_col: str, metres: float, seconds: int | None, **options
) -> DataFrame:
    """Match each nearby pair in exactly one ``bucket`` (step 2 of :func:`find_nearby_pairs`)."""
    pairs = find_matching_pairs(cells, owner_col, are_close(metres, seconds), **options)
    return pairs.select("a", "b", metres_between("a.", "b.").alias("distance_m"))


def are_close(metres: float, seconds: int | None) -> Column:
    """Build the join condition: replicas ``a`` and ``b`` are close and this cell owns the pair."""
    prefilters = [
        # Two rows can share several cells. Deduplicate by matching only in the cell where, on
        # every axis, at least one of them has its home cell index.
        "(a.spilled & b.spilled) = 0",
        f"abs(a.lat - b.lat) <= {degrees_of_latitude(metres + TOLERANCE_M)}D",
    ]
    if seconds is not None:
        prefilters.append(f"abs(a.second - b.second) <= {seconds}")
    return expr(" AND ".join(prefilters)) & (metres_between("a.", "b.") <= metres)


def with_home_cell(fixes: DataFrame, closeness: Closeness) -> DataFrame:
    """Add the spatiotemporal ``cell`` containing each fix, and its much coarser ``region``."""
    radii = _search_radii(closeness.metres, closeness.seconds)
    cell_indices = {axis: _cell_index(axis, radius) for axis, radius in radii.items()}
    return fixes.withColumns(cartesian()).select(
        *fixes.columns, *_cell_and_region(cell_indices)
    )


def neighbouring_cells(fixes: DataFrame, closeness: Closeness) -> DataFrame:
    """Return each ``cell``, with its ``region``, that could contain a fix near any of ``fixes``."""
    radii = _search_radii(closeness.metres, closeness.seconds)
    neighbours = fixes.withColumns(cartesian())
    for axis, radius in radii.items():
        cell_indices = sequence(
            _cell_index(axis, radius, shift=-1), _cell_index(axis, radius, shift=1)
        )
        neighbours = neighbours.withColumn(axis, explode(cell_indices))
    return neighbours.select(
        *_cell_and_region({axis: col(axis) for axis in radii})
    ).distinct()


def clique_cell(metres: float) -> Column:
    """Map ``lat`` and ``lon`` to a cell whose positions are all within ``metres`` of each other."""
    cell_width = (chord_m(metres) - TOLERANCE_M) / math.sqrt(3)
    if cell_width < TOLERANCE_M:
        return struct("lat", "lon")
    return struct(
        *(floor(value / cell_width).alias(axis) for axis, value in cartesian().items())
    )


def user_fixes(points: DataFrame, owners: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the points that have valid coordinates and a known user.

    The output columns are ``user_id``, ``second``, ``lat``, ``lon`` and ``extra_cols``.
    """
    return (
        points.filter(has_valid_coordinates())
        .withColumn("second", to_seconds("date_time"))
        .join(owners.filter(col("user_id").isNotNull()), "activity_id")
        .select("user_id", "second", "lat", "lon", *extra_cols)
    )


def contacts(fixes: DataFrame, closeness: Closeness, **options) -> DataFrame:
    """Return pairs of nearby fixes ``a`` and ``b`` from different users.

    Identical fixes are deduplicated and counted in ``copies``. Each row also has ``user_a`` (the
    lower ID), ``user_b``, ``distance_m``, the ``n_contacts`` it represents, and ``second``, the
    later of the two timestamps. ``options`` restrict the search as in :func:`find_nearby_pairs`.
    """
    metres = closeness.metres
    seconds = closeness.seconds
    pairs = find_nearby_pairs(
        fixes, "user_id", metres, seconds, merge_copies=True, **options
    )
    return pairs.withColumns(
        {
            "user_a": col("a.user_id"),
            "user_b": col("b.user_id"),
            "n_contacts": col("a.copies") * col("b.copies"),
            "second": greatest("a.second", "b.second"),
        }
    )


def track_contacts(fixes: DataFrame, closeness: Closeness, **options) -> DataFrame:
    """Return :func:`contacts` with all ``TRACK_PAIR_KEYS``. ``fixes`` needs an ``activity_id``."""
    activity_cols = {f"activity_{side}": col(f"{side}.activity_id") for side in "ab"}
    return contacts(fixes, closeness, **options).withColumns(activity_cols)


def _search_radii(metres: float, seconds: int | None) -> dict[str, float]:
    time_radius = {} if seconds is None else {"second": seconds + 0.5}
    return dict.fromkeys(AXES, metres + TOLERANCE_M) | time_radius


def _cell_index(axis: str, radius: float, shift: int = 0) -> Column:
    """Return the cell index on one axis after offsetting the row by ``shift`` search radii."""
    return floor((col(axis) / radius + shift) / _CELL_WIDTH_IN_RADII)


def _cell_and_region(cell_indices: dict[str, Column]) -> tuple[Column, Column]:
    patch_indices = (
        shiftright(index, _PATCH_BITS[axis]) for axis, index in cell_indices.items()
    )
    region = pmod(xxhash64(*patch_indices), lit(N_REGIONS)).cast("string")
    return xxhash64(*cell_indices.values()).alias("cell"), region.alias("region")


def _replicate_to_cells(
    rows: DataFrame, radii: dict[str, float], within: Sequence[str]
) -> DataFrame:
    """Replicate each row to its home cell and the next higher cells within range on each axis.

    ``bucket`` identifies the cell. ``spilled`` is a bitmask of the axes on which the replica
    is one cell above its home cell.
    """
    grid_coords = [
        f"{axis} / {radius * _CELL_WIDTH_IN_RADII}D" for axis, radius in radii.items()
    ]
    boundary_mask_sql = " + ".join(
        f"shiftleft(floor({coord} + {1 / _CELL_WIDTH_IN_RADII}D) - floor({coord}), {bit})"
        for bit, coord in enumerate(grid_coords)
    )
    # A row near several cell boundaries needs one replica per subset of those boundaries.
    masks = range(2 ** len(grid_coords))
    submasks = [
        [mask for mask in masks if mask & boundary_mask == mask]
        for boundary_mask in masks
    ]
    replica_masks_sql = (
        f"from_json('{submasks}', 'array<array<int>>')[int({boundary_mask_sql})]"
    )
    index_exprs = (
        f"floor({coord}) + getbit(spilled, {bit})"
        for bit, coord in enumerate(grid_coords)
    )
    replicated = rows.withColumn("spilled", explode(expr(replica_masks_sql)))
    return replicated.withColumn("bucket", xxhash64(*map(expr, index_exprs), *within))
