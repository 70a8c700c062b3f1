"""An exact geospatial nearest-neighbour join, without a fixed search radius or a cross join.

Sites are indexed in a tree of nested cubes around the unit sphere, and cubes with too many sites
are subdivided. Each point descends the tree with one equi-join per level, pruning cubes that cannot
contain a site closer than the best found so far. A point therefore visits a few dozen cubes per
level, whether it lies in a dense city or far from any site.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from orderloom.functions.geo import great_circle_km, unit_vector
from orderloom.operators.joins import lookup_join, semi_join, anti_join
from orderloom.storage.scratch import materialize

SITES_PER_CUBE = 32

_AXES = ("x", "y", "z")
_SPLITS_PER_AXIS = 4
# Cubes at the deepest level are about 2 cm wide and are never subdivided, regardless of site count.
_MAX_LEVEL = 15
# Prevents floating-point error from pruning a site that ties with the nearest. About 6 micrometres.
_TOLERANCE = 1e-12


def with_nearest_site(
    points: DataFrame, sites: DataFrame, sites_per_cube: int = SITES_PER_CUBE
) -> DataFrame:
    """Add the ``site_id`` of the nearest site and its great-circle ``distance_km`` to each point.

    Points and sites must have non-null ``lat`` and ``lng``, and point rows must be distinct. Ties
    are broken by the lowest ``site_id``. The result is empty if there are no sites.
    """
    unique_sites = sites.groupBy("lat", "lng").agg(F.min("site_id").alias("site_id"))
    site_cubes = _assign_sites_to_cubes(materialize(unique_sites))
    cubes = materialize(_build_cube_tree(site_cubes, sites_per_cube))
    depth = cubes.agg(F.max("level")).first()[0] or 0

    initial_state = {
        "cube": _cube_id(lit(0)),
        "gap": lit(0.0),
        "reach": lit(None).cast("double"),
    }
    frontier = points.withColumns(unit_vector("lat", "lng")).withColumns(initial_state)
    for level in range(1, depth + 1):
        frontier = _descend_tree(
            frontier, cubes.filter(col("level") == level), points.columns
        )

    leaf_assignments = semi_join(
        site_cubes.filter(col("level") <= depth), cubes.filter("is_leaf"), "cube"
    )
    leaf_sites = materialize(leaf_assignments.select("cube", "site"))
    candidates = lookup_join(frontier, leaf_sites, "cube", "inner").filter(
        _is_within_search_radius(_chord_distance("site"))
    )
    distance = great_circle_km("lat", "lng", "site.lat", "site.lng").alias(
        "distance_km"
    )
    best_match = F.min(struct(distance, "site.site_id")).alias("best")
    nearest = candidates.groupBy(*points.columns).agg(best_match)
    return nearest.select(*points.columns, "best.site_id", "best.distance_km")


def _cube_id(level: Column) -> Column:
    """Return the ID of the cube containing (x, y, z) at ``level``. Level 0 is a single root cube."""
    cubes_per_axis = F.pow(lit(_SPLITS_PER_AXIS), level)
    indices = (
        floor((col(axis) + 1.5) / 3 * cubes_per_axis).cast("int").alias(axis)
        for axis in _AXES
    )
    return struct(level.alias("level"), *indices)


def _assign_sites_to_cubes(sites: DataFrame) -> DataFrame:
    """Return one row per ``site`` and ``level``, with its ``cube`` and that cube's ``parent``."""
    levels = explode(sequence(lit(1), lit(_MAX_LEVEL)))
    return (
        sites.withColumns(unit_vector("lat", "lng"))
        .withColumn("level", levels)
        .select(
            "level",
            _cube_id(col("level")).alias("cube"),
            _cube_id(col("level") - 1).alias("parent"),
            struct("site_id", "lat", "lng", *_AXES).alias("site"),
        )
    )


def _build_cube_tree(site_cubes: DataFrame, sites_per_cube: int) -> DataFrame:
    """Build the tree's cubes, each with the bounding box of its sites and one ``example`` site."""

    def box_corner(agg_func) -> Column:
        return struct(*(agg_func(f"site.{axis}").alias(axis) for axis in _AXES))

    cubes = site_cubes.groupBy("level", "parent", "cube").agg(
        box_corner(F.min).alias("low"),
        box_corner(F.max).alias("high"),
        F.min("site").alias("example"),
        ((count("*") <= sites_per_cube) | (col("level") == _MAX_LEVEL)).alias(
            "is_leaf"
        ),
    )
    leaves = cubes.filter("is_leaf").select(col("cube").alias("parent"))
    return anti_join(cubes, leaves, "parent")


def _descend_tree(
    frontier: DataFrame, cubes: DataFrame, point_cols: list[str]
) -> DataFrame:
    """Expand each non-leaf cube into its children, and prune cubes outside the search radius.

    ``gap`` is the distance to a cube's bounding box. ``reach`` is the search radius: the distance
    to the nearest site found so far.
    """
    children = cubes.select(
        col("parent").alias("cube"),
        col("cube").alias("child"),
        "low",
        "high",
        "example",
    )
    box_offsets = [
        col(axis) - least(greatest(axis, f"low.{axis}"), f"high.{axis}")
        for axis in _AXES
    ]
    expanded = lookup_join(frontier, children, "cube").select(
        *point_cols,
        *_AXES,
        coalesce("child", "cube").alias("cube"),
        when(isnull("child"), col("gap"))
        .otherwise(_euclidean_norm(box_offsets))
        .alias("gap"),
        least("reach", _chord_distance("example")).alias("reach"),
    )
    is_within_radius = _is_within_search_radius(col("gap"))
    min_radius = F.min("reach").over(Window.partitionBy(*point_cols))
    return (
        expanded.filter(is_within_radius)
        .withColumn("reach", min_radius)
        .filter(is_within_radius)
    )


def _is_within_search_radius(distance: Column) -> Column:
    return distance <= col("reach") + _TOLERANCE


def _chord_distance(site_col: str) -> Column:
    return _euclidean_norm([col(f"{site_col}.{axis}") - col(axis) for axis in _AXES])


def _euclidean_norm(vector: list[Column]) -> Column:
    return sqrt(reduce(add, (component * component for component in vector)))
