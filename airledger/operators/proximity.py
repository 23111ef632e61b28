"""Grid-based proximity detection that avoids enumerating all pairs of nearby points.

Space is divided into *patches*, grid cells small enough that any two points in one are within the
radius. Neighbouring patches then only need to be checked for at least one such pair of points.
"""

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    exists,
    explode,
    expr,
    isnotnull,
    shiftright,
    sqrt,
    transform,
    when,
)

from airledger.functions import geo
from airledger.operators.keyed import top_n_per_key
from airledger.session import Materializer

# Number of points sampled from each cell when comparing two cells. If the samples are incomplete
# and inconclusive, both cells are subdivided and their child cells are compared.
POINTS_COMPARED = 32

# Maximum subdivision depth, at which cells are smaller than the coordinate precision. Beyond it,
# each iteration doubles the sample size instead of subdividing.
_MOST_HALVINGS = 40


def point_to_patch(point_col: str, radius_km: float) -> Column:
    """Return the patch containing the point, or null if the point is null."""
    patch = geo.grid_cell(geo.to_cartesian(point_col), _patch_side_length(radius_km))
    return when(isnotnull(point_col), patch)


def find_connected_patches(
    points: DataFrame, group: str, radius_km: float, materializer: Materializer
) -> DataFrame:
    """Find the (``patch``, ``other_patch``) pairs in each group with points within the radius.

    ``points`` must have the group column, ``point`` and ``patch``. It is scanned multiple times.
    """
    points = points.select(group, "patch", "point").dropna().distinct()
    depth = 0
    pairs = _pair_neighbouring_patches(
        _build_cells(points, group, radius_km, 0, POINTS_COMPARED), group
    )
    results = []
    for step in count(1):
        compared = materializer(_prune_cell_pairs(pairs, radius_km, depth))
        connected = compared.filter("touches").select(group, "patch", "other_patch")
        results.append(connected)
        unresolved = compared.filter("NOT touches").drop("touches")
        if unresolved.isEmpty():
            return reduce(DataFrame.union, results)
        unresolved = unresolved.join(connected, connected.columns, "left_anti")
        parent_depth = depth
        depth = min(step, _MOST_HALVINGS)
        child_cells = _build_cells(
            points, group, radius_km, depth, POINTS_COMPARED << step - depth
        )
        pairs = _subdivide_cell_pairs(
            unresolved, child_cells, group, depth - parent_depth
        )


def _patch_side_length(radius_km: float) -> float:
    """Return the side length of a cube whose diagonal is just under the radius."""
    return geo.chord_km(radius_km) / math.sqrt(3) * (1 - 1e-9)


def _build_cells(
    points: DataFrame, group: str, radius_km: float, depth: int, size: int
) -> DataFrame:
    """Return the non-empty cells at ``depth``, each with a sample of up to ``size`` points.

    ``whole`` is true if the sample is known to contain every point in the cell.
    """
    cell_size = _patch_side_length(radius_km) / 2**depth
    key = [group, "patch", "cell"]
    with_cell = points.withColumn(
        "cell", geo.grid_cell(geo.to_cartesian("point"), cell_size)
    )
    sampled = top_n_per_key(with_cell, key, [F.hash("point"), "point"], size)
    return sampled.groupBy(*key).agg(
        expr("collect_list(point) AS points"), expr(f"count(*) < {size} AS whole")
    )


def _with_other_prefix(cells: DataFrame) -> DataFrame:
    columns = ("patch", "cell", "points", "whole", "parent")
    return cells.withColumnsRenamed({name: f"other_{name}" for name in columns})


def _pair_neighbouring_patches(cells: DataFrame, group: str) -> DataFrame:
    """Pair patches up to two apart (the most the radius spans) by joining on blocks four wide."""
    queries = cells.withColumn("block", explode(geo.neighbouring_cells("cell", 2, 4)))
    targets = _with_other_prefix(cells.withColumn("block", geo.grid_cell("cell", 4)))
    return (
        queries.join(targets, [group, "block"])
        .filter("patch < other_patch")
        .drop("block")
    )


def _subdivide_cell_pairs(
    pairs: DataFrame, child_cells: DataFrame, group: str, levels: int
) -> DataFrame:
    """Expand each cell pair into the pairs of its non-empty child cells, at most 8 x 8."""
    parent = transform("cell", lambda index: shiftright(index, levels))
    children = child_cells.withColumn("parent", parent)
    return (
        pairs.withColumnsRenamed({"cell": "parent", "other_cell": "other_parent"})
        .join(children, [group, "patch", "parent"])
        .join(_with_other_prefix(children), [group, "other_patch", "other_parent"])
        .drop("parent", "other_parent")
    )


def _prune_cell_pairs(pairs: DataFrame, radius_km: float, depth: int) -> DataFrame:
    """Drop cell pairs known to be out of range and flag those known to be in range as ``touches``."""
    radius_in_cells = geo.chord_km(radius_km) / _patch_side_length(radius_km) * 2**depth
    squared_gaps = (
        f"pow(greatest(abs(cell[{i}] - other_cell[{i}]) - 1, 0), 2)" for i in range(3)
    )
    has_close_pair = exists(
        "points",
        lambda a: exists("other_points", lambda b: geo.distance_km(a, b) <= radius_km),
    )
    return (
        pairs.filter(sqrt(expr(" + ".join(squared_gaps))) <= radius_in_cells)
        .withColumn("touches", has_close_pair)
        .filter("touches OR NOT (whole AND other_whole)")
        .drop("points", "other_points", "whole", "other_whole")
    )
