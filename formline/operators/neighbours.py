"""Exact low-dimensional k-nearest-neighbour search using equi-joins on a hierarchical grid.

Candidates are binned on a quantile grid, fine enough to keep every cell small. Each coarser level
halves the resolution along each axis and stores only a count, a bounding box and a representative
point per cell. A query first searches its own cell to get its search radius: the distance known to
contain enough candidates. It then traverses the grid top-down and searches only those other cells
whose bounding box is within that radius. Distances are computed per cell in NumPy, so only the
nearest pairs in each cell become rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from formline.functions.columns import constant, binary_search_last_true
from formline.operators.frames import union_tables
from formline.operators.keyed import lookup
from formline.operators.ranking import top_n_per_group
from formline.sources.workspace import materialize

# The finest grid has up to 2**_MAX_DEPTH cells per axis. Its depth is chosen so that a cell holds
# about the requested number of candidates, and at most _TARGET_POINTS_PER_CELL times that number.
_MAX_DEPTH = 10
_TARGET_POINTS_PER_CELL = 32
# With about this many candidates per cell, most of a query's neighbours are in its own cell.
_CELL_ROWS = 256
# A cell with more queries than this is salted into several slices.
_SLICE_QUERIES = 10_000
_DISTANCE_BATCH_SIZE = 1 << 15

# Ascending bin edges of the finest grid, by axis.
GridEdges = dict[str, list[float]]


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    axes: Sequence[str],
    tie_breaker: str,
    count: int,
) -> DataFrame:
    """Join each query row to its `count` nearest candidates, or to all if there are fewer.

    Both inputs must have finite coordinates in up to six `axes` columns and share no other column.
    `tie_breaker` is a unique column of the candidates. The result has the query's columns, the
    candidate's other columns, their Euclidean `distance` and the candidate's 1-based `position`.
    """
    # Among candidates with identical coordinates, only the first `count` can appear in a result.
    points = materialize(
        top_n_per_group(candidates, axes, [tie_breaker], count).drop("position")
    )
    edges = _compute_quantile_edges(points, axes)
    points, depth = assign_grid_cells(points, axes, max(count, _CELL_ROWS), edges)
    query_points = _with_cell(queries.select(*axes).distinct(), edges)
    query_points = materialize(_coarsen_cells(query_points, axes, depth)).withColumn(
        "_reach", F.lit(math.inf)
    )
    local_matches = materialize(_search_cells(query_points, points, axes, count))

    radius = F.when(F.count("distance") >= count, F.max("distance")).otherwise(math.inf)
    by_query = union_tables(
        [query_points, local_matches.select(*axes, "distance")]
    ).groupBy(*axes)
    frontier = by_query.agg(F.max("_cell").alias("_home"), radius.alias("_reach"))
    # A literal root cell would turn the first equi-join into a nested loop join.
    frontier = frontier.withColumn("_cell", F.explode(constant([0], "array<long>")))
    for cells in _build_grid_levels(points, axes, depth):
        frontier = _descend(frontier, cells, axes, count)

    probes = materialize(frontier.filter("_cell != _home").drop("_home"))
    matches = local_matches.union(_search_cells(probes, points, axes, count))
    return lookup(
        queries,
        top_n_per_group(matches, axes, ["distance", tie_breaker], count),
        axes,
        "inner",
    )


def assign_grid_cells(
    points: DataFrame, axes: Sequence[str], count: int, edges: GridEdges | None = None
) -> tuple[DataFrame, int]:
    """Return the points with their leaf `_cell`, and the depth of the grid.

    The grid's `edges` default to the quantiles of `points`.
    """
    encoded = materialize(
        _with_cell(points, edges or _compute_quantile_edges(points, axes))
    )
    uniform_depth = math.floor(math.log2(max(encoded.count() / count, 1)) / len(axes))
    for depth in range(min(max(uniform_depth, 1), _MAX_DEPTH), _MAX_DEPTH + 1):
        gridded = _coarsen_cells(encoded, axes, depth)
        if (
            gridded.groupBy("_cell")
            .count()
            .filter(F.col("count") > _TARGET_POINTS_PER_CELL * count)
            .isEmpty()
        ):
            break
    return gridded, depth


def _compute_quantile_edges(points: DataFrame, axes: Sequence[str]) -> GridEdges:
    probabilities = constant(
        [step / 2**_MAX_DEPTH for step in range(1, 2**_MAX_DEPTH)], "array<double>"
    )
    edges = points.agg(
        *[F.percentile_approx(axis, probabilities) for axis in axes]
    ).first()
    return {
        axis: axis_edges or [] for axis, axis_edges in zip(axes, edges, strict=True)
    }


def _with_cell(points: DataFrame, edges: GridEdges) -> DataFrame:
    """Add each point's `_cell` ID at the maximum grid depth."""
    ranks = {
        f"_rank_{axis}": _bin_index(axis, axis_edges)
        for axis, axis_edges in edges.items()
    }
    # Interleave the ranks' bits (Z-order), so a cell's ID is prefixed by its ancestors' IDs.
    morton_code = sum(
        F.shiftleft(
            F.getbit(rank, F.lit(bit)).cast("long"), bit * len(edges) + axis_index
        )
        for axis_index, rank in enumerate(ranks)
        for bit in range(_MAX_DEPTH)
    )
    return points.withColumns(ranks).withColumn("_cell", morton_code).drop(*ranks)


def _coarsen_cells(points: DataFrame, axes: Sequence[str], depth: int) -> DataFrame:
    return points.withColumn(
        "_cell", F.shiftright("_cell", (_MAX_DEPTH - depth) * len(axes))
    )


def _search_cells(
    probes: DataFrame, points: DataFrame, axes: Sequence[str], count: int
) -> DataFrame:
    """For each query and `_cell`, find the `count` nearest points within `_reach`, including ties.

    Each output row has the query's coordinates, the candidate's other columns and their `distance`.
    """
    value_columns = [name for name in points.columns if name not in (*axes, "_cell")]

    def search_slice(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        query_coords, candidate_coords = (
            [side[axis].to_numpy() for axis in axes] for side in (queries, candidates)
        )
        radius = queries["_reach"].to_numpy()
        kth = min(count, len(candidates)) - 1
        batch_size = max(_DISTANCE_BATCH_SIZE // len(candidates), 1)
        matches = []
        # A slice with no queries still runs one empty batch.
        for start in range(0, max(len(queries), 1), batch_size):
            batch = slice(start, start + batch_size)
            with np.errstate(over="ignore"):
                distances = np.sqrt(
                    sum(
                        (a[batch, None] - b) ** 2
                        for a, b in zip(query_coords, candidate_coords)
                    )
                )
            limit = np.minimum(radius[batch], np.partition(distances, kth)[:, kth])
            query_idx, candidate_idx = np.nonzero(distances <= limit[:, None])
            matches.append(
                (
                    start + query_idx,
                    candidate_idx,
                    distances[query_idx, candidate_idx].astype(float),
                )
            )
        query_idx, candidate_idx, distance = map(np.concatenate, zip(*matches))
        columns = {axis: queries[axis].take(query_idx) for axis in axes}
        columns |= {
            name: candidates[name].take(candidate_idx) for name in value_columns
        }
        return pa.table(columns | {"distance": distance})

    num_slices = F.ceil(F.count("*") / _SLICE_QUERIES).alias("_slices")
    cells = materialize(probes.groupBy("_cell").agg(num_slices))
    non_empty_cells = cells.join(points.select("_cell").distinct(), "_cell", "semi")
    salt = F.pmod(F.xxhash64(*axes), "_slices")
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    queries = lookup(probes, non_empty_cells, ["_cell"], "inner").withColumn(
        "_slice", salt
    )
    candidates = lookup(points, cells, ["_cell"], "inner").withColumn(
        "_slice", all_salts
    )
    schema = points.select(
        *axes, *value_columns, F.lit(0.0).alias("distance")
    ).schema.toNullable()
    queries, candidates = (
        side.drop("_slices").groupBy("_cell", "_slice")
        for side in (queries, candidates)
    )
    return queries.cogroup(candidates).applyInArrow(search_slice, schema)


def _bin_index(axis: str, edges: list[float]) -> Column:
    edge_array = constant(edges, "array<double>")
    return binary_search_last_true(
        2**_MAX_DEPTH - 1,
        lambda index: F.try_element_at(edge_array, index) <= F.col(axis),
    )


def _euclidean_norm(deltas: Iterable[Column]) -> Column:
    return F.sqrt(sum(delta * delta for delta in deltas))


def _build_grid_levels(
    points: DataFrame, axes: Sequence[str], depth: int
) -> list[DataFrame]:
    """Build the levels top-down: each `_child` of a `_cell` with its size, bounds and one point."""
    point_structs = [
        F.struct(*axes).alias(name) for name in ("_low", "_high", "_point")
    ]
    levels = [points.select("_cell", F.lit(1).alias("_size"), *point_structs)]
    for _ in range(depth):
        cells = levels[-1].groupBy(F.col("_cell").alias("_child"))
        cells = cells.agg(
            F.sum("_size").alias("_size"),
            F.struct(*[F.min(F.col("_low")[axis]).alias(axis) for axis in axes]).alias(
                "_low"
            ),
            F.struct(*[F.max(F.col("_high")[axis]).alias(axis) for axis in axes]).alias(
                "_high"
            ),
            F.min_by("_point", F.xxhash64("_point")).alias("_point"),
        )
        levels.append(
            materialize(cells.withColumn("_cell", F.shiftright("_child", len(axes))))
        )
    return levels[:0:-1]


def _descend(
    frontier: DataFrame, cells: DataFrame, axes: Sequence[str], count: int
) -> DataFrame:
    """Expand each query's cells to their children, tighten `_reach` and prune cells beyond it."""
    box_deltas = [
        (F.col("_low")[a] - F.col(a), F.col(a) - F.col("_high")[a]) for a in axes
    ]
    max_distance = _euclidean_norm(F.least(*deltas) for deltas in box_deltas)
    children = frontier.join(cells, "_cell").select(
        *axes,
        "_home",
        F.col("_child").alias("_cell"),
        F.least("_reach", F.when(F.col("_size") >= count, max_distance)).alias(
            "_reach"
        ),
        _euclidean_norm(F.greatest(*deltas, F.lit(0.0)) for deltas in box_deltas).alias(
            "_nearest"
        ),
        _euclidean_norm(F.col(axis) - F.col("_point")[axis] for axis in axes).alias(
            "_known"
        ),
    )
    window = Window.partitionBy(*axes).orderBy("_known")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    radius = F.least(
        F.min("_reach").over(window), F.nth_value("_known", count).over(window)
    )
    tightened = children.filter("_nearest <= _reach").withColumn("_reach", radius)
    return tightened.filter("_nearest <= _reach").drop("_nearest", "_known")
