"""Mean shift with a flat kernel: clusters are density modes, and their number is inferred from the data.

One seed starts in each occupied grid bin and is first shifted approximately, using a fixed number of cells that
summarise its group. Exact passes over all points then run to convergence. Each pass is a range join: space is
partitioned into tiles one bandwidth wide, and a position is joined only to points in its own and adjacent tiles.
"""

from functools import partial
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from caseload.clustering.arrays import Arrays, Result
from caseload.clustering.geometry import (
    nearest_centre,
    squared_distance_sql,
    pairwise_squared_distances,
    vector_aggregate_sql,
)
from caseload.clustering.group_map import map_groups, reduce_groups
from caseload.clustering.points import Points
from caseload.clustering.summaries import STRATUM_SIZE, Cells, assign_cluster_numbers
from caseload.operators.expressions import aggregate_by, with_expressions
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import union_all
from caseload.operators.staging import MaterializedTable, stage

N_CELLS = 2 * STRATUM_SIZE
_BINS_PER_BANDWIDTH = 2
# A position is replicated to three tiles along each tiled axis, so only the first few axes are tiled.
_TILED_AXES = 3

# Shifting on cells is only an optimisation, so both its iterations and the passes that use it are capped.
_CLIMB_STEPS = 300
_PASSES_WITH_SHORT_CUTS = 20

# A position has converged if a shift would move it by less than this fraction of the bandwidth.
_CONVERGENCE_TOLERANCE = 0.01
_POSITION_SCHEMA = "bandwidth double, centre array<double>"
_WINDOW_SUMS_SCHEMA = f"{_POSITION_SCHEMA}, support long, total array<double>"


class MeanShiftResult(NamedTuple):
    """The modes (``cluster_no``, ``bandwidth``, ``centre``, ``n_points``) and the points labelled with ``cluster_no``."""

    table: DataFrame
    labelled: Points


def mean_shift(
    points: Points, quantile: float = 0.5, n_cells: int = N_CELLS
) -> MeanShiftResult:
    """Find each group's modes and assign every point to the nearest one.

    The bandwidth is the mean radius around a row that contains ``quantile`` of its group, estimated from ``n_cells``
    cells that summarise all of the group's rows. Groups with a bandwidth of 0 have no usable scale and are dropped.
    """
    keys = points.keys
    cells = stage(Cells.around_landmarks(points, n_cells).summary())
    radii = map_groups(
        cells.frame,
        cells,
        keys,
        partial(_quantile_distances, quantile=quantile),
        "reach double",
        ["weight"],
    )
    bandwidths = aggregate_by(
        radii, keys, {"bandwidth": "sum(weight * reach) / sum(weight)"}
    ).filter("bandwidth > 0")
    points_with_bandwidth = points.with_frame(
        lookup_join(points.frame, bandwidths, keys, "inner")
    )
    positions = map_groups(
        _compute_bin_seeds(points_with_bandwidth),
        cells,
        keys,
        _shift_seeds,
        _POSITION_SCHEMA,
    ).distinct()
    peaks = _shift_until_converged(points_with_bandwidth, cells, positions)
    modes = stage(
        reduce_groups(
            peaks, keys, "support", _deduplicate_modes, f"mode int, {_POSITION_SCHEMA}"
        )
    )

    def assign_nearest_mode(rows: Arrays, model: Arrays) -> Result:
        return {"mode": model["mode"][nearest_centre(rows["point"], model["centre"])]}

    members = map_groups(
        points.frame, modes, keys, assign_nearest_mode, "mode int", points.attributes
    )
    members = points.with_frame(members).stored()
    cluster_numbers = assign_cluster_numbers(members, "mode")
    return MeanShiftResult(
        lookup_join(modes.frame, cluster_numbers, [*keys, "mode"], "inner").drop(
            "mode"
        ),
        points.with_frame(
            lookup_join(members.frame, cluster_numbers, [*keys, "mode"]).drop(
                "mode", "n_points"
            )
        ),
    )


def _quantile_distances(some: Arrays, cells: Arrays, quantile: float) -> Result:
    """Return, for each cell in ``some``, the radius that contains ``quantile`` of the group's rows."""
    weights = cells["weight"]
    squared_distances = pairwise_squared_distances(some["point"], cells["point"])
    order = squared_distances.argsort(axis=1)
    quantile_idx = (
        weights[order].cumsum(axis=1) >= max(1, int(weights.sum() * quantile))
    ).argmax(axis=1)
    row_idx = np.arange(len(some))
    return {"reach": np.sqrt(squared_distances[row_idx, order[row_idx, quantile_idx]])}


def _compute_bin_seeds(points: Points) -> DataFrame:
    """Return one seed per occupied bin, at the weighted mean of its rows."""
    binned_df = points.frame.selectExpr(
        "*",
        f"transform(point, x -> floor({_BINS_PER_BANDWIDTH} * x / bandwidth)) AS bin",
    )
    mean_sql = vector_aggregate_sql(
        "sum(weight * {}) / sum(weight)", "point", points.n_dims
    )
    return aggregate_by(
        binned_df, [*points.keys, "bandwidth", "bin"], {"centre": mean_sql}
    )


def _tile_coordinates_sql(vector_col: str, n_dims: int) -> dict[str, str]:
    """Return a SQL expression for each coordinate of the tile that contains the vector."""
    axes = range(min(n_dims, _TILED_AXES))
    return {
        f"tile_{axis}": f"zeroifnull(floor(get({vector_col}, {axis}) / bandwidth))"
        for axis in axes
    }


def _sum_within_bandwidth(points: Points, positions: DataFrame) -> DataFrame:
    """Compute partial sums of the rows within one bandwidth of each position, using a range join."""
    for name, tile_expr in _tile_coordinates_sql("centre", points.n_dims).items():
        positions = positions.selectExpr(
            "*", f"explode(sequence({tile_expr} - 1, {tile_expr} + 1)) AS {name}"
        )
    tile_cols = _tile_coordinates_sql("point", points.n_dims)
    return map_groups(
        with_expressions(points.frame, tile_cols),
        positions,
        [*points.keys, *tile_cols],
        _compute_window_sums,
        _WINDOW_SUMS_SCHEMA,
    )


def _shift_on_cells(
    positions: np.ndarray, cells: Arrays, bandwidth: float
) -> np.ndarray:
    """Run mean shift on the cell summaries only. Positions that coincide are deduplicated between iterations."""
    position_idx = np.arange(len(positions))
    for _ in range(_CLIMB_STEPS):
        kernel_weights = (
            pairwise_squared_distances(positions, cells["point"]) <= bandwidth**2
        ) * cells["weight"].astype(float)
        support = kernel_weights.sum(axis=1, keepdims=True)
        means = np.divide(
            kernel_weights @ cells["point"],
            support,
            out=positions.copy(),
            where=support > 0,
        ).round(12)
        if np.array_equal(means, positions):
            break
        positions, inverse = np.unique(means, axis=0, return_inverse=True)
        position_idx = inverse[position_idx]
    return positions[position_idx]


def _shift_seeds(seeds: Arrays, cells: Arrays) -> Result:
    return {
        "bandwidth": seeds["bandwidth"],
        "centre": _shift_on_cells(seeds["centre"], cells, seeds["bandwidth"][0]),
    }


def _shift_until_converged(
    points: Points, cells: MaterializedTable, positions: DataFrame
) -> DataFrame:
    """Shift the positions using all points, one Spark pass per iteration; ``support`` is the weight within the bandwidth.

    Exact mean shift with a flat kernel always converges (Cheng, 1995), so no iteration limit is needed.
    """
    aggregations = {
        "support": "sum(support)",
        "mean": vector_aggregate_sql("sum({}) / sum(support)", "total", points.n_dims),
    }
    converged_expr = f"sqrt({squared_distance_sql('mean', 'centre')}) < {_CONVERGENCE_TOLERANCE} * bandwidth AS at_rest"
    converged_dfs = []
    for iteration in count(1):
        partial_sums = _sum_within_bandwidth(points, positions)
        means = aggregate_by(
            partial_sums.filter("support > 0"),
            [*points.keys, "bandwidth", "centre"],
            aggregations,
        )
        shifts = stage(
            means.selectExpr("*", converged_expr), moving="count_if(NOT at_rest)"
        )
        if not shifts.observed["moving"]:
            return union_all([*converged_dfs, shifts.frame])
        converged_dfs.append(shifts.frame.filter("at_rest"))
        unconverged_df = shifts.frame.filter("NOT at_rest")
        if iteration <= _PASSES_WITH_SHORT_CUTS:
            positions = map_groups(
                unconverged_df, cells, points.keys, _advance_positions, _POSITION_SCHEMA
            ).distinct()
        else:
            positions = unconverged_df.selectExpr(
                *points.keys, "bandwidth", "mean AS centre"
            ).distinct()


def _compute_window_sums(rows: Arrays, positions: Arrays) -> Result:
    kernel_weights = (
        pairwise_squared_distances(positions["centre"], rows["point"])
        <= positions["bandwidth"][0] ** 2
    ) * rows["weight"]
    sums = {
        "support": kernel_weights.sum(axis=1),
        "total": kernel_weights @ rows["point"],
    }
    return {"bandwidth": positions["bandwidth"], "centre": positions["centre"], **sums}


def _advance_positions(moving: Arrays, cells: Arrays) -> Result:
    """Extend an exact shift with approximate shifts on the cells, unless they would reverse its direction."""
    proposed = _shift_on_cells(moving["mean"], cells, moving["bandwidth"][0])
    is_forward = (
        (proposed - moving["mean"]) * (moving["mean"] - moving["centre"])
    ).sum(axis=1, keepdims=True) > 0
    return {
        "bandwidth": moving["bandwidth"],
        "centre": np.where(is_forward, proposed, moving["mean"]),
    }


def _deduplicate_modes(peaks: Arrays) -> Result:
    """Select peaks in descending order of support, dropping any within one bandwidth of a selected peak."""
    centres, selected = peaks["centre"], []
    for peak in np.lexsort((*centres.T, -peaks["support"])):
        if (
            pairwise_squared_distances(centres[[peak]], centres[selected])
            > peaks["bandwidth"][0] ** 2
        ).all():
            selected.append(peak)
    return {
        "mode": np.arange(len(selected)),
        "bandwidth": peaks["bandwidth"][selected],
        "centre": centres[selected],
    }
