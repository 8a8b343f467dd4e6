"""k-nearest-neighbour search using spatial partitioning instead of an all-pairs comparison.

Targets are partitioned into regions of a few hundred points by axis-aligned splits, one tree level at a time,
so that every table has a bounded size per region. A query's home region gives an upper bound on its search
radius. The query is then routed only to the regions whose bounding box intersects that radius, and Spark
merges the per-region results.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.clustering.arrays import Arrays, Result
from caseload.clustering.geometry import (
    pairwise_squared_distances,
    vector_aggregate_sql,
)
from caseload.clustering.group_map import (
    SOURCE_ROW,
    salted_cogroup,
    map_groups,
    reduce_groups,
)
from caseload.clustering.points import Points
from caseload.clustering.summaries import STRATUM_SIZE, weighted_sample
from caseload.functions import sql
from caseload.operators.expressions import aggregate_by, with_expressions
from caseload.operators.staging import MaterializedTable, checkpoint, stage

REGION_SIZE = 512
_OVERSIZE_FACTOR = 4
_MAX_CHILDREN = 512
_SPLIT_SAMPLE_SIZE = 8 * STRATUM_SIZE

# Exact search rounds distances to nine decimals before comparing, so floating-point error doesn't break ties.
_DECIMALS = 9
_DISTANCE_TOLERANCE = 2e-6


@dataclass(frozen=True)
class _TreeLevel:
    """The splits of each region at one tree level, and the bounding boxes of the resulting child regions."""

    cuts: MaterializedTable
    boxes: MaterializedTable


def find_nearest_targets(
    queries: Points,
    targets: Points,
    count: int,
    leeway: float = 0.0,
    region_size: int = REGION_SIZE,
    with_venues: bool = False,
) -> DataFrame:
    """Add to each query the ``ids`` and ``distances`` of the ``count`` nearest targets in its group.

    Query rows must be distinct. Targets are identified by ``point_id``, which also breaks ties. The search is
    exact by default. A positive ``leeway`` skips regions that could improve a distance by less than that
    fraction, so each distance is within that relative error of the true distance at the same rank.

    ``with_venues`` adds a ``venues`` column: for each target, the lower of its region ID and the query's. The value
    is symmetric, so it is the same whichever of the two points is the query.
    """
    keys = [*targets.keys, "region"]
    targets_df, levels = _partition_targets(targets, region_size)

    queries_df = queries.frame.withColumn("region", F.lit(0).cast("long"))
    for level in levels:
        queries_df = _assign_child_regions(queries_df, keys, level.cuts)
    compute_radius = partial(_compute_search_radius, count=count)
    queries_df = salted_cogroup(
        queries_df,
        targets_df,
        keys,
        compute_radius,
        "radius double",
        queries.attributes,
    )

    queries_df = queries_df.withColumns(
        {"home": F.col("region"), "region": F.lit(0).cast("long")}
    )
    for depth, level in enumerate(levels, 1):
        find_regions = partial(
            _find_candidate_regions,
            count=count,
            leeway=leeway,
            leaves=_MAX_CHILDREN ** (len(levels) - depth),
        )
        passthrough_columns = [*queries.attributes, "home"]
        queries_df = map_groups(
            queries_df,
            level.boxes,
            keys,
            find_regions,
            "child long, radius double",
            passthrough_columns,
        )
        queries_df = _promote_child_to_region(queries_df)

    find_nearest = partial(_find_nearest_in_region, count=count, exact=not leeway)
    schema = "ids array<long>, distances array<double>, size int"
    candidates_df = salted_cogroup(
        queries_df,
        targets_df,
        keys,
        find_nearest,
        schema,
        [*queries.attributes, "home"],
    )
    return _merge_region_results(
        candidates_df, queries.frame.columns, count, not leeway, with_venues
    )


def _merge_region_results(
    candidates_df: DataFrame,
    query_columns: list[str],
    count: int,
    exact: bool,
    with_venues: bool,
) -> DataFrame:
    """Merge each query's neighbour lists across regions. Sort keys are built after the shuffle to keep it small."""
    array_exprs = {name: f"slice({name}, 1, size)" for name in ("ids", "distances")}
    if with_venues:
        array_exprs["venues"] = (
            f"array_repeat(least(region, home), least(size, {count}))"
        )
    collected_df = aggregate_by(
        candidates_df,
        query_columns,
        {"lists": f"collect_list({sql.named_struct(array_exprs)})"},
    )
    flattened_df = collected_df.select(
        *query_columns,
        *[F.flatten(f"lists.{name}").alias(name) for name in array_exprs],
    )
    sort_key_expr = (
        f"transform(distances, d -> rint(d * 1e{_DECIMALS}) / 1e{_DECIMALS})"
        if exact
        else "distances"
    )
    top_k = F.slice(F.sort_array(F.arrays_zip("rounded", *array_exprs)), 1, count)
    nearest_df = flattened_df.withColumn("rounded", F.expr(sort_key_expr)).withColumn(
        "best", top_k
    )
    return nearest_df.select(*query_columns, *[f"best.{name}" for name in array_exprs])


def _partition_targets(
    targets: Points, region_size: int
) -> tuple[DataFrame, list[_TreeLevel]]:
    """Assign each target a ``region``, and return the targets with the tree levels that define the regions."""
    keys = [*targets.keys, "region"]
    levels = []
    max_size = np.inf
    targets_df = targets.frame.select(
        *targets.keys, "point_id", "point", F.lit(0).cast("long").alias("region")
    )
    while True:
        # Target IDs may not be unique, so sample on a hash of the ID and the coordinates.
        hashed_df = with_expressions(
            targets_df, {"point_id": "xxhash64(point_id, point)", "weight": "1"}
        )
        sample = weighted_sample(
            targets.with_frame(hashed_df, "region"), _SPLIT_SAMPLE_SIZE
        )
        choose_splits = partial(_choose_splits, region_size=region_size)
        cuts = stage(
            reduce_groups(
                sample,
                keys,
                "point_id",
                choose_splits,
                "new int, old int, axis int, beyond double",
            )
        )
        targets_df = checkpoint(_assign_child_regions(targets_df, keys, cuts))
        bound_exprs = {"low": "min({})", "high": "max({})"}
        bound_exprs = {
            name: vector_aggregate_sql(template, "point", targets.n_dims)
            for name, template in bound_exprs.items()
        }
        boxes = aggregate_by(targets_df, keys, {"size": "count(1)", **bound_exprs})
        boxes = with_expressions(
            boxes, {"child": "region", "region": f"region div {_MAX_CHILDREN}"}
        )
        levels.append(_TreeLevel(cuts, stage(boxes, largest="coalesce(max(size), 0)")))
        previous_max_size = max_size
        max_size = levels[-1].boxes.observed["largest"]
        if max_size <= _OVERSIZE_FACTOR * region_size or max_size == previous_max_size:
            return targets_df, levels


def _assign_child_regions(
    df: DataFrame, keys: list[str], cuts: MaterializedTable
) -> DataFrame:
    passthrough_columns = [name for name in df.columns if name not in keys]
    return _promote_child_to_region(
        map_groups(df, cuts, keys, _apply_splits, "child long", passthrough_columns)
    )


def _promote_child_to_region(df: DataFrame) -> DataFrame:
    return df.drop("region").withColumnRenamed("child", "region")


def _choose_splits(sample: Arrays, region_size: int) -> Result:
    """Split the largest child at the mean of its highest-variance axis until all fit or the child limit is reached."""
    points = sample["point"]
    weights = sample["weight"]
    child_indices = [np.arange(len(sample))]
    child_weights = [weights.sum()]
    cuts = [(0, 0, 0, np.inf)]
    while len(child_indices) < _MAX_CHILDREN and max(child_weights) > region_size:
        largest = int(np.argmax(child_weights))
        child_points = points[child_indices[largest]]
        axis = child_points.var(axis=0).argmax()
        threshold = child_points[:, axis].mean()
        is_above = child_points[:, axis] > threshold
        if is_above.all() or not is_above.any():
            child_weights[largest] = 0
            continue
        cuts.append((len(child_indices), largest, axis, threshold))
        child_indices.append(child_indices[largest][is_above])
        child_indices[largest] = child_indices[largest][~is_above]
        child_weights.append(weights[child_indices[-1]].sum())
        child_weights[largest] -= child_weights[-1]
    return dict(zip(("new", "old", "axis", "beyond"), map(np.array, zip(*cuts))))


def _apply_splits(rows: Arrays, cuts: Arrays) -> Result:
    child = np.zeros(len(rows), np.int64)
    for i in np.argsort(cuts["new"]):
        child[
            (child == cuts["old"][i])
            & (rows["point"][:, cuts["axis"][i]] > cuts["beyond"][i])
        ] = cuts["new"][i]
    return {"child": rows["region"] * _MAX_CHILDREN + child}


def _kth_distance(sq_distances: np.ndarray, count: int) -> np.ndarray:
    if sq_distances.shape[1] < count:
        return np.full(len(sq_distances), np.inf)
    return np.sqrt(np.partition(sq_distances, count - 1, axis=1)[:, count - 1])


def _compute_search_radius(queries: Arrays, targets: Arrays, count: int) -> Result:
    return {
        "radius": _kth_distance(
            pairwise_squared_distances(queries["point"], targets["point"]), count
        )
    }


def _find_candidate_regions(
    queries: Arrays, boxes: Arrays, count: int, leeway: float, leaves: int
) -> Result:
    """Return one row per query and child region to search. Each child spans ``leaves`` leaf-level region IDs."""
    min_sq_distances, max_sq_distances = np.zeros((2, len(queries), len(boxes)))
    for coordinates, low, high in zip(
        queries["point"].T, boxes["low"].T, boxes["high"].T
    ):
        below = low - coordinates[:, None]
        above = coordinates[:, None] - high
        min_sq_distances += np.maximum(np.maximum(below, above), 0) ** 2
        max_sq_distances += np.minimum(below, above) ** 2
    # A box with at least ``count`` targets also bounds the radius, which helps when the home region has too few.
    upper_bounds = np.where(boxes["size"] >= count, np.sqrt(max_sq_distances), np.inf)
    radius = np.minimum(queries["radius"], upper_bounds.min(axis=1))[:, None]
    defines_radius = (upper_bounds == radius) | (
        queries["home"][:, None] // leaves == boxes["child"]
    )
    query_indices, box_indices = np.nonzero(
        defines_radius
        | (np.sqrt(min_sq_distances) * (1 + leeway) <= radius + _DISTANCE_TOLERANCE)
    )
    return {
        SOURCE_ROW: query_indices,
        "child": boxes["child"][box_indices],
        "radius": radius[query_indices, 0],
    }


def _find_nearest_in_region(
    queries: Arrays, targets: Arrays, count: int, exact: bool
) -> Result:
    """Select candidate neighbours with a matrix product, then rank only those by their exact distances."""
    sq_distances = pairwise_squared_distances(queries["point"], targets["point"])
    max_distance = (
        np.minimum(queries["radius"], _kth_distance(sq_distances, count))
        + _DISTANCE_TOLERANCE
    )
    query_indices, target_indices = np.nonzero(
        sq_distances <= max_distance[:, None] ** 2
    )
    distances = np.linalg.norm(
        queries["point"][query_indices] - targets["point"][target_indices], axis=1
    )
    sort_keys = distances.round(_DECIMALS) if exact else distances
    ids = targets["point_id"][target_indices]
    sort_order = np.lexsort((ids, sort_keys, query_indices))
    # Emit one row per matched query. Entries beyond ``size`` are padding that repeats the last neighbour.
    matched_queries, offsets, sizes = np.unique(
        query_indices, return_index=True, return_counts=True
    )
    top_k = sort_order[
        offsets[:, None] + np.minimum(np.arange(count), sizes[:, None] - 1)
    ]
    return {
        SOURCE_ROW: matched_queries,
        "ids": ids[top_k],
        "distances": distances[top_k],
        "size": sizes,
    }
