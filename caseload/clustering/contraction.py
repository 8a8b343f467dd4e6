"""Ward linkage by iterative graph contraction (based on Sumengen et al., 2021).

A cluster is represented by its count and mean. In each round, every cluster selects the neighbour with the lowest merge
cost (the increase in the sum of squared distances), and all mutual nearest neighbours merge and combine their edges.
This gives the same dendrogram as greedily merging the cheapest pair, unless a merge creates an edge that is cheaper
than the ones it replaces. That can't happen in a fully connected graph.

A round takes a few joins and aggregations, and usually removes a fifth to a third of the clusters. Once no group has
more clusters than the ``SLICE_ROWS`` limit, one task per group runs the remaining rounds with the same arithmetic. The
dendrogram is therefore independent of both the partitioning and the round in which that switch happens.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.clustering.arrays import Arrays, Result, table_to_arrays
from caseload.clustering.group_map import reduce_groups
from caseload.clustering.points import Points
from caseload.clustering.spatial_search import find_nearest_targets
from caseload.operators.joins import lookup_join, node_join
from caseload.operators.reshape import union_all
from caseload.operators.staging import MaterializedTable, checkpoint, stage
from caseload.session import (
    SLICE_ROWS,
    run_concurrently,
    get_size_limit,
    get_parallelism,
)

# Sort by the highest merge cost within a cluster, then by its size, so no merge precedes one that it depends on.
CONTRACTION_ORDER = ("peak", "n_points", "point_id")
NORMALIZED_EDGE_COLUMNS = (
    "least(point_id, other) AS point_id",
    "greatest(point_id, other) AS other",
)

# Without a connectivity graph, the merge candidates are this many nearest clusters from each band of similar weights.
_N_CANDIDATES = 8
_BANDS_PER_DOUBLING = 4

_MERGE_COLUMNS = ("other AS point_id", "point_id AS `into`", "n_points", "peak")
_MERGED_CLUSTER_COLUMNS = (
    "zip_with(a.point, b.point, (x, y) -> (a.weight * x + b.weight * y) / (a.weight + b.weight)) AS point",
    "a.weight + b.weight AS weight",
    "a.n_points + b.n_points AS n_points",
    "greatest(rise, a.peak, b.peak) AS peak",
)


def contract_graph(points: Points, links: DataFrame) -> DataFrame:
    """Return all Ward merges of ``points`` along the edges in ``links``.

    Both inputs must be materialized, and edges must be distinct with ``point_id < other``. A cluster is identified by
    its minimum point id. Each output row records that cluster ``point_id`` was merged ``into`` another, and
    ``CONTRACTION_ORDER`` sorts the rows from the leaves to the root.
    """
    keys = list(points.keys)
    spark = links.sparkSession
    clusters = _init_singleton_clusters(points)
    merges = []
    both_directions_sql = (
        "inline(array((point_id, other), (other AS point_id, point_id AS other)))"
    )
    while _has_large_group(clusters, keys):
        candidates = _with_merge_costs(links, clusters, points).selectExpr(
            *keys, "rise", both_directions_sql
        )
        merged_pairs = stage(
            _merge_mutual_pairs(
                _select_cheapest_partners(candidates, keys), clusters, keys
            )
        )
        if not merged_pairs.n_rows:
            break
        merges.append(merged_pairs.frame.selectExpr(*keys, *_MERGE_COLUMNS))
        actions = [
            partial(stage, _apply_merges(clusters, merged_pairs, keys)),
            partial(checkpoint, _relabel_edges(links, merged_pairs, keys)),
        ]
        clusters, links = run_concurrently(spark, actions)
    return checkpoint(union_all([*merges, _last_rounds(clusters.frame, links, keys)]))


def contract_unconstrained(points: Points) -> DataFrame:
    """Like ``contract_graph``, but any two clusters may merge, which gives the exact Ward dendrogram."""
    keys = list(points.keys)
    clusters = _init_singleton_clusters(points)
    merges = []
    n_candidates = _N_CANDIDATES
    while _has_large_group(clusters, keys):
        choices = stage(
            _find_unconstrained_partners(clusters, points, n_candidates),
            n_certain="count_if(is_certain)",
        )
        merged_pairs = stage(
            _merge_mutual_pairs(choices.frame.filter("is_certain"), clusters, keys)
        )
        if (
            not merged_pairs.n_rows
            or 2 * choices.observed["n_certain"] < choices.n_rows
        ):
            n_candidates *= 2
        merges.append(merged_pairs.frame.selectExpr(*keys, *_MERGE_COLUMNS))
        clusters = stage(_apply_merges(clusters, merged_pairs, keys))
    schema = "point_id long, `into` long, n_points long, peak float"
    return checkpoint(
        union_all(
            [
                *merges,
                reduce_groups(clusters.frame, keys, "point_id", _follow_chains, schema),
            ]
        )
    )


def _init_singleton_clusters(points: Points) -> MaterializedTable:
    singleton_exprs = (
        "point",
        "double(weight) AS weight",
        "1L AS n_points",
        "float(0) AS peak",
    )
    return stage(points.frame.selectExpr(*points.keys, "point_id", *singleton_exprs))


def _has_large_group(clusters: MaterializedTable, keys: list[str]) -> bool:
    limit = get_size_limit(clusters.frame.sparkSession, SLICE_ROWS)
    return (
        clusters.n_rows > limit
        and not clusters.frame.groupBy(*keys)
        .count()
        .filter(f"count > {limit}")
        .isEmpty()
    )


def _join_endpoints(
    links: DataFrame, clusters: MaterializedTable, keys: list[str]
) -> DataFrame:
    """Join each edge to its two endpoint clusters, as the structs ``a`` and ``b``."""

    def endpoint_lookup(id_col: str, alias: str) -> MaterializedTable:
        return clusters.narrowed(
            lambda df: df.selectExpr(
                *keys,
                f"point_id AS {id_col}",
                f"struct(point, weight, n_points, peak) AS {alias}",
            )
        )

    with_first = node_join(
        links, endpoint_lookup("point_id", "a"), [*keys, "point_id"], "inner"
    )
    return node_join(
        with_first, endpoint_lookup("other", "b"), [*keys, "other"], "inner"
    )


def _with_merge_costs(
    links: DataFrame, clusters: MaterializedTable, points: Points
) -> DataFrame:
    """Add each edge's merge cost as ``rise``, in single precision so that ids break ties, not rounding errors."""
    diffs = (
        f"zeroifnull(get(a.point, {axis}) - get(b.point, {axis}))"
        for axis in range(points.n_dims)
    )
    cost_sql = f"({' + '.join(f'{diff} * {diff}' for diff in diffs)}) * (a.weight * b.weight / (a.weight + b.weight))"
    keys = list(points.keys)
    return _join_endpoints(links, clusters, keys).selectExpr(
        *keys, "point_id", "other", f"float({cost_sql}) AS rise"
    )


def _select_cheapest_partners(candidates: DataFrame, keys: list[str]) -> DataFrame:
    choices = candidates.groupBy(*keys, "point_id").agg(
        F.expr("min(struct(rise, other)) AS best")
    )
    return choices.select(*keys, "point_id", "best.*")


def _find_unconstrained_partners(
    clusters: MaterializedTable, points: Points, n_candidates: int
) -> DataFrame:
    """Find each cluster's cheapest merge partner among its nearest neighbours in every weight band.

    ``is_certain`` is true if no cluster beyond the candidates could be as cheap, even at its band's minimum weight.
    """
    keys = list(points.keys)
    targets = clusters.frame.selectExpr(
        "*", f"floor({_BANDS_PER_DOUBLING} * log2(weight)) AS band"
    )
    bands = targets.groupBy(*keys, "band").agg(F.min("weight").alias("lightest"))
    bands = bands.groupBy(*keys).agg(
        F.collect_list(F.struct("band", "lightest")).alias("bands")
    )
    queries = lookup_join(clusters.frame, bands, keys).select(
        *keys, "point_id", "point", "weight", F.inline("bands")
    )
    neighbours = checkpoint(
        find_nearest_targets(
            *(points.with_frame(df, "band") for df in (queries, targets)), n_candidates
        )
    )

    lower_bound_sql = (
        "float(pow(array_max(distances), 2) * weight * lightest / (weight + lightest))"
    )
    truncated = neighbours.filter(F.size("ids") == n_candidates)
    bounds = truncated.groupBy(*keys, "point_id").agg(
        F.expr(f"min({lower_bound_sql}) AS bound")
    )
    links = neighbours.select(
        *keys, "point_id", F.explode("ids").alias("other")
    ).filter("point_id != other")
    choices = node_join(
        _select_cheapest_partners(_with_merge_costs(links, clusters, points), keys),
        bounds,
        [*keys, "point_id"],
    )
    return choices.selectExpr("*", "bound IS NULL OR rise < bound AS is_certain")


def _merge_mutual_pairs(
    choices: DataFrame, clusters: MaterializedTable, keys: list[str]
) -> DataFrame:
    """Return the merged cluster for each pair of mutual nearest neighbours, ``point_id`` and ``other``."""
    pairs = choices.selectExpr(*keys, *NORMALIZED_EDGE_COLUMNS, "rise")
    mutual_pairs = pairs.groupBy(*pairs.columns).count().filter("count = 2")
    return _join_endpoints(mutual_pairs, clusters, keys).selectExpr(
        *keys, "point_id", "other", *_MERGED_CLUSTER_COLUMNS
    )


def _apply_merges(
    clusters: MaterializedTable, merged_pairs: MaterializedTable, keys: list[str]
) -> DataFrame:
    merged_ids = merged_pairs.narrowed(
        lambda df: df.selectExpr(*keys, "explode(array(point_id, other)) AS point_id")
    )
    return node_join(
        clusters.frame, merged_ids, [*keys, "point_id"], "left_anti"
    ).unionByName(merged_pairs.frame.drop("other"))


def _relabel_edges(
    links: DataFrame, merged_pairs: MaterializedTable, keys: list[str]
) -> DataFrame:
    def relabel_endpoint(links: DataFrame, id_col: str) -> DataFrame:
        id_mapping = merged_pairs.narrowed(
            lambda df: df.selectExpr(*keys, f"other AS {id_col}", "point_id AS kept")
        )
        return (
            node_join(links, id_mapping, [*keys, id_col])
            .withColumn(id_col, F.coalesce("kept", id_col))
            .drop("kept")
        )

    relabelled = relabel_endpoint(relabel_endpoint(links, "point_id"), "other")
    return (
        relabelled.filter("point_id != other")
        .selectExpr(*keys, *NORMALIZED_EDGE_COLUMNS)
        .distinct()
    )


def _last_rounds(clusters: DataFrame, links: DataFrame, keys: list[str]) -> DataFrame:
    def contract_group(group_clusters: pa.Table, group_links: pa.Table) -> pa.Table:
        merges = _play_rounds(group_clusters, group_links)
        key_columns = group_clusters.select(keys).take(
            np.zeros(len(merges["peak"]), int)
        )
        return pa.table({name: key_columns[name] for name in keys} | merges)

    schema = clusters.selectExpr(
        *keys, "point_id", "point_id AS `into`", "n_points", "peak"
    ).schema.toNullable()
    n_partitions = get_parallelism(links.sparkSession)
    grouped_clusters, grouped_links = (
        df.toDF(*df.columns).repartition(n_partitions, *keys).groupBy(*keys)
        for df in (clusters, links)
    )
    return grouped_clusters.cogroup(grouped_links).applyInArrow(contract_group, schema)


class _MergeForest:
    """In-memory cluster state for one task. An absorbed cluster retains the statistics of its final merge."""

    def __init__(self, clusters: Arrays):
        self.ids = clusters["point_id"]
        self.into = np.arange(len(clusters))
        self._axes = clusters["point"].T.copy()
        self._weights = clusters["weight"].copy()
        self._n_points = clusters["n_points"].copy()
        self._peaks = clusters["peak"].copy()

    def rises(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the Ward merge cost of each pair."""
        sq_distances = sum((axis[a] - axis[b]) ** 2 for axis in self._axes)
        weight_a = self._weights[a]
        weight_b = self._weights[b]
        return (sq_distances * (weight_a * weight_b / (weight_a + weight_b))).astype(
            np.float32
        )

    def merge(self, target: np.ndarray, source: np.ndarray) -> None:
        """Merge each ``source`` cluster into its ``target``. The pairs must be disjoint."""
        peaks, weights = self._peaks, self._weights
        peaks[target] = peaks[source] = np.maximum.reduce(
            [self.rises(target, source), peaks[target], peaks[source]]
        )
        total = weights[target] + weights[source]
        self._axes[:, target] = (
            weights[target] * self._axes[:, target]
            + weights[source] * self._axes[:, source]
        ) / total
        weights[target], self.into[source] = total, target
        self._n_points[target] = self._n_points[source] = (
            self._n_points[target] + self._n_points[source]
        )

    def merges(self) -> Result:
        """Return all merges performed so far."""
        absorbed = np.flatnonzero(self.into != np.arange(len(self.into)))
        id_columns = {
            "point_id": self.ids[absorbed],
            "into": self.ids[self.into[absorbed]],
        }
        return id_columns | {
            "n_points": self._n_points[absorbed],
            "peak": self._peaks[absorbed],
        }


def _play_rounds(clusters: pa.Table, links: pa.Table) -> Result:
    forest = _MergeForest(table_to_arrays(clusters.sort_by("point_id")))
    n_clusters = clusters.num_rows
    a, b = (
        forest.ids.searchsorted(links[id_col].to_numpy())
        for id_col in ("point_id", "other")
    )
    while len(a):
        # Non-negative floats sort like their bit patterns, so one int64 can pack a cost and its tie-breaking index.
        cost_bits = forest.rises(a, b).view(np.int32).astype(np.int64) << 32
        best = np.full(n_clusters, np.iinfo(np.int64).max)
        np.minimum.at(best, a, cost_bits | b)
        np.minimum.at(best, b, cost_bits | a)
        is_mutual = (best[a] == cost_bits | b) & (best[b] == cost_bits | a)
        forest.merge(a[is_mutual], b[is_mutual])
        a, b = forest.into[a], forest.into[b]
        edge_keys = np.sort((np.minimum(a, b) * n_clusters + np.maximum(a, b))[a != b])
        a, b = np.divmod(edge_keys[np.diff(edge_keys, prepend=-1) > 0], n_clusters)
    return forest.merges()


def _follow_chains(clusters: Arrays) -> Result:
    """Merge clusters with the nearest-neighbour chain algorithm (Murtagh, 1983), which needs no distance matrix."""
    forest = _MergeForest(clusters)
    active = np.arange(len(clusters))
    chain = []
    while len(active) > 1:
        chain = chain or [active[0]]
        candidates = active[active != chain[-1]]
        nearest = candidates[forest.rises(chain[-1], candidates).argmin()]
        if chain[-2:-1] != [nearest]:
            chain.append(nearest)
            continue
        target, source = sorted(chain[-2:])
        forest.merge(target, source)
        active = active[active != source]
        chain = chain[:-2]
    return forest.merges()
