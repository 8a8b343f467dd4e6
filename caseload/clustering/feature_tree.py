"""A BIRCH clustering feature (CF) tree (Zhang, Ramakrishnan and Livny, 1996), built one level at a time.

A clustering feature is the weight, mean and variance (``spread``) of a set of points. Features are additive, so Spark's
partial aggregation computes them for a node's children across all partitions at once. Each child is then merged into
its nearest sibling if the result is within the radius threshold. A child that exceeds the threshold on its own becomes
a node on the next level.

The tree is therefore deeper where the data is more dispersed, and does not depend on row order. No task holds more than
the children of one node.
"""

from functools import partial

import numpy as np
from pyspark.sql import functions as F

from caseload.clustering.arrays import Arrays, Result
from caseload.clustering.geometry import DISTANCE_EPSILON
from caseload.clustering.group_map import reduce_groups
from caseload.clustering.points import Points
from caseload.clustering.summaries import SEED, Cells
from caseload.operators.joins import lookup_join
from caseload.operators.reshape import union_all
from caseload.operators.staging import stage

BRANCHING_FACTOR = 500
_N_DRAWS = 2
_ENTRY_SCHEMA = "entry long, wide boolean"


def build_subclusters(
    points: Points, radius: float, branching: int = BRANCHING_FACTOR
) -> Cells:
    """Build the CF tree and return its leaves: cells whose RMS distance to their mean is at most ``radius``."""
    nodes = points.with_frame(
        points.frame.withColumn("node", F.lit(0).cast("long")), "node"
    )
    leaves = []
    insert_fn = partial(_insert_children, most_spread=radius**2 - DISTANCE_EPSILON)
    while True:
        children = Cells.by_distance(
            nodes, branching // _N_DRAWS, _N_DRAWS, SEED + _N_DRAWS * len(leaves)
        ).stored()
        entries = reduce_groups(
            children.summary(),
            nodes.keys,
            "point_id",
            insert_fn,
            _ENTRY_SCHEMA,
            ["cell"],
        )
        entries = stage(entries, n_wide="count_if(wide)")
        members = lookup_join(
            children.members.frame, entries, [*nodes.keys, "cell"]
        ).drop("node", "cell")
        leaves.append(
            members.filter("NOT wide").withColumnRenamed("entry", "cell").drop("wide")
        )
        if not entries.observed["n_wide"]:
            return Cells(points.with_frame(union_all(leaves)))
        nodes = nodes.with_frame(
            members.filter("wide").withColumnRenamed("entry", "node").drop("wide")
        ).stored()


def _insert_children(children: Arrays, most_spread: float) -> Result:
    """Insert the children by descending weight. An ``entry`` takes the ``point_id`` of the child that created it."""
    features = children["point"], children["weight"], children["spread"]
    # A node with one child covers a single distinct point, so any variance is just rounding error.
    needs_split = (children["spread"] > most_spread) & (len(children) > 1)
    means, weights, variances = (np.array(values, float) for values in features)
    assignments = np.arange(len(children))
    entries = []
    for child in (
        child for child in np.argsort(-weights, kind="stable") if not needs_split[child]
    ):
        if entries:
            sq_distances = ((means[entries] - means[child]) ** 2).sum(axis=1)
            nearest = entries[sq_distances.argmin()]
            fraction = weights[child] / (weights[child] + weights[nearest])
            variance = (
                (1 - fraction) * variances[nearest]
                + fraction * variances[child]
                + fraction * (1 - fraction) * sq_distances.min()
            )
            # A high-weight entry could absorb a distant child and stay within the threshold, so cap the distance at one diameter.
            if max(variance, sq_distances.min() / 4) <= most_spread:
                means[nearest] += fraction * (means[child] - means[nearest])
                weights[nearest] += weights[child]
                variances[nearest], assignments[child] = variance, nearest
                continue
        entries.append(child)
    return {"entry": children["point_id"][assignments], "wide": needs_split}
