"""Distributed connected components over an edge list, without collecting the edges on a single machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.operators.joins import node_join
from caseload.operators.staging import MaterializedTable, stage

_EDGES_PER_TASK = 2**19


def connected_components(
    edges: DataFrame, links_per_task: int = _EDGES_PER_TASK
) -> MaterializedTable:
    """Map each non-root ``node`` to its ``root``, the minimum node in its component, given two bigint edge columns.

    Two steps alternate. Each task contracts its local edges into stars. Then every node takes its minimum
    neighbour as its parent and all edges are relinked to the parents (Liu and Tarjan, 2019), which halves long
    paths. Both preserve the components and never add edges. Iteration stops when no edge moves or all fit in one task.
    """
    edges = stage(_orient_edges(edges.toDF("one", "other")))
    while True:
        coalesced_df = edges.frame.coalesce(
            max(1, math.ceil(edges.n_rows / links_per_task))
        )
        stars = stage(
            coalesced_df.mapInArrow(
                lambda batches: _contract_batches_to_stars(batches, links_per_task),
                edges.frame.schema,
            )
        )
        if edges.n_rows <= links_per_task:
            return stars
        edges = stage(_relink_to_parents(stars), n_moved="count_if(moved)").narrowed(
            lambda df: df.drop("moved")
        )
        if not edges.observed["n_moved"]:
            return edges


def union_components(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along edges (union-find). Input and output labels are each component's minimum node."""
    labels = labels.copy()
    while (unmerged := labels[src] != labels[dst]).any():
        src = labels[src[unmerged]]
        dst = labels[dst[unmerged]]
        np.minimum.at(labels, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := labels[labels], labels):
            labels = compressed
    return labels


def _orient_edges(edges: DataFrame, *extra_columns: str) -> DataFrame:
    return edges.filter("one != other").selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root", *extra_columns
    )


def _contract_batches_to_stars(
    batches: Iterator[pa.RecordBatch], flush_threshold: int
) -> Iterator[pa.RecordBatch]:
    buffer, n_buffered = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_buffered += batch.num_rows
        if n_buffered >= flush_threshold:
            yield _contract_to_stars(np.hstack(buffer))
            buffer, n_buffered = [], 0
    if buffer:
        yield _contract_to_stars(np.hstack(buffer))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = nodes[
        union_components(np.arange(len(nodes)), *endpoints.reshape(edges.shape))
    ]
    return pa.record_batch(
        {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
    )


def _relink_to_parents(edges: MaterializedTable) -> DataFrame:
    def get_parents(*column_names: str) -> MaterializedTable:
        return edges.narrowed(
            lambda df: df.groupBy("node").agg(F.min("root")).toDF(*column_names)
        )

    joined_df = node_join(edges.frame, get_parents("node", "node_parent"), ["node"])
    joined_df = node_join(joined_df, get_parents("root", "root_parent"), ["root"])
    relinked_df = joined_df.selectExpr(
        "IF(root = node_parent, node, node_parent) AS one",
        "coalesce(root_parent, root) AS other",
        "root != node_parent OR root_parent IS NOT NULL AS moved",
    )
    return (
        _orient_edges(relinked_df, "moved")
        .groupBy("node", "root")
        .agg(F.bool_or("moved").alias("moved"))
    )
