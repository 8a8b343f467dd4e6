"""Test connected components on graphs whose edges span multiple tasks."""

import random

from caseload.operators.components import connected_components
from caseload.session import BROADCAST_BYTES, session_setting
from tests.support.rows import assert_rows, table


def test_finds_components_of_long_paths_across_many_tasks(spark):
    nodes = random.Random(1).sample(range(-100, 100), 120)
    paths = [nodes[:100], nodes[100:]]
    edges = [edge for path in paths for edge in zip(path, path[1:])] + [
        (500, 500),
        (nodes[1], nodes[0]),
    ]
    result = connected_components(
        table(spark, "a bigint, b bigint", *edges), links_per_task=10
    )
    assert_rows(
        result.frame,
        [(node, min(path)) for path in paths for node in path if node != min(path)],
    )


def test_parents_are_not_broadcast_when_only_raw_size_fits_threshold(
    spark, broadcast_rows
):
    edges_df = spark.range(0, 4000, 2).selectExpr("id", "id + 1 AS next")
    with session_setting(spark, BROADCAST_BYTES, "50000"):
        result = connected_components(edges_df, links_per_task=500)
        assert result.is_small and not broadcast_rows
    assert_rows(result.frame, [(root + 1, root) for root in range(0, 4000, 2)])
