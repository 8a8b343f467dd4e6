"""Test clustering-feature (CF) tree subclusters and random mini-batch blocks."""

import numpy as np
from pyspark.sql import functions as F

from caseload.clustering.blocks import RandomBlocks
from caseload.clustering.feature_tree import build_subclusters
from tests.support import brute_force as exact
from tests.support.points import collect_column_by_id, make_points
from tests.support.rows import get_executed_plan


def compute_radii(x, cells):
    return [np.sqrt(x[cells == cell].var(axis=0).sum()) for cell in np.unique(cells)]


def test_subclusters_recover_blobs_in_nine_dimensions(spark):
    rng = np.random.default_rng(41)
    blob_labels = rng.integers(120, size=6000)
    x = rng.normal(0, 2, (120, 9))[blob_labels] + rng.normal(0, 0.1, (6000, 9))
    cells = collect_column_by_id(
        build_subclusters(make_points(spark, x), 0.5).members.frame, "cell"
    )
    assert len(np.unique(np.floor(x / 0.25), axis=0)) > 3000
    assert max(compute_radii(x, cells)) <= 0.5 and len(set(cells)) <= 130


def test_deep_tree_bounds_weighted_radius_regardless_of_partitioning(spark):
    rng = np.random.default_rng(42)
    x = rng.standard_t(3, (1500, 3))
    weights = rng.integers(1, 9, 1500)
    points = make_points(spark, x, weights)
    cells, repartitioned_cells = (
        collect_column_by_id(
            build_subclusters(points.with_frame(df), 0.5, branching=60).members.frame,
            "cell",
        )
        for df in (points.frame, points.frame.repartition(3))
    )
    assert max(compute_radii(x.repeat(weights, 0), cells.repeat(weights))) <= 0.5
    assert len(set(cells)) < len(np.unique(np.floor(x / 0.25), axis=0)) / 2
    assert exact.labels_to_partition(cells) == exact.labels_to_partition(
        repartitioned_cells
    )


def test_blocks_preserve_weights_and_batches_use_partition_pruning(spark):
    x = np.random.default_rng(43).normal(size=(4000, 2))
    weights = np.r_[2003, 11, np.ones(3998, int)]
    blocks = RandomBlocks.deal(
        make_points(spark, x, weights), block_rows=1000, n_batches=100, seed=1
    )
    blocks_pdf = blocks.stored.frame.toPandas()
    assert blocks_pdf.groupby("point_id").weight.sum().tolist() == weights.tolist()
    assert (
        blocks_pdf.groupby("block").weight.sum().between(650, 850).tolist()
        == [True] * 8
    )
    assert set(blocks_pdf[blocks_pdf.point_id == 0].weight) == {250, 251}

    batch = blocks.batch(11).frame
    assert "(11 % n_blocks" in get_executed_plan(batch).partition("PartitionFilters")[2]
    assert (
        batch.agg(F.sum("weight")).first()[0]
        == blocks_pdf[blocks_pdf.block == 3].weight.sum()
    )


def test_unused_blocks_are_not_stored(spark):
    points = make_points(spark, np.zeros((6400, 1)))
    sizes = (
        RandomBlocks.deal(points, block_rows=100, n_batches=3, seed=1)
        .stored.frame.groupBy("block")
        .count()
    )
    assert [60 < size < 140 for _, size in sizes.collect()] == [True] * 3
