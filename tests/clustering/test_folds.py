"""Test that iterative fits give the same results with local and distributed models and avoid redundant work."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from caseload.clustering.folds import join_group_rows
from caseload.clustering.kmeans import KMeans
from caseload.clustering.summaries import COARSE, summarize_into_cells, weighted_sample
from caseload.operators.staging import materialize_on_driver, stage
from caseload.session import BROADCAST_BYTES, session_setting
from tests.support.points import collect_column_by_id, make_points
from tests.support.rows import assert_rows, table

_X = np.random.default_rng(3).uniform(size=(600, 2))


def _starts(spark, centres):
    schema = "category string, n_clusters int, start int, variance double, centre array<double>"
    return table(
        spark,
        schema,
        *[("all", len(centres), 0, 0.0, centre) for centre in centres.tolist()],
    )


@pytest.mark.parametrize(
    "limit", [2**25, 1000, 0], ids=["sums fetched", "sums shuffled", "model in Spark"]
)
def test_kmeans_matches_lloyds_algorithm_on_all_code_paths(spark, limit):
    weights = 1 + np.arange(len(_X)) % 3
    means = _X[:4]
    for _ in range(3):
        centres = means
        labels = ((_X[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        means = np.array(
            [
                np.average(_X[labels == k], axis=0, weights=weights[labels == k])
                for k in range(4)
            ]
        )
    points = make_points(spark, _X, weights)
    points = points.with_frame(points.frame.repartition(8)).stored()
    with session_setting(spark, BROADCAST_BYTES, str(limit)):
        result = (
            KMeans(max_iterations=3)
            .fit_from(points, _starts(spark, np.r_[_X[:4], [[50, 50]]]))
            .frame
        )
    sizes = np.bincount(labels, weights)
    assert collect_column_by_id(result, "centre", "cluster_no") == pytest.approx(
        centres[np.argsort(-sizes)]
    )
    assert collect_column_by_id(result, "n_points", "cluster_no").tolist() == sorted(
        sizes, reverse=True
    )


def test_kmeans_with_few_centres_runs_one_job_per_iteration(spark):
    points = make_points(spark, _X).stored()
    sc = spark.sparkContext

    def count_jobs(n_iterations):
        sc.setLocalProperty("spark.jobGroup.id", f"{n_iterations} steps")
        KMeans(max_iterations=n_iterations).fit_from(points, _starts(spark, _X[:4]))
        sc.setLocalProperty("spark.jobGroup.id", None)
        return len(sc.statusTracker().getJobIdsForGroup(f"{n_iterations} steps"))

    assert count_jobs(4) - count_jobs(1) == 3


def test_only_inaccurate_groups_are_refined(spark, either_size):
    base = make_points(spark, _X)
    grouped = base.with_frame(
        base.frame.withColumn("category", F.explode(F.lit(["easy", "hard"])))
    ).stored()
    checked_categories = []

    def find_inaccurate(points, summary):
        checked_categories.append(
            {
                row.category
                for row in points.frame.select("category").distinct().collect()
            }
        )
        return (
            summary.frame.groupBy("category")
            .count()
            .where("category = 'hard' AND count < 200")
            .select("category")
        )

    cells = (
        summarize_into_cells(grouped, COARSE, inaccurate=find_inaccurate)
        .frame.toPandas()
        .groupby("category")
        .weight
    )
    assert cells.size().to_dict() == {"easy": 125, "hard": 250} and set(
        cells.sum()
    ) == {len(_X)}
    assert checked_categories == [{"easy", "hard"}, {"hard"}]


def test_model_is_collected_eagerly_only_if_size_bound_is_small(spark):
    unbounded = make_points(spark, _X)
    bounded = replace(unbounded, n_groups=1)
    sample = weighted_sample(unbounded, 10)
    assert bounded.model(sample, 10).held.num_rows == 10
    assert (
        unbounded.model(sample, 10).held is None
        and bounded.model(sample, 10**9).held is None
    )


@pytest.mark.parametrize(
    ("limit", "is_held"), [(2**25, True), (2000, False), (0, False)]
)
def test_models_are_joined_on_driver_only_if_result_fits_limit(spark, limit, is_held):
    centres = stage(
        table(
            spark,
            "category string, n int",
            ("a", 1),
            ("a", 2),
            ("a", 3),
            ("b", 4),
            (None, 5),
        )
    )
    per_group = stage(
        table(
            spark,
            "category string, note string",
            ("a", "x" * 1000),
            ("c", ""),
            (None, ""),
        )
    )
    with session_setting(spark, BROADCAST_BYTES, str(limit)):
        joined = join_group_rows(centres, per_group, ["category"])
        empty_join = join_group_rows(
            stage(centres.frame.where("n > 5")), per_group, ["category"]
        )
    assert_rows(joined.frame, [("a", n, "x" * 1000) for n in (1, 2, 3)])
    assert (joined.held is not None) == is_held and empty_join.frame.isEmpty()


def test_added_numeric_columns_count_towards_model_size(spark):
    df = table(spark, "n long", (1,), (2,))
    for model in (stage(df), materialize_on_driver(spark, df.toArrow(), df.schema)):
        extended = model.with_numbers(twice=2 * F.col("n"))
        assert_rows(extended.frame, [(1, 2), (2, 4)])
        assert (
            sorted(extended.local_copy["twice"].to_pylist()) == [2, 4]
            and extended.n_bytes > model.n_bytes
        )
