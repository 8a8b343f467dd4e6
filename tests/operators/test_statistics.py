"""Tests for quantiles, outliers, histograms and correlations, using NumPy and pandas as references."""

import math
from itertools import combinations

import numpy as np
import pandas as pd

from caseload.operators import correlation, distributions, outliers
from caseload.operators.quantiles import compute_quantiles
from caseload.session import session_setting
from tests.support.rows import assert_rows, table


def test_quantiles_are_exact_for_groups_of_any_size(spark, either_size):
    rng = np.random.default_rng(1)
    probabilities = {"least": 0, "q1": 0.25, "p90": 0.9, "greatest": 1}
    groups = {size: rng.normal(size=size).round(2) for size in (1, 2, 5, 2000)}
    rows = [
        (size, x)
        for size, xs in groups.items()
        for x in [*xs, None, math.nan, math.inf]
    ]
    result = compute_quantiles(
        table(spark, "k int, x double", *rows, (None, 1.0), (0, None)),
        "x",
        probabilities,
        ["k"],
    )
    assert_rows(
        result,
        [
            (size, size, x.mean(), *np.quantile(x, list(probabilities.values())))
            for size, x in groups.items()
        ],
    )


def test_remove_outliers_keeps_values_on_iqr_bounds_and_reports_removals(spark):
    kept_values = [-1.0, *[2.0, 4.0] * 5, 7.0, None, math.nan]
    removal = outliers.remove_outliers(
        table(spark, "x double", *kept_values, 7.5, math.inf), "x"
    )
    assert_rows(removal.kept, zip(kept_values))
    expected_counts = [
        ("value", 7.5, 1),
        ("value", math.inf, 1),
        ("removed", None, 2),
        ("remaining", None, 14),
    ]
    assert_rows(removal.report(), [(*row, row[2] / 16) for row in expected_counts])


def test_no_outliers_without_finite_values(spark):
    df = table(spark, "x double", math.inf, None)
    assert outliers.remove_outliers(df, "x").kept.count() == 2
    assert outliers.find_outliers(df, "x").count() == 0


def test_histogram_assigns_edge_values_to_upper_bin(spark):
    result = distributions.histogram(spark.range(50), "id", n_bins=49)
    assert_rows(result, [(i + 1, i, i + 1, 2 if i == 48 else 1) for i in range(49)])


def test_histogram_handles_single_value_and_all_nan_input(spark):
    df = table(spark, "k int, x double", (1, 3.0), (2, math.nan))
    assert_rows(
        distributions.histogram(df, "x", ["k"], 2),
        [(1, 1, 2.5, 3.0, 0), (1, 2, 3.0, 3.5, 1)],
    )
    assert_rows(distributions.histogram(df.where("k = 2"), "x"), [])


def test_box_plot_whiskers_never_end_inside_the_box(spark):
    df = table(spark, "k int, x int", (1, 0), (1, 0), (1, 0), (1, 100))
    assert_rows(
        distributions.box_plot_stats(df, "x", ["k"]),
        [(1, 4, 0.0, 0.0, 25.0, 0.0, 25.0, 1)],
    )


def test_correlations_use_pairwise_complete_rows_and_are_stable_under_large_offsets(
    spark,
):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"a": np.sort(rng.integers(0, 50, 600)).astype(float), "flat": 0.1}
    )
    pdf["b"] = (pdf.a + rng.integers(0, 30, 600)).mask(rng.random(600) < 0.3)
    pdf["late"] = (-pdf.b).mask(pdf.index < 400)
    pdf["step"] = np.where(pdf.index < 400, 0.3, 0.7)
    r = pdf.corr().replace(np.nan, None)
    n = pdf.notna().astype(int).T @ pdf.notna()
    df = spark.createDataFrame(
        pdf.assign(a=pdf.a + 1e6, b=pdf.b.fillna(math.inf))
    ).repartitionByRange(5, "a")
    with session_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "37"):
        result = correlation.pairwise_correlations(df, df.columns)
        assert_rows(
            result, [(a, b, n[a][b], r[a][b]) for a, b in combinations(df.columns, 2)]
        )


def test_pruning_ignores_correlations_with_dropped_features(spark):
    df = spark.range(400).selectExpr(
        "id % 20 AS a", "id % 20 + id div 20 AS both", "id div 20 AS b", "-a AS mirror"
    )
    result = correlation.prune_correlated_features(df, df.columns)
    expected = [
        ("a", True, None, None),
        ("both", False, "a", 0.5**0.5),
        ("b", True, None, None),
        ("mirror", False, "a", -1),
    ]
    assert_rows(result, expected)
    assert_rows(correlation.find_correlated_pairs(df, ["a", "b", "mirror"]), [])
