"""Tests for lookup joins, outer joins and set operations."""

import pytest
from pyspark.sql import functions as F

from caseload.operators import joins, sets
from caseload.operators.staging import collect_at_most, stage
from caseload.session import session_setting
from tests.support.rows import (
    assert_rows,
    count_size_estimate_digits,
    get_executed_plan,
    table,
)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, how, either_size):
    df = spark.range(9000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 2 WHEN 1 THEN id END AS k", "id"
    )
    lookup_df = spark.range(0, 9000, 2).selectExpr("id AS k", "string(id) AS label")
    assert_rows(
        joins.lookup_join(df, lookup_df, ["k"], how),
        df.join(lookup_df, "k", how).collect(),
    )


def test_large_lookup_join_scans_input_once_and_splits_skewed_key(spark, as_if_large):
    df = spark.range(60_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, id, 2) AS k", "id"
    )
    joined = joins.lookup_join(
        df, spark.range(9000).selectExpr("id AS k", "id AS label"), ["k"]
    )
    with (
        session_setting(
            spark, "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "32k"
        ),
        session_setting(
            spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k"
        ),
    ):
        assert len(joined.collect()) == 60_000
    final_plan = get_executed_plan(joined).partition("Initial Plan")[0]
    assert final_plan.count("Range (") == 1 and "skew=true" in final_plan


def test_size_is_measured_in_bytes_not_rows(spark):
    long_strings_df = spark.range(40).select(
        F.struct(F.array(F.repeat(F.lit("x"), 2**20))).alias("nested")
    )
    assert not stage(long_strings_df).is_small and stage(spark.range(40_000)).is_small


def test_iterative_lookup_joins_preserve_rows_and_stats_with_bounded_size_estimate(
    spark, either_size
):
    edges = stage(spark.range(100).selectExpr("id", "(id + 1) % 100 AS next"))
    for _ in range(9):
        next_edges = edges.narrowed(lambda df: df.toDF("next", "after"))
        edges = stage(
            joins.lookup_join(edges.frame, next_edges, ["next"]).selectExpr(
                "id", "after AS next"
            )
        )
        assert count_size_estimate_digits(edges.frame) < 100 and (
            edges.n_rows,
            edges.n_bytes,
        ) == (100, 1600)
    assert_rows(edges.frame, [(start, (start + 2**9) % 100) for start in range(100)])


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="More than 2 ids"):
        collect_at_most(spark.range(3), 2, "ids")


def test_unknown_codes_pass_through(spark):
    lookup_df = table(spark, "code string, label string", ("a", "b"), ("b", "c"))
    result = joins.translate(
        table(spark, "x string", "a", "A", None), "x", lookup_df, "y", "found"
    )
    assert_rows(result, [("a", "b", True), ("A", "A", False), (None, None, False)])


def test_translate_code_list_preserves_order_and_duplicates(spark, either_size):
    df = table(
        spark,
        "id int, codes array<int>",
        (1, [2, 1, 2, 9, None, 3]),
        (2, []),
        (3, None),
    )
    lookup_df = table(spark, "code int, label string", (1, "a"), (2, "b"), (3, None))
    result = joins.translate_code_list(
        df, "id", "codes", lookup_df, "labels", "unknown"
    )
    assert_rows(
        result, [(1, ["b", "a", "b", None, None, None], 2), (2, [], 0), (3, None, 0)]
    )


def test_outer_join_indicator_depends_on_key_match_not_values(spark):
    left = table(spark, "k int, a int", (1, None), (2, None))
    right = table(spark, "k int, b int", (2, None), (3, 7))
    expected = [(1, "left", None, None), (2, "both", None, None), (3, "right", None, 7)]
    assert_rows(joins.outer_join_with_indicator(left, right, ["k"]), expected)
    with pytest.raises(ValueError, match="both sides"):
        joins.outer_join_with_indicator(left, left, ["k"])


def test_except_and_intersect_distinct_values(spark):
    first = table(spark, "x int", 1, 1, 2, None)
    second = table(spark, "x int", 2, 2, 3, None)
    assert_rows(sets.except_distinct_values(first, second, "x"), [(1,)])
    assert_rows(sets.intersect_distinct_values(first, second, "x"), [(2,), (None,)])


def test_period_overlap_skips_periods_without_predecessor(spark):
    visits = table(
        spark,
        "who string, year int",
        ("a", 1),
        ("b", 1),
        ("b", 2),
        ("b", 2),
        ("c", 2),
        ("a", 2**31 - 1),
    )
    assert_rows(
        sets.compute_period_overlap(visits, "who", "year"),
        [(2, "a", "left"), (2, "b", "stayed"), (2, "c", "came")],
    )
