"""Tests for column profiling and frequency tables."""

import math

from caseload.operators import frequency, profile
from tests.support.rows import assert_rows, table


def test_nan_is_missing_but_empty_string_is_not(spark):
    df = table(
        spark, "x double, `t.1` string, n int", (math.nan, "", None), (-1.0, "a", None)
    )
    expected = [
        ("n", 2, 0, True, True, False, 1),
        ("x", 1, 1, True, False, True, 2),
        ("t.1", 0, 2, False, False, None, 3),
    ]
    assert_rows(profile.profile_completeness(df), expected)


def test_column_with_one_non_numeric_value_is_inferred_as_text(spark):
    rows = [("1e1", "1", None, True), (None, "nan", None, True)]
    df = table(spark, "good string, bad string, none string, flag boolean", *rows)
    expected = [
        ("good", "numeric_text", 0),
        ("bad", "text", 1),
        ("none", "numeric_text", 0),
        ("flag", "other", None),
    ]
    assert_rows(profile.infer_column_kinds(df), expected)


def test_values_are_counted_only_in_columns_of_matching_type(spark):
    df = table(spark, "t string, n int", ("-1", -1), ("x", -1), ("X", None))
    assert_rows(
        profile.count_value_occurrences(df, ["x", -1]), [("t", "x", 1), ("n", "-1", 2)]
    )
    assert_rows(profile.count_value_occurrences(df.select("t"), [-1]), [])


def test_proportions_round_half_even_and_cumulative_can_exceed_one(spark):
    df = table(spark, "x double", 1.0, *[2.0] * 3, *[3.0] * 4, None, math.nan)
    expected = [
        (1, "value", 1.0, 1, 0.12, 0.12),
        (2, "value", 2.0, 3, 0.38, 0.5),
        (3, "value", 3.0, 4, 0.5, 1.0),
        (4, "null", None, 2, 0.25, 1.25),
        (5, "total", None, 8, 1.0, None),
    ]
    assert_rows(frequency.frequency_table(df, ["x"]), expected)


def test_frequency_table_has_total_row_for_empty_or_all_null_input(spark):
    assert_rows(
        frequency.frequency_table(table(spark, "x int"), ["x"]),
        [(1, "total", None, 0, None, None)],
    )
    expected_all_null = [
        (1, "null", None, 1, None, None),
        (2, "total", None, 0, None, None),
    ]
    assert_rows(
        frequency.frequency_table(table(spark, "x int", None), ["x"]), expected_all_null
    )


def test_high_cardinality_values_are_not_truncated(spark, as_if_large):
    df = spark.range(1000).selectExpr("nullif(id % 600, 599) AS x")
    assert_rows(
        frequency.distinct_values(df, ["x"], null_as=None),
        [("x", x, x + 1) for x in range(599)],
    )
    assert_rows(
        frequency.most_frequent(df, "x"),
        [(x + 1, x, 2 if x < 400 else 1) for x in range(599)],
    )


def test_answer_counts_includes_only_columns_with_an_exact_match(spark):
    df = table(
        spark, "a string, b string", ("Oui", "oui"), (" oui (sûr)", "non"), (None, None)
    )
    assert_rows(
        frequency.answer_counts(df, ["a", "b"], ["Oui", "Non"]), [("a", 2, None)]
    )


def test_distinct_counts_include_null_and_are_zero_for_empty_table(spark):
    df = table(spark, "a string, b string", ("", None), (None, None))
    assert_rows(frequency.distinct_counts(df, df.columns), [("a", 2), ("b", 1)])
    assert_rows(
        frequency.distinct_counts(df.limit(0), df.columns), [("a", 0), ("b", 0)]
    )


def test_rows_with_null_period_count_only_toward_overall_total(spark):
    df = table(spark, "year int, t string", (1, ""), (1, None), (None, "x"))
    expected = [
        ("year", "1", 2, 1),
        ("t", "1", 2, 2),
        ("year", "all", 3, 2),
        ("t", "all", 3, 3),
    ]
    assert_rows(profile.approx_distinct_counts(df, "year"), expected)
    assert_rows(
        profile.approx_distinct_counts(df.limit(0), "year"),
        [("year", "all", 0, 0), ("t", "all", 0, 0)],
    )
