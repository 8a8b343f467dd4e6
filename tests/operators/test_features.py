"""Tests for filtering, scaling, binning, encoding and feature engineering."""

import math

import pytest

from caseload.operators import encoding, features, filters, scaling
from caseload.operators.binning import Bins, add_bins
from caseload.operators.model_input import build_model_input
from tests.support.rows import assert_rows, table


def test_remove_values_keeps_nulls(spark):
    removal = filters.remove_values(
        table(spark, "x string", "a", "a", "A", None), "x", ["a"]
    )
    assert_rows(removal.kept, [("A",), (None,)])
    assert_rows(removal.removed, [("a",), ("a",)])
    assert_rows(
        removal.report(),
        [
            ("value", "a", 2, 0.5),
            ("removed", None, 2, 0.5),
            ("remaining", None, 2, 0.5),
        ],
    )


def test_drop_constant_flags_keeps_flag_with_single_null_in_wide_table(spark):
    expressions = ["0", "1", "id % 2", "nullif(id div 9, 1)", "2"]
    df = spark.range(10).selectExpr(
        *[f"{expressions[i % 5]} AS c{i}" for i in range(100)]
    )
    assert filters.drop_constant_flags(df, df.columns).columns == [
        f"c{i}" for i in range(100) if i % 5 > 1
    ]


def test_constant_columns_scale_to_zero(spark):
    df = table(
        spark,
        "k int, flat int, x int",
        (1, 7, -(2**31)),
        (1, None, 2**31 - 1),
        (2, 7, None),
        (2, 7, 2**31 - 1),
    )
    assert_rows(
        scaling.min_max_scale(df, ["flat", "x"]),
        [(1, 0, 0), (1, None, 1), (2, 0, None), (2, 0, 1)],
    )
    assert_rows(
        scaling.min_max_scale(df, ["x"], ["k"]),
        [(1, 7, 0), (1, None, 1), (2, 7, None), (2, 7, 0)],
    )


def test_imputes_sentinel_values_but_not_missing_values(spark):
    df = table(
        spark,
        "x double, y int",
        *[(x, -1) for x in (1.0, 2.0, 6.0, -1.0, math.nan, None)],
    )
    result = scaling.impute_sentinel_values(df, {"x": [-1], "y": [-1]}).select(
        "x_mean", "x_median", "y_mean"
    )
    assert_rows(
        result,
        [
            (1, 1, None),
            (2, 2, None),
            (6, 6, None),
            (3, 2, None),
            (None,) * 3,
            (None,) * 3,
        ],
    )


def test_bins_are_closed_on_the_right(spark):
    expected = [
        (-1.0, None, None),
        (-0.5, "0 - 4", 1),
        (4.0, "0 - 4", 1),
        (4.5, "5 - 9", 2),
        (9.5, None, None),
    ]
    df = table(spark, "x double", *[row[0] for row in expected])
    assert_rows(
        add_bins(df, "x", Bins(0, 10, 5, open_above=False), "label", "no"), expected
    )
    assert Bins(15, 25, 5, open_below=True).labels == [
        "< 15",
        "15 - 19",
        "20 - 24",
        ">= 25",
    ]
    with pytest.raises(ValueError, match="multiple"):
        Bins(0, 12, 5)


def test_one_hot_maps_spelling_variants_to_same_column(spark):
    df = table(spark, "c string, n int", ("é.", 1), (" E. ", 2), ("it's", 3), (None, 4))
    encoded = encoding.one_hot(df, ["c", "n"], with_null=True).drop("c", "n")
    assert encoded.columns == ["DUM_N", "DUM_C_E.", "DUM_C_IT_S", "DUM_C_NAN"]
    assert_rows(encoded, [(1, 1, 0, 0), (2, 1, 0, 0), (3, 0, 1, 0), (4, 0, 0, 1)])


def test_one_hot_handles_many_spelling_variants_per_column(spark, either_size):
    encoded = encoding.one_hot(
        spark.range(12_000).selectExpr("concat(id % 2, ' (', id, ')') AS c"), ["c"]
    )
    assert_rows(
        encoded.groupBy("DUM_C_0", "DUM_C_1").count(), [(1, 0, 6000), (0, 1, 6000)]
    )


def test_encoding_handles_tables_without_categorical_columns(spark):
    df = table(spark, "id int, y int, n int", (1, 0, 5))
    assert encoding.one_hot(df, ["n"]).columns == ["id", "y", "n", "DUM_N"]
    assert_rows(
        build_model_input(df, "id", "y", {"n": df.n}).model_matrix, [(1, 0, [5.0])]
    )


def test_one_hot_rejects_too_many_categories(spark):
    with pytest.raises(ValueError, match="More than"):
        encoding.one_hot(spark.range(10_001).selectExpr("string(id) AS c"), ["c"])


def test_label_encode_uses_code_point_order(spark, either_size):
    texts = ["", "B", "a", "é", "\uffff", "😀"]
    result = encoding.label_encode(
        table(spark, "x string", *texts, *texts, None), "x", "code"
    )
    assert_rows(
        result, [*[(text, code) for code, text in enumerate(texts)] * 2, (None, None)]
    )


def test_adds_named_polynomial_and_interaction_features(spark):
    df = table(spark, "a int, b int, none int", (2, 3, 0))
    cubic = features.add_named_polynomial_features(df, ["a", "none"], 3)
    assert cubic.first().asDict() == {"b": 3, "A_POW2": 4, "A_POW3": 8}
    crossed = features.add_named_polynomial_features(
        df, ["a", "b"], interaction_only=True, keep_inputs=True, rename=str.lower
    )
    assert crossed.first().asDict() == {"a": 2, "b": 3, "none": 0, "a_b": 6}


def test_powers_and_logarithms_skip_string_columns(spark):
    df = table(spark, "n int, t string", (100, "100"))
    assert features.add_powers(df, df.columns, 3).columns == ["n", "t", "n_pwr_3"]
    assert features.add_logarithms(df, df.columns).columns == [
        "n",
        "t",
        "n_log",
        "n_log2",
        "n_log10",
    ]


def test_merge_flags_can_reuse_input_column_name(spark):
    merged = features.merge_flags(
        table(spark, "a int, b int", (None, None), (0, 1), (2, 0)), ["a", "b"], "a"
    )
    assert merged.columns == ["a"]
    assert_rows(merged, [(0,), (1,), (0,)])


def test_merge_inverse_pair_verifies_columns_are_inverse(spark):
    df = spark.range(6).selectExpr(
        "id % 2 AS a", "1 - id % 2 AS mirror", "id % 2 AS twin"
    )
    assert features.merge_inverse_pair(
        df, "a", "mirror", "one", verify=True
    ).columns == ["one", "twin"]
    with pytest.raises(ValueError, match="not inversely"):
        features.merge_inverse_pair(df, "a", "twin", verify=True)


def test_column_differing_only_in_last_row_is_not_constant(spark):
    df = spark.range(5000, numPartitions=2).selectExpr(
        "id div 4999 AS late", "0 AS never"
    )
    assert filters.find_constant_columns(df, df.columns) == ["never"]


def test_model_input_reports_do_not_rescan_source_files(spark, tmp_path):
    rows = [
        (1, "yes", "a", -1.0),
        (2, "n/a", "b", float("nan")),
        (3, "n/a", "a", 2.0),
        (4, None, None, None),
    ]
    table(spark, "id int, y string, kind string, n double", *rows).write.parquet(
        f"{tmp_path}/forms"
    )
    df = spark.read.parquet(f"{tmp_path}/forms")
    model_input = build_model_input(df, "id", "y", {"n": df.n}, ["kind"], ["n/a"])
    assert [
        name
        for name, output_df in model_input._asdict().items()
        if output_df.inputFiles()
    ] == ["model_matrix"]
    assert_rows(
        model_input.feature_names.select("feature_no", "feature"),
        [(1, "n"), (2, "kind=a"), (3, "kind=b")],
    )
    missing_df = model_input.missing_values.select(
        "column_name", "n_missing", "has_negative"
    )
    assert_rows(
        missing_df,
        [("id", 0, False), ("y", 1, None), ("kind", 1, None), ("n", 2, True)],
    )
    expected_removed = [
        ("value", "n/a", 2, 0.5),
        ("removed", None, 2, 0.5),
        ("remaining", None, 2, 0.5),
    ]
    assert_rows(model_input.removed_targets, expected_removed)
