"""Test finding, renaming and reordering columns, and reshaping DataFrames."""

import pytest
from pyspark.sql import functions as F

from caseload.operators import cleaning, columns, reshape
from tests.support.rows import assert_rows, table


@pytest.fixture(scope="module")
def abc(spark):
    return table(spark, "a int, b double, c string", (1, 0.5, "x"))


def test_moves_column_next_to_anchor_from_either_side(abc):
    assert columns.move_after(abc, "a", "b").columns == ["b", "a", "c"]
    assert columns.move_after(abc, "c", "a").columns == ["a", "c", "b"]
    assert columns.move_column_before(abc, "a", "c").columns == ["b", "a", "c"]
    assert columns.move_column_before(abc, "c", "a").columns == ["c", "a", "b"]
    assert columns.move_last(abc, "a").columns == ["b", "c", "a"]


def test_dropping_unknown_column_raises_unless_ignored(abc):
    with pytest.raises(KeyError, match="zz"):
        columns.drop_columns(abc, ["a", "zz"])
    assert columns.drop_columns(abc, ["a", "zz"], ignore_unknown=True).columns == [
        "b",
        "c",
    ]


def test_rename_rejects_duplicate_column_names(abc):
    with pytest.raises(ValueError, match="twice"):
        columns.rename_column(abc, "a", "B")
    assert columns.rename_column(abc, "zz", "y").columns == abc.columns


def test_pattern_matching_returns_original_column_names(spark):
    df = table(spark, "cat_Sex string, `cat.x_n` date, num_n int")
    assert columns.find_columns(df, contains="SEX") == ["cat_Sex"]
    assert columns.find_columns(df, contains="SEX", match_case=True) == []
    assert (
        columns.find_columns(df, prefix="cat", suffix="_n")
        == columns.get_date_columns(df)
        == ["cat.x_n"]
    )
    assert columns.drop_matching(df, prefix="num").columns == ["cat_Sex", "cat.x_n"]


def test_headers_are_translated_and_sanitized(spark, abc):
    dictionary_df = table(
        spark, "code string, label string", ("A", "Âge (ans)"), ("b", "no")
    )
    translated_df = cleaning.translate_headers(abc, dictionary_df)
    assert translated_df.columns == ["Âge (ans)", "B", "C"]
    assert cleaning.sanitize_names(translated_df).columns == ["AGE", "B", "C"]


def test_only_numeric_columns_are_formatted_as_percent(abc):
    assert_rows(cleaning.format_as_percent(abc), [("100.00%", "50.00%", "x")])


def test_explode_fills_nulls_only_in_array_columns(spark):
    rows = [
        (1, None, [1, None], ["a", None]),
        (2, None, [], None),
        (3, "n", [1], ["a", "b"]),
    ]
    df = table(spark, "id int, note string, a array<int>, b array<string>", *rows)
    result = reshape.explode_parallel_arrays(df, ["a", "b"])
    assert_rows(
        result.rows,
        [(1, None, 1, 1, "a"), (1, None, 2, None, ""), (2, None, 0, None, "")],
    )
    assert_rows(result.uneven, rows[2:])


def test_pivot_leaves_missing_pairs_null(spark):
    pairs_df = table(spark, "k int, v string", (1, "y"), (1, "x"), (1, "x"), (2, "y"))
    assert_rows(
        reshape.pivot(pairs_df, ["k"], "v", F.count(F.lit(1))),
        [(1, 2, 1), (2, None, 1)],
    )


def test_unpivot_without_value_columns_returns_no_rows(abc):
    assert_rows(reshape.unpivot_columns(abc, ["a"], []), [])
