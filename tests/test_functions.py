"""Edge-case tests for column expressions."""

import math
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from caseload.functions import display, numbers, sql, text
from tests.support.rows import assert_rows, table, values

INF, NAN = math.inf, math.nan


def test_quotients_are_rounded_exactly(spark):
    pairs = [
        (a, b)
        for a in (1, 5, 15, 25, 199, 995, 1005, 10**14 + 1)
        for b in (1, 2, 8, 10, 200, 1000, 32 * 10**5)
    ]
    a, b = F.col("a"), F.col("b")
    result = table(spark, "a long, b long", *pairs).select(
        a,
        b,
        numbers.divide_half_even(a, b),
        display.round_ratio_two_digits(a, b),
        display.format_ratio_percent(-a, b),
    )
    percentages = {
        (a, b): (Decimal(100 * a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for a, b in pairs
    }
    divide_two_digits = Context(2, ROUND_HALF_UP).divide
    expected = [
        (
            a,
            b,
            round(Fraction(a, b)),
            float(divide_two_digits(a, b)),
            f"-{percentages[a, b]}%",
        )
        for a, b in pairs
    ]
    assert_rows(result, expected)


def test_only_values_below_threshold_are_red(spark):
    colours = values(
        table(spark, "x double", 0.5, 1.0, None),
        display.threshold_colour(F.col("x"), 1),
    )
    assert colours == ["color: red", "color: black", "color: black"]


def test_sql_string_literals_round_trip_special_characters(spark):
    texts = [
        "",
        "it's",
        '"',
        "\\",
        "\\u0041",
        "${env:HOME}",
        "a\nb -- c",
        "😀é%_",
        "') OR true --",
    ]
    assert values(spark.range(1), F.expr(sql.string_array(texts))) == [texts]
