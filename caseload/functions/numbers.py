"""Numeric parsing, rounding and logarithms that never raise, regardless of the session's ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

NUMBER_PATTERN = r"\A *+[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)? *+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_LOG_FUNCTIONS = {math.e: F.ln, 2: F.log2, 10: F.log10}


def is_number(text: Column) -> Column:
    """Check whether a string is a decimal number, with optional sign, exponent and surrounding spaces.

    This is stricter than a cast, which also accepts ``nan``, ``inf`` and ``1d``.
    """
    return text.rlike(NUMBER_PATTERN)


def to_number(text: Column) -> Column:
    """Parse a string as a double, returning null if it is not numeric."""
    return F.when(is_number(text), text.try_cast("double"))


def to_integer(text: Column) -> Column:
    """Parse optionally signed digits as a bigint, returning null for invalid input or overflow."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(number), number)


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. NaN fails the comparison because Spark orders it above infinity."""
    return F.abs(number.cast("double")) < math.inf


def finite_or_null(number: Column) -> Column:
    """Cast a number to double, returning null if it is not finite."""
    return F.when(is_finite(number), number.cast("double"))


def logarithm(number: Column, base: float = math.e) -> Column:
    """Compute the logarithm to base e, 2 or 10, returning negative infinity for 0 and NaN for negative numbers."""
    return (
        F.when(number == 0, -math.inf)
        .when(number < 0, math.nan)
        .otherwise(_LOG_FUNCTIONS[base](number))
    )


def round_to_multiple(number: Column, step: int = 5) -> Column:
    """Round half to even to the nearest multiple of ``step``, returning null if the result does not fit a bigint.

    Only the remainder is rounded as a double, so large numbers lose no precision.
    """
    integer_part = finite_or_null(number).try_cast("bigint")
    rounded_remainder = F.rint(number % (2 * step) / step).try_cast("bigint") * step
    return F.try_add(integer_part - integer_part % (2 * step), rounded_remainder)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without floating-point precision loss, returning null if the divisor is 0."""
    return F.call_function("div", dividend, F.nullifzero(F.lit(divisor)))


def divide_half_up(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative integers, rounding the exact quotient half up."""
    return integer_divide(2 * dividend + divisor, 2 * divisor)


def divide_half_even(dividend: Column, divisor: Column) -> Column:
    """Divide two non-negative integers, rounding the exact quotient half to even."""
    rounded_up_to_odd = F.try_mod(2 * dividend, 4 * divisor) == divisor
    return divide_half_up(dividend, divisor) - rounded_up_to_odd.cast("int")
