"""Number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions.numbers import integer_divide, divide_half_up

_WIDE_INTEGER_TYPE = "decimal(24,0)"
_LONG_DIGITS = 19


def format_percent(fraction: Column, decimal_places: int = 2) -> Column:
    """Format ``0.1234`` as ``12.34%``, rounding the decimal representation half away from zero."""
    return F.when(
        fraction.isNotNull(),
        F.format_string(f"%.{decimal_places}f%%", fraction.cast("double") * 100),
    )


def round_significant(number: Column, digits: int = 2) -> Column:
    """Round a number to the given number of significant digits."""
    return F.format_string(f"%.{digits - 1}e", number.cast("double")).try_cast("double")


def format_ratio_percent(dividend: Column, divisor: Column) -> Column:
    """Format the ratio of an integer to a positive integer as a percentage with two decimals, such as ``-3.13%``.

    The exact quotient is rounded half away from zero. A negative ratio keeps its sign even if it rounds to zero.
    """
    basis_points = divide_half_up(
        F.abs(dividend).cast(_WIDE_INTEGER_TYPE) * 10_000, divisor
    )
    return F.concat(
        F.when(dividend < 0, "-").otherwise(""),
        integer_divide(basis_points, 100).cast("string"),
        F.lit("."),
        F.lpad((basis_points % 100).cast("string"), 2, "0"),
        F.lit("%"),
    )


def round_ratio_two_digits(dividend: Column, divisor: Column) -> Column:
    """Round the exact quotient of two positive integers to two significant digits, half away from zero."""
    dividend_str = dividend.cast("string")
    divisor_str = divisor.cast("string")
    # Right-padding both numbers to the same length puts their quotient between 0.1 and 10.
    padded_dividend, padded_divisor = (
        F.rpad(text, _LONG_DIGITS, "0").cast(_WIDE_INTEGER_TYPE)
        for text in (dividend_str, divisor_str)
    )
    is_below_one = padded_dividend < padded_divisor
    mantissa = divide_half_up(
        padded_dividend * F.when(is_below_one, 100).otherwise(10), padded_divisor
    )
    exponent = (
        F.length(dividend_str)
        - F.length(divisor_str)
        - F.when(is_below_one, 2).otherwise(1)
    )
    return F.concat(mantissa.cast("string"), F.lit("E"), exponent.cast("string")).cast(
        "double"
    )


def threshold_colour(number: Column, threshold: Column | float = 0) -> Column:
    """Return a CSS colour style: red below the threshold (0 for changes, 1 for ratios), otherwise black."""
    return F.when(number < threshold, "color: red").otherwise("color: black")
