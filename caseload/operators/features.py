"""Derived model features: powers, logarithms, polynomial terms and merged flags.

Terms are computed as doubles so that large products don't overflow. A term is null if any of its factors is null.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence
from itertools import combinations, combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.functions.basics import any_of, null_as_false, named
from caseload.functions.numbers import logarithm
from caseload.functions.sql import quoted
from caseload.operators.cleaning import sanitize_texts
from caseload.operators.columns import (
    drop_columns,
    keep_columns,
    get_numeric_columns,
    rename_column,
    require_distinct_names,
)
from caseload.operators.correlation import pairwise_correlations
from caseload.operators.expressions import with_expressions
from caseload.operators.filters import drop_constant_flags

_LOGARITHM_BASES = {"log": math.e, "log2": 2, "log10": 10}

Monomial = tuple[str, ...]


def add_powers(df: DataFrame, columns: Sequence[str], power: float) -> DataFrame:
    """Add ``NAME_pwr_POWER`` for each numeric column in ``columns``."""
    return df.withColumns(
        {
            f"{name}_pwr_{power}": F.pow(named(name), power)
            for name in _filter_numeric_columns(df, columns)
        }
    )


def add_logarithms(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``NAME_log``, ``NAME_log2`` and ``NAME_log10`` for each numeric column in ``columns``."""
    return df.withColumns(
        {
            f"{name}_{suffix}": logarithm(named(name), base)
            for name in _filter_numeric_columns(df, columns)
            for suffix, base in _LOGARITHM_BASES.items()
        }
    )


def monomials(
    columns: Sequence[str], degrees: range, interaction_only: bool = False
) -> list[Monomial]:
    """Return all monomials of the given degrees as tuples of factors; ``interaction_only`` excludes powers."""
    combine = combinations if interaction_only else combinations_with_replacement
    return [factors for degree in degrees for factors in combine(columns, degree)]


def add_numbered_polynomial_features(
    df: DataFrame, columns: Sequence[str], degree: int = 2, prefix: str = "num_"
) -> DataFrame:
    """Replace the columns with all their monomials up to ``degree``, numbered from 0 for the constant term."""
    terms = [
        (f"{prefix}{i}", factors)
        for i, factors in enumerate(monomials(columns, range(degree + 1)))
    ]
    return drop_columns(_add_product_terms(df, terms), columns)


def add_named_polynomial_features(
    df: DataFrame,
    columns: Sequence[str],
    degree: int = 2,
    *,
    interaction_only: bool = False,
    keep_inputs: bool = False,
    rename: Callable[[str], str] = str,
) -> DataFrame:
    """Add polynomial terms of degree 2 and higher, with names such as ``AGE_POW2`` and ``AGE_SEX``.

    Terms that are all 0 or all 1 are dropped. Use ``rename`` to shorten the generated names.
    """
    products = monomials(columns, range(2, degree + 1), interaction_only)
    raw_names = [
        "_".join(
            name if power == 1 else f"{name}_POW{power}"
            for name, power in Counter(factors).items()
        )
        for factors in products
    ]
    names = [rename(name) for name in sanitize_texts(df.sparkSession, raw_names)]
    features_df = drop_constant_flags(
        _add_product_terms(df, list(zip(names, products))), names
    )
    return features_df if keep_inputs else drop_columns(features_df, columns)


def add_pairwise_interactions(
    df: DataFrame, columns: Sequence[str], rename: Callable[[str], str] = str
) -> DataFrame:
    """Add the product of each column pair as ``a_&_b``, then drop inputs and products that are all 0 or all 1."""
    terms = [(rename("_&_".join(pair)), pair) for pair in combinations(columns, 2)]
    return drop_constant_flags(
        _add_product_terms(df, terms), [*columns, *(name for name, _ in terms)]
    )


def merge_flags(
    df: DataFrame, flags: Sequence[str], into: str, keep_inputs: bool = False
) -> DataFrame:
    """Merge related flags into a single flag that is 1 if any of them is 1, and 0 otherwise.

    If ``into`` collides with a retained column, the merged flag is named ``new_NAME``.
    """
    retained_columns = [name for name in df.columns if keep_inputs or name not in flags]
    output_column = f"new_{into}" if into in retained_columns else into
    require_distinct_names([*retained_columns, output_column])
    merged_flag = null_as_false(any_of(named(flag) == 1 for flag in flags)).cast("int")
    return keep_columns(
        df.withColumn(output_column, merged_flag), [*retained_columns, output_column]
    )


def merge_inverse_pair(
    df: DataFrame, keep: str, drop: str, into: str | None = None, verify: bool = False
) -> DataFrame:
    """Drop one of two inversely correlated columns and optionally rename the other.

    With ``verify``, first scan the data and raise ``ValueError`` unless their correlation is negative.
    """
    if verify and pairwise_correlations(df, [keep, drop]).filter("r < 0").isEmpty():
        raise ValueError(f"{keep} and {drop} are not inversely correlated.")
    return rename_column(drop_columns(df, [drop]), keep, into or keep)


def _filter_numeric_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    numeric_columns = set(get_numeric_columns(df))
    return [name for name in columns if name in numeric_columns]


def _add_product_terms(
    df: DataFrame, terms: Sequence[tuple[str, Monomial]]
) -> DataFrame:
    require_distinct_names([*df.columns, *(name for name, _ in terms)])
    products = {
        name: " * ".join(f"double({quoted(x)})" for x in factors) or "1D"
        for name, factors in terms
    }
    return with_expressions(df, products)
