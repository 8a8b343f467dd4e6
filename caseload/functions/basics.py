"""Basic helpers shared by the column expressions."""

import operator
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from caseload.functions.sql import quoted


def named(name: str) -> Column:
    """Reference a top-level column by its literal name, escaping special characters."""
    return F.col(quoted(name))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return _reduce_balanced(operator.and_, list(conditions) or [F.lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return _reduce_balanced(operator.or_, list(conditions) or [F.lit(False)])


def all_not_null(column_names: Iterable[str]) -> Column:
    """Return true if all the given columns are non-null."""
    return all_of(named(name).isNotNull() for name in column_names)


def null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false."""
    return F.coalesce(condition, F.lit(False))


def _reduce_balanced(
    combine: Callable[[Column, Column], Column], columns: list[Column]
) -> Column:
    """Reduce columns as a balanced tree, since chaining hundreds of them overflows the analyser's stack."""
    if len(columns) == 1:
        return columns[0]
    middle = len(columns) // 2
    return combine(
        _reduce_balanced(combine, columns[:middle]),
        _reduce_balanced(combine, columns[middle:]),
    )
