"""Helpers to find, drop, rename and reorder columns. They only read the schema and never trigger a Spark job."""

from collections import Counter
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from caseload.functions import sql
from caseload.operators.staging import create_small_df

Affixes = str | tuple[str, ...]


def find_columns(
    df: DataFrame,
    *,
    prefix: Affixes = "",
    suffix: Affixes = "",
    contains: str = "",
    match_case: bool = False,
) -> list[str]:
    """Return the column names matching all filters, in schema order. ``match_case`` applies only to ``contains``."""
    normalize_case = str if match_case else str.casefold
    return [
        name
        for name in df.columns
        if name.startswith(prefix)
        and name.endswith(suffix)
        and normalize_case(contains) in normalize_case(name)
    ]


def columns_by_prefixes(df: DataFrame, prefixes: Iterable[str]) -> list[str]:
    """Return the distinct column names that start with any of the prefixes, in prefix order."""
    return list(
        dict.fromkeys(
            name for prefix in prefixes for name in find_columns(df, prefix=prefix)
        )
    )


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns."""
    return _get_columns_of_type(df, NumericType)


def get_float_columns(df: DataFrame) -> list[str]:
    """Return the names of the float and double columns, which can contain NaN."""
    return _get_columns_of_type(df, FloatType, DoubleType)


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return _get_columns_of_type(df, StringType)


def get_date_columns(df: DataFrame) -> list[str]:
    """Return the names of the date and timestamp columns."""
    return _get_columns_of_type(df, DateType, TimestampType, TimestampNTZType)


def get_columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return all column names except the given ones, in schema order."""
    excluded = set(names)
    return [name for name in df.columns if name not in excluded]


def find_duplicate_names(names: Iterable[str]) -> list[str]:
    """Return the names that occur more than once, compared case-insensitively as in Spark."""
    name_list = list(names)
    counts = Counter(name.lower() for name in name_list)
    return sorted({name for name in name_list if counts[name.lower()] > 1})


def require_distinct_names(names: Iterable[str]) -> None:
    """Raise ``ValueError`` if the column names contain duplicates, which would make references ambiguous."""
    if duplicates := find_duplicate_names(names):
        raise ValueError(f"Column names would occur twice: {duplicates}")


def disambiguate_names(names: Sequence[str]) -> list[str]:
    """Make names unique by appending the first available suffix (``_2``, ``_3``, ...) to each later duplicate."""
    reserved = {name.lower() for name in names}
    seen = set()
    unique_names = []
    for name in names:
        if name.lower() in seen:
            name = next(
                f"{name}_{n}"
                for n in range(2, len(names) + 2)
                if f"{name}_{n}".lower() not in reserved
            )
        reserved.add(name.lower())
        seen.add(name.lower())
        unique_names.append(name)
    return unique_names


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise ``KeyError`` if any of the columns is missing from the DataFrame."""
    if missing := sorted(set(names) - set(df.columns)):
        raise KeyError(f"Unknown columns: {missing}")


def keep_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the given columns in order, ignoring duplicate names."""
    return df.selectExpr(*map(sql.quoted, dict.fromkeys(names)))


def drop_columns(
    df: DataFrame, names: Sequence[str], ignore_unknown: bool = False
) -> DataFrame:
    """Drop columns. Unlike ``DataFrame.drop``, an unknown name raises an error unless ``ignore_unknown`` is set."""
    if not ignore_unknown:
        require_columns(df, names)
    return keep_columns(df, get_columns_except(df, names))


def drop_matching(
    df: DataFrame, *, prefix: Affixes = "", suffix: Affixes = ""
) -> DataFrame:
    """Drop the columns that match both the prefix and the suffix."""
    return drop_columns(df, find_columns(df, prefix=prefix, suffix=suffix))


def rename_columns(
    df: DataFrame, rename_fn: Callable[[str], str], prefix: Affixes = ""
) -> DataFrame:
    """Apply ``rename_fn`` to the column names that start with ``prefix``. Duplicate results raise an error."""
    names = [
        rename_fn(name) if name.startswith(prefix) else name for name in df.columns
    ]
    require_distinct_names(names)
    return df.toDF(*names)


def rename_column(df: DataFrame, old: str, new: str) -> DataFrame:
    """Rename a column. This is a no-op if the column does not exist."""
    return rename_columns(df, lambda name: new if name == old else name)


def replace_in_names(df: DataFrame, old: str, new: str) -> DataFrame:
    """Replace a substring in all column names."""
    return rename_columns(df, lambda name: name.replace(old, new))


def prefix_to_suffix(df: DataFrame, prefix: str, suffix: str) -> DataFrame:
    """Replace a column name prefix with a suffix: with ``num_`` and ``_num``, ``num_age`` becomes ``age_num``."""
    return rename_columns(df, lambda name: name.removeprefix(prefix) + suffix, prefix)


def add_suffix(df: DataFrame, suffix: str, where_prefix: Affixes = "") -> DataFrame:
    """Append a suffix to the column names that start with ``where_prefix`` (all columns by default)."""
    return rename_columns(df, lambda name: name + suffix, where_prefix)


def add_prefix(df: DataFrame, prefix: str, where_prefix: Affixes = "") -> DataFrame:
    """Prepend a prefix to the column names that start with ``where_prefix`` (all columns by default)."""
    return rename_columns(df, lambda name: prefix + name, where_prefix)


def sort_columns(df: DataFrame) -> DataFrame:
    """Sort the columns by name."""
    return keep_columns(df, sorted(df.columns))


def move_column_to(df: DataFrame, name: str, position: int) -> DataFrame:
    """Move a column to the given zero-based position."""
    require_columns(df, [name])
    other_columns = get_columns_except(df, [name])
    return keep_columns(
        df, [*other_columns[:position], name, *other_columns[position:]]
    )


def move_first(df: DataFrame, name: str) -> DataFrame:
    """Move a column to the first position."""
    return move_column_to(df, name, 0)


def move_last(df: DataFrame, name: str) -> DataFrame:
    """Move a column to the last position."""
    return move_column_to(df, name, len(df.columns))


def move_column_before(df: DataFrame, name: str, anchor: str) -> DataFrame:
    """Move a column immediately before ``anchor``."""
    return move_column_to(df, name, get_columns_except(df, [name]).index(anchor))


def move_after(df: DataFrame, name: str, anchor: str) -> DataFrame:
    """Move a column immediately after ``anchor``."""
    return move_column_to(df, name, get_columns_except(df, [name]).index(anchor) + 1)


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its 1-based ``column_no``, ``column_name`` and ``column_type``."""
    rows = [
        (position, name, dtype) for position, (name, dtype) in enumerate(df.dtypes, 1)
    ]
    return create_small_df(
        df.sparkSession, rows, "column_no int, column_name string, column_type string"
    )


def compare_schemas(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return one row per column in either schema, with the side it appears on, its types and whether they match."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    rows = [
        (name, left_types.get(name), right_types.get(name))
        for name in left_types | right_types
    ]
    left_type = F.col("left_type")
    right_type = F.col("right_type")
    return create_small_df(
        left.sparkSession,
        rows,
        "column_name string, left_type string, right_type string",
    ).select(
        "column_name",
        F.when(left_type.isNull(), "right")
        .when(right_type.isNull(), "left")
        .otherwise("both")
        .alias("presence"),
        left_type,
        right_type,
        (left_type == right_type).alias("same_type"),
    )


def _get_columns_of_type(df: DataFrame, *data_types: type[DataType]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_types)]
