"""Text cleaning and formatting applied to multiple columns at once."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseload.functions.basics import named
from caseload.functions.display import format_percent
from caseload.functions.text import replace, sanitize, strip
from caseload.operators.columns import (
    describe_columns,
    get_numeric_columns,
    rename_columns,
    disambiguate_names,
)
from caseload.operators.joins import translate
from caseload.operators.staging import create_small_df


def replace_text(
    df: DataFrame,
    columns: Sequence[str],
    replacements: Sequence[tuple[str, str]],
    regex: bool = False,
) -> DataFrame:
    """Apply the ``(old, new)`` replacements to each column in order, then trim surrounding whitespace."""

    def clean_text(text: Column) -> Column:
        for old, new in replacements:
            text = replace(text, old, new, regex)
        return strip(text)

    return df.withColumns({name: clean_text(named(name)) for name in columns})


def sanitize_values(
    df: DataFrame, columns: Sequence[str], upper: bool = True
) -> DataFrame:
    """Replace the values of string columns with sanitized codes, normalizing spelling variants."""
    return df.withColumns({name: sanitize(named(name), upper) for name in columns})


def sanitize_texts(spark: SparkSession, texts: Sequence[str]) -> list[str]:
    """Sanitize a small list of names or parameters with the same Spark expression that is applied to the data."""
    texts_df = create_small_df(spark, [(text,) for text in texts], "text string")
    sanitized = dict(texts_df.select("text", sanitize(F.col("text"))).collect())
    return [sanitized[text] for text in texts]


def sanitize_names(df: DataFrame, number_repeats: bool = False) -> DataFrame:
    """Sanitize the column names. Duplicates raise an error unless ``number_repeats`` is set to add numeric suffixes."""
    return _apply_column_names(
        df, sanitize_texts(df.sparkSession, df.columns), number_repeats
    )


def header_translations(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """List each column with its ``header``, looked up by uppercased name in a ``(code, label)`` table.

    Unmatched columns fall back to the uppercased name.
    """
    columns_df = describe_columns(df).withColumn("header", F.upper("column_name"))
    return translate(columns_df, "header", lookup_df, into="header")


def translate_headers(
    df: DataFrame, lookup_df: DataFrame, number_repeats: bool = False
) -> DataFrame:
    """Rename columns to their translated headers. Duplicates raise an error unless ``number_repeats`` is set."""
    headers = dict(
        header_translations(df, lookup_df).select("column_name", "header").collect()
    )
    return _apply_column_names(
        df, [headers[name] for name in df.columns], number_repeats
    )


def format_as_percent(
    df: DataFrame, columns: Sequence[str] | None = None, decimals: int = 2
) -> DataFrame:
    """Format fractions as percentage strings, by default in all numeric columns."""
    target_columns = get_numeric_columns(df) if columns is None else columns
    return df.withColumns(
        {name: format_percent(named(name), decimals) for name in target_columns}
    )


def _apply_column_names(
    df: DataFrame, names: Sequence[str], number_repeats: bool
) -> DataFrame:
    return rename_columns(
        df,
        dict(
            zip(df.columns, disambiguate_names(names) if number_repeats else names)
        ).get,
    )
