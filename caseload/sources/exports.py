"""CSV and JSON exports for consumers outside Spark. Both formats round-trip losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import FractionalType, StringType, StructField, StructType

from caseload.functions.basics import named
from caseload.functions.numbers import nan_to_null
from caseload.functions.text import replace
from caseload.sources.datasets import writer_with_success_marker

# Use RFC 4180 quoting. Spark's defaults would escape with backslashes and trim the values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Spark's default formats truncate timestamps to milliseconds.
_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

CSV_ROWS_PER_FILE = 100_000


def write_csv(
    df: DataFrame,
    folder: str,
    separator: str = ",",
    decimal: str = ",",
    file_rows: int = CSV_ROWS_PER_FILE,
) -> None:
    """Write CSV files with a header to a new directory. Nulls, NaNs and empty strings become empty fields.

    Fields may contain newlines, so the files are not splittable. Each is therefore capped at ``file_rows`` rows.
    """
    fractional_columns = {
        field.name: replace(nan_to_null(named(field.name)).cast("string"), ".", decimal)
        for field in df.schema
        if isinstance(field.dataType, FractionalType)
    }
    writer = writer_with_success_marker(df.withColumns(fractional_columns))
    writer.options(
        sep=separator, maxRecordsPerFile=file_rows, **_CSV_OPTIONS, **_TIMESTAMP_OPTIONS
    ).csv(folder)


def read_csv(
    spark: SparkSession, folder: str, columns: Sequence[str], separator: str = ","
) -> DataFrame:
    """Read a CSV directory with all columns as strings. Each file's header must match ``columns``."""
    schema = StructType([StructField(name, StringType()) for name in columns])
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    return (
        spark.read.schema(schema)
        .options(sep=separator, **_CSV_OPTIONS, **strict_options)
        .csv(folder)
    )


def write_json_lines(df: DataFrame, folder: str) -> None:
    """Write JSON Lines files to a new directory, including null fields."""
    writer_with_success_marker(df).options(
        ignoreNullFields=False, **_TIMESTAMP_OPTIONS
    ).json(folder)


def read_json_lines(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a JSON Lines directory. Records that don't match the schema fail the read instead of becoming nulls."""
    return (
        spark.read.schema(schema)
        .options(mode="FAILFAST", **_TIMESTAMP_OPTIONS)
        .json(folder)
    )
