"""Represent files as DataFrames of byte ranges, so that no file has to fit in a single value or task.

Each range holds its file's ``file_id``, ``file_name`` and ``size_bytes``, a chunk of ``data``, and an increasing
``offset`` that approximates its byte position. Every file has at least one range, even if it is empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseload.session import RANGE_BYTES, get_size_limit


def split_into_byte_ranges(files: DataFrame) -> DataFrame:
    """Split ``file_content`` into fixed-size ranges, ignoring record boundaries. Already split input is unchanged."""
    if "file_content" not in files.columns:
        return files
    range_bytes = get_size_limit(files.sparkSession, RANGE_BYTES)
    file_cols = ("file_id", "file_name")
    # Bind the content to a lambda variable to avoid the copy Spark makes whenever a column is read or passed in a row.
    range_expr = f"struct(bigint(length(whole)) AS size_bytes, bigint(at) AS offset, substr(whole, at + 1, {range_bytes}) AS data)"
    split_lambda = f"whole -> transform(sequence(0, greatest(length(whole) - 1, 0), {range_bytes}), at -> {range_expr})"
    return files.selectExpr(
        *file_cols,
        f"inline(transform(array(binary(coalesce(file_content, ''))), {split_lambda})[0])",
    )


def concat_range_data() -> Column:
    """Return an aggregate expression that concatenates the ``data`` of adjacent ranges, byte for byte."""
    return F.expr(
        "binary(array_join(sort_array(collect_list(struct(offset, string(data) AS text))).text, ''))"
    )
