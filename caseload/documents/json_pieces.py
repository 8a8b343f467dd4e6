"""Split JSON files into chunks at top-level element boundaries, processing their byte ranges in parallel.

A range can start anywhere, even inside a string, an escape sequence or a multi-byte character, so its commas and
brackets are ambiguous. Each task speculatively scans its range from all four possible start states (based on Ge et al.,
2019). A prefix scan of the results gives each range its actual state, depth and number of preceding elements. The range
is then split at its first top-level comma, and the bytes before that comma are appended to the previous chunk.

With the outer brackets restored, each chunk is a standalone JSON text. A file is well-formed if and only if all of its
chunks are well-formed and non-empty.
"""

from array import array
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from caseload.documents.json_arrays import element_bounds
from caseload.operators.joins import lookup_join
from caseload.session import get_shuffle_partitions, get_parallelism
from caseload.sources.byte_ranges import concat_range_data

_WHITESPACE = b" \t\n\r"
# Lookup table of the bytes that well-formed JSON allows outside strings.
_VALID_OUTSIDE_STRING = np.isin(
    np.arange(256),
    list(_WHITESPACE + b'[]{},:"0123456789+-.eE' + b"true" + b"false" + b"null"),
)
_DEPTH_CHANGE = np.isin(np.arange(256), list(b"[{")).astype(np.int8) - np.isin(
    np.arange(256), list(b"]}")
)

# Only the commas at minimum depth can be top-level, so record just their depth, count and first offset.
_SCAN_RESULT_TYPE = pa.struct(
    {
        **dict.fromkeys(
            ("n_quotes", "depth_change", "comma_depth", "n_commas", "first_comma"),
            pa.int32(),
        ),
        "is_impossible": pa.bool_(),
    }
)
_RANGE_STATS_TYPE = pa.struct(
    {
        "length": pa.int32(),
        "plain_length": pa.int32(),
        "opens_object": pa.bool_(),
        "readings": pa.list_(_SCAN_RESULT_TYPE),
    }
)

_FILE_WINDOW = "OVER (PARTITION BY file_id ORDER BY offset ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
_PRECEDING_WINDOW = "OVER (PARTITION BY file_id ORDER BY offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


class ParsedChunk(NamedTuple):
    """A chunk's ``status`` (``ok``, ``not_array`` or ``malformed``) and the ``bounds`` of its elements in ``text``."""

    status: str
    text: str
    bounds: array | None


def split_into_chunks(ranges: DataFrame) -> DataFrame:
    """Convert byte ranges to chunks with the same file metadata, a 1-based ``first_position`` and ``content``.

    A chunk is about the size of a range, or of its longest element. ``is_part`` is true if its file has other chunks.
    """
    file_columns = ("file_id", "file_name", "size_bytes")
    before_split = "IF(is_impossible, X'', IF(cut IS NULL, data, substr(data, 1, cut)))"
    segments = f"""inline(array_compact(array(
        struct(coalesce(earlier_position, 1) AS first_position, {before_split} AS data, cut IS NOT NULL AS goes_on),
        IF(cut IS NULL, NULL, struct(position AS first_position, substr(data, cut + 2) AS data, false AS goes_on)))))"""
    # Use a fixed partition count: AQE coalesces by compressed size, which is a poor proxy for parsing cost.
    n_partitions = max(
        get_parallelism(ranges.sparkSession),
        get_shuffle_partitions(ranges.sparkSession),
    )
    chunks = (
        lookup_join(ranges, _find_split_points(ranges), ["file_id", "offset"])
        .selectExpr(*file_columns, "offset", "is_object", segments)
        .repartition(n_partitions, "file_id", "first_position")
        .groupBy(*file_columns, "first_position")
        .agg(
            concat_range_data().alias("data"),
            *(F.bool_or(name).alias(name) for name in ("goes_on", "is_object")),
        )
    )
    opening_bracket = "binary(IF(first_position = 1, '', IF(is_object, '{', '[')))"
    closing_bracket = "binary(IF(goes_on, IF(is_object, '}', ']'), ''))"
    metadata_columns = (
        *file_columns,
        "first_position",
        "first_position > 1 OR goes_on AS is_part",
    )
    return chunks.selectExpr(
        *metadata_columns,
        f"concat({opening_bracket}, data, {closing_bracket}) AS content",
    )


def parse_chunk(content: bytes, is_part: bool) -> ParsedChunk:
    """Validate a chunk and locate its elements. An empty chunk in a multi-chunk file indicates an extra comma."""
    try:
        text = content.decode()
        bounds = element_bounds(text)
    except ValueError:
        return ParsedChunk("malformed", "", None)
    if is_part and not content.strip(_WHITESPACE)[1:-1].strip(_WHITESPACE):
        return ParsedChunk("malformed", "", None)
    return ParsedChunk("not_array" if bounds is None else "ok", text, bounds)


def _find_split_points(ranges: DataFrame) -> DataFrame:
    """For each range of a multi-range file, find the split offset ``cut``, if any, and the next element's ``position``.

    ``earlier_position`` is the position at the last split point before the range.
    A file is flagged if any of its ranges has bytes that are invalid in JSON, since there may be no comma to split at.
    The window functions process only a few hundred bytes of statistics per range, never the data itself.
    """
    range_stats = ranges.where("length(data) < size_bytes").withColumn(
        "notes",
        F.arrow_udf(_compute_range_stats, from_arrow_type(_RANGE_STATS_TYPE))("data"),
    )
    last_non_backslash_end = (
        f"max(IF(plain_length > 0, start + plain_length, 0)) {_PRECEDING_WINDOW}"
    )
    return (
        range_stats.selectExpr("file_id", "offset", "notes.*")
        .selectExpr("*", f"coalesce(sum(length) {_PRECEDING_WINDOW}, 0) AS start")
        .selectExpr(
            "*", f"int((start - coalesce({last_non_backslash_end}, 0)) % 2) AS escaped"
        )
        .selectExpr(
            "*",
            f"int(coalesce(sum(readings[2 * escaped].n_quotes) {_PRECEDING_WINDOW}, 0) % 2) AS in_string",
        )
        .selectExpr(
            "file_id",
            "offset",
            "opens_object",
            "readings[2 * escaped + in_string] AS reading",
        )
        .selectExpr(
            "*",
            f"coalesce(sum(reading.depth_change) {_PRECEDING_WINDOW}, 0) + reading.comma_depth = 1 AS is_top_level",
            f"first(opens_object, true) {_FILE_WINDOW} AS is_object",
            f"bool_or(reading.is_impossible) {_FILE_WINDOW} AS is_impossible",
        )
        .selectExpr(
            "*",
            "IF(is_top_level AND NOT is_impossible, reading.first_comma, NULL) AS cut",
        )
        .selectExpr(
            "*",
            f"nvl2(cut, 2 + coalesce(sum(nvl2(cut, reading.n_commas, 0)) {_PRECEDING_WINDOW}, 0), NULL) AS position",
        )
        .selectExpr(
            *("file_id", "offset", "is_object", "is_impossible", "cut", "position"),
            f"max(position) {_PRECEDING_WINDOW} AS earlier_position",
        )
    )


def _compute_range_stats(ranges: pa.Array) -> pa.Array:
    def compute_stats(data: bytes) -> tuple:
        first_byte = data.lstrip(_WHITESPACE)[:1]
        scan_results = _scan_range(data)
        # A backslash just before the range only matters if the range starts with a quote or another backslash.
        scan_results += (
            _scan_range(b"_" + data[1:]) if data[:1] in (b'"', b"\\") else scan_results
        )
        return (
            len(data),
            len(data.rstrip(b"\\")),
            first_byte == b"{" if first_byte else None,
            scan_results,
        )

    return pa.array([compute_stats(data.as_py()) for data in ranges], _RANGE_STATS_TYPE)


def _scan_range(data: bytes) -> list[tuple]:
    """Scan a range twice: assuming it starts outside a string, then assuming it starts inside one."""
    # Mask escaped backslashes and quotes with same-length placeholders that are only valid inside strings.
    byte_values = np.frombuffer(
        data.replace(b"\\\\", b"__").replace(b'\\"', b"__"), np.uint8
    )
    is_quote = byte_values == ord('"')
    quote_parity = np.logical_xor.accumulate(is_quote)
    delimiter_offsets = np.flatnonzero(
        (_DEPTH_CHANGE[byte_values] != 0) | (byte_values == ord(","))
    )
    is_string_only = ~_VALID_OUTSIDE_STRING[byte_values]
    is_control = byte_values < ord(" ")

    def scan(is_outside_string: np.ndarray) -> tuple:
        offsets = delimiter_offsets[is_outside_string[delimiter_offsets]]
        depth_changes = _DEPTH_CHANGE[byte_values[offsets]]
        commas = offsets[depth_changes == 0]
        depths = np.cumsum(depth_changes)[depth_changes == 0]
        min_depth = depths.min() if len(commas) else None
        outer_commas = commas[depths == min_depth]
        has_invalid_bytes = np.where(
            is_outside_string, is_string_only, is_control
        ).any()
        return (
            is_quote.sum(),
            depth_changes.sum(),
            min_depth,
            len(outer_commas),
            next(iter(outer_commas), None),
            has_invalid_bytes,
        )

    return [scan(~quote_parity), scan(quote_parity)]
