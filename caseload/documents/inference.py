"""Infer the actual schema of downloaded documents, for writing a mapping or validating an existing one.

Spark's built-in inference gives up on a field at its first type conflict and doesn't report field frequencies. Here
each task counts the fields of its documents, and only those counts are shuffled.
"""

import json
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from caseload.documents.downloads import process_readable_files
from caseload.functions import sql
from caseload.operators.expressions import aggregate_by

# The types seen at a path in one document form a bitmask: one bit per value type, alphabetically, and one for lists.
_TYPE_NAMES = {
    bool: "boolean",
    float: "decimal",
    int: "integer",
    dict: "object",
    str: "text",
}
_TYPE_BITS = {
    value_type: 1 << bit for bit, value_type in enumerate([*_TYPE_NAMES, list])
}
_TYPE_COUNTS_SCHEMA = pa.schema(
    {
        **{"file_id": pa.int64(), "entity": pa.string(), "status": pa.string()},
        **{"field_path": pa.binary(), "held": pa.int32(), "n_documents": pa.int64()},
    }
)
_TOKEN_PATTERN = re.compile(r'"(?:[^"\\]++|\\.)*+"|[][{}]|[^][{}",:\s]++')


def infer_schemas(files: DataFrame, entities: Iterable[str]) -> DataFrame:
    """Return one row per ``entity`` and ``field_path`` found at any depth in the entity's readable files.

    Paths are dot-separated and traverse lists. If an object has duplicate keys, the last value is used.
    ``n_documents`` counts the documents with the path, and ``first_file_id`` is the first file that contains it.
    ``n_filled`` counts those with a non-null value at the path or in its lists. ``is_list`` is true if it is ever a
    list. ``value_kinds`` follow the JSON literals, so ``1.0`` is a decimal. ``inferred_type`` is the only observed
    type, decimal for mixed numeric types, ``conflict`` for any other mix, or null if no type was observed.
    """
    type_counts = process_readable_files(
        files,
        entities,
        lambda df: df.mapInArrow(
            _count_field_types, from_arrow_schema(_TYPE_COUNTS_SCHEMA)
        ),
    )
    aggregates = {
        "n_documents": "sum(n_documents)",
        "n_filled": f"sum(IF(held & {_TYPE_BITS[list] - 1} > 0, n_documents, 0))",
        "first_file_id": "min(file_id)",
        "is_list": f"bit_or(held) & {_TYPE_BITS[list]} > 0",
        "value_kinds": sql.names_where(
            {
                name: f"bit_or(held) & {_TYPE_BITS[value_type]} > 0"
                for value_type, name in _TYPE_NAMES.items()
            }
        ),
    }
    inferred_type = """CASE WHEN size(value_kinds) < 2 THEN get(value_kinds, 0)
        WHEN value_kinds = array('decimal', 'integer') THEN 'decimal' ELSE 'conflict' END AS inferred_type"""
    decoded = type_counts.selectExpr(
        "* EXCEPT (field_path)", "string(field_path) AS field_path"
    )
    return aggregate_by(decoded, ["entity", "field_path"], aggregates).selectExpr(
        "*", inferred_type
    )


def _count_field_types(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    # Only a number's type matters, so skip conversion, which also allows numbers of any length.
    decoder = json.JSONDecoder(parse_int=len, parse_float=lambda _: 0.0)
    for batch in batches:
        counts = defaultdict(Counter)
        for *file_key, text in zip(
            *batch.select([*_TYPE_COUNTS_SCHEMA.names[:3], "text"]).to_pydict().values()
        ):
            if text is None:
                counts[*file_key]["", 0] = 0
            elif text.startswith("{"):
                counts[*file_key].update(
                    _collect_field_types(_decode_json(text, decoder)).items()
                )
        rows = [
            dict(
                zip(
                    _TYPE_COUNTS_SCHEMA.names,
                    (*file_key, path.encode(errors="replace"), type_mask, count),
                )
            )
            for file_key, file_counts in counts.items()
            for (path, type_mask), count in file_counts.items()
        ]
        yield pa.RecordBatch.from_pylist(rows, _TYPE_COUNTS_SCHEMA)


def _collect_field_types(document: dict) -> dict[str, int]:
    type_masks = defaultdict(int)
    stack = list(document.items())
    while stack:
        path, value = stack.pop()
        type_masks[path] |= _TYPE_BITS.get(type(value), 0)
        if isinstance(value, list):
            stack += [(path, element) for element in value]
        elif isinstance(value, dict):
            stack += [(f"{path}.{name}", member) for name, member in value.items()]
    return type_masks


def _decode_json(text: str, decoder: json.JSONDecoder) -> dict:
    """Decode JSON known to be well-formed, falling back to a non-validating stack parser past the recursion limit."""
    try:
        return decoder.decode(text)
    except RecursionError:
        stack = [[]]
    for token in _TOKEN_PATTERN.findall(text):
        if token in "[{":
            stack.append([])
        elif token in "]}":
            values = stack.pop()
            stack[-1].append(
                values if token == "]" else dict(zip(values[::2], values[1::2]))
            )
        else:
            stack[-1].append(decoder.decode(token))
    return stack[0][0]
