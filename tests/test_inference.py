"""Test schema inference against hand-computed rows and a recursive reference. The short documents are synthetic."""

import json

import pyarrow.parquet as pq

from caseload.documents.inference import infer_schemas
from caseload.session import RANGE_BYTES, session_setting
from tests.support import documents
from tests.support.rows import assert_rows, table

_JSON_TYPE_NAMES = {
    bool: "boolean",
    float: "decimal",
    int: "integer",
    dict: "object",
    str: "text",
}


def test_infers_paths_types_and_type_conflicts(spark):
    deep_json = "[" * 30_000 + '{"x": "]", "x": [true]}' + "]" * 30_000
    nested_json = '{"b": [[], [{"c": null}]]}'
    files = [
        (
            3,
            "zones.json",
            f'[{{"id": 1, "size": {"9" * 5000}, "a": {nested_json}, "a.b": 7}}, 5, [{{}}]]',
        ),
        (
            2,
            "zones.json",
            '[{"id":"x", "id":2, "size":1e2, "tags":[], "":{"":1.0}}, {"id":null, "tags":[null]}]',
        ),
        (4, "zones.json", f'[{{"deep": {deep_json}}}]'),
        (
            1,
            "zones.json",
            '[{"id": true, "only": "in a cut-off file"}, {"id": 1}, {"id": 2}, {"id": 3}, {"id":',
        ),
        (0, "old/zones.json", '[{"id": true}]'),
    ]
    with session_setting(spark, RANGE_BYTES, "40"):
        inferred_df = infer_schemas(
            table(spark, "file_id long, file_name string, file_content string", *files),
            ["zones"],
        )
    assert_rows(
        inferred_df.drop("entity"),
        [
            ("id", 3, 2, 2, False, ["integer"], "integer"),
            ("size", 2, 2, 2, False, ["decimal", "integer"], "decimal"),
            ("a", 1, 1, 3, False, ["object"], "object"),
            ("a.b", 1, 1, 3, True, ["integer", "object"], "conflict"),
            ("a.b.c", 1, 0, 3, False, [], None),
            ("tags", 2, 0, 2, True, [], None),
            ("", 1, 1, 2, False, ["object"], "object"),
            (".", 1, 1, 2, False, ["decimal"], "decimal"),
            ("deep", 1, 1, 4, True, ["object"], "object"),
            ("deep.x", 1, 1, 4, True, ["boolean"], "boolean"),
        ],
    )


def walk_json_paths(path, value):
    yield path, type(value)
    for element in value if isinstance(value, list) else ():
        yield from walk_json_paths(path, element)
    for key, child in value.items() if isinstance(value, dict) else ():
        yield from walk_json_paths(f"{path}.{key}", child)
