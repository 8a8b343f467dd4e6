"""Convert JSON documents to typed columns, preserving data that does not match the schema."""

from collections import defaultdict
from collections.abc import Collection, Mapping

from caseload.documents import json_values as json
from caseload.functions import sql


def build_typed_columns(
    json_expr: str, types: Mapping[str, str], dropped_paths: Collection[str]
) -> dict[str, str]:
    """Build a SQL expression for each top-level field in ``types``, which maps dotted paths to SQL types.

    Nested objects become structs. Each object also gets ``other_fields``, a map from field name to JSON text.
    It holds the fields that are in neither ``types`` nor ``dropped_paths``, and those that failed to cast.
    """
    columns, nested_types = {}, defaultdict(dict)
    for path, sql_type in types.items():
        name, _, child_path = path.partition(".")
        if child_path:
            nested_types[name][child_path] = sql_type
        else:
            columns[name] = _converted(json.field(json_expr, name), sql_type)
    for name, child_types in nested_types.items():
        child_expr = json.field(json_expr, name)
        child_dropped_paths = [
            path.removeprefix(f"{name}.")
            for path in dropped_paths
            if path.startswith(f"{name}.")
        ]
        struct_expr = sql.named_struct(
            build_typed_columns(child_expr, child_types, child_dropped_paths)
        )
        columns[name] = f"IF({json.as_object(child_expr)} IS NULL, NULL, {struct_expr})"

    # Any value can be cast to a string, so only non-string types need a cast failure check.
    cast_failures = [
        f"(name = {sql.text(name)} AND NOT is_variant_null(member) AND {cast_expr} IS NULL)"
        for name, cast_expr in (
            columns | dict.fromkeys(nested_types, json.as_object("member"))
        ).items()
        if types.get(name) not in ("string", "array<string>")
    ]
    is_other_field = " OR ".join(
        [
            f"NOT array_contains({sql.string_array([*columns, *dropped_paths])}, name)",
            *cast_failures,
        ]
    )
    other_fields_expr = (
        f"map_filter({json.as_object(json_expr)}, (name, member) -> {is_other_field})"
    )
    return columns | {
        "other_fields": f"transform_values({other_fields_expr}, (name, member) -> to_json(member))"
    }


def _converted(json_expr: str, sql_type: str) -> str:
    return f"try_cast({json.as_elements(json_expr) if sql_type.startswith('array<') else json_expr} AS {sql_type})"
