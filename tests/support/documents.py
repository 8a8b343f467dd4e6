"""Reference implementation of the ingestion rules, applied per file and per document with Python's JSON parser."""

import json
import re
from datetime import datetime


def audit_file(file_name, content, entities):
    """Return a file's entity, validation status and parsed documents."""
    if "/" in file_name or not file_name.endswith(".json"):
        return None, "ignored", None
    entity = file_name.removesuffix(".json")
    if entity not in entities:
        return entity, "unmapped", None
    try:
        parsed = json.loads(content, parse_constant=int)
    except ValueError:
        return entity, "malformed", None
    return (
        (entity, "ok", parsed)
        if isinstance(parsed, list)
        else (entity, "not_array", None)
    )


def parse_short_date(text):
    try:
        return datetime.strptime(
            re.fullmatch(r"\d\d?/\d\d?/\d\d", text, re.ASCII)[0], "%d/%m/%y"
        ).date()
    except (TypeError, ValueError):
        return None


def find_invalid_fields(entity, document, fields):
    if (
        not isinstance(document, dict)
        or type(document.get("id")) is not int
        or not -(2**63) <= document["id"] < 2**63
    ):
        return ["id"]
    invalid_fields = []
    for field in fields:
        value = _get_nested_value(document, field.path)
        if field.path == "categoryIds":
            value = [
                _get_nested_value(category, "id")
                for category in _listed(document.get("categoriesObject"))
            ]
        is_valid = {"short": _is_short, "boolean": _is_boolean}.get(
            field.kind, lambda _: True
        )
        if not all(element is None or is_valid(element) for element in _listed(value)):
            invalid_fields.append(field.path)
    if entity == "organisations":
        coords_by_limit = {
            90: _get_nested_value(document, "address.lat"),
            180: _get_nested_value(document, "address.lon"),
        }
        if not all(
            v is None or (type(v) in (int, float) and abs(v) <= limit)
            for limit, v in coords_by_limit.items()
        ):
            invalid_fields.append("address.location")
        if parse_short_date(document.get("lastUpdate")) is None:
            invalid_fields.append("lastUpdate")
    return invalid_fields


def parse_all_documents(files, mappings):
    """Yield (entity, file id, position, document, invalid fields) for each element of each valid file, in order."""
    for file in sorted(files, key=lambda file: file["file_id"]):
        entity, _, documents = audit_file(
            file["file_name"], file["file_content"], mappings
        )
        for position, document in enumerate(documents or [], 1):
            yield entity, file["file_id"], position, document, find_invalid_fields(
                entity, document, mappings[entity]
            )


def get_latest_documents(files, mappings):
    valid_records = (
        record[:4] for record in parse_all_documents(files, mappings) if not record[4]
    )
    latest_by_key = {
        (entity, doc["id"]): (entity, file_id, position, doc)
        for entity, file_id, position, doc in valid_records
    }
    return latest_by_key.values()


def label(entity, document, *field_names):
    text = next(
        (document[name] for name in field_names if isinstance(document.get(name), str)),
        None,
    )
    return text.strip() if text and entity == "languages" else text


def _get_nested_value(value, path):
    for key in path.split("."):
        value = value.get(key) if isinstance(value, dict) else None
    return value


def _listed(value):
    return value if isinstance(value, list) else [value]


def _is_short(value):
    is_integer = type(value) is int or (
        isinstance(value, str) and re.fullmatch(r"[+-]?[0-9]+", value)
    )
    return is_integer and -32768 <= int(value) <= 32767


def _is_boolean(value):
    return isinstance(value, bool) or value in ("true", "false")
