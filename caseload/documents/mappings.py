"""Entity mappings: the declared fields of each entity after cleanup."""

import json
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from caseload.operators.reshape import MAX_GENERATED_COLUMNS
from caseload.operators.staging import collect_at_most

_SQL_TYPES = {
    "short": "smallint",
    "boolean": "boolean",
    "date": "date",
    "geo_point": "struct<lat: double, lon: double>",
}
_FILE_SUFFIX = "-mappings.json"
_MAX_ENTITIES = 1000


class Field(NamedTuple):
    """A declared field with a dotted ``path``. If ``ignore_above`` is set, it has an exact-match keyword subfield."""

    path: str
    kind: str
    ignore_above: int | None = None

    @property
    def sql_type(self) -> str:
        """The Spark SQL type of a single value. Text and unrecognised field types map to string."""
        return _SQL_TYPES.get(self.kind, "string")


Mappings = dict[str, list[Field]]


def mappings_from_table(table: DataFrame) -> Mappings:
    """Load mappings from a table of ``entity``, ``field_path``, ``field_type`` and ``ignore_above``, one row per field."""
    declared_fields = table.select("entity", "field_path", "field_type", "ignore_above")
    mappings = defaultdict(list)
    for entity, *field in sorted(
        set(collect_at_most(declared_fields, MAX_GENERATED_COLUMNS, "declared fields"))
    ):
        mappings[entity].append(Field(*field))
    return dict(mappings)


def mappings_from_files(spark: SparkSession, directory: str) -> Mappings:
    """Load mappings from a directory's ``ENTITY-mappings.json`` files, which nest fields under ``mappings.properties``."""
    files = spark.read.text(
        directory, wholetext=True, pathGlobFilter=f"*{_FILE_SUFFIX}"
    )
    rows = collect_at_most(
        files.select("_metadata.file_name", "value"), _MAX_ENTITIES, "mapping files"
    )
    return {
        name.removesuffix(_FILE_SUFFIX): sorted(_fields(json.loads(text)["mappings"]))
        for name, text in rows
    }


def _fields(mapping: dict, prefix: str = "") -> Iterator[Field]:
    for name, field in mapping["properties"].items():
        if "properties" in field:
            yield from _fields(field, f"{prefix}{name}.")
        else:
            keyword_subfield = field.get("fields", {}).get("keyword", {})
            yield Field(
                prefix + name, field["type"], keyword_subfield.get("ignore_above")
            )
