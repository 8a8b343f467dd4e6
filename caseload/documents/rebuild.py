"""Rebuild the directory as one typed table per entity, holding the latest valid document for each id."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from caseload.documents import json_values as json
from caseload.documents.cleanups import CleanupSpec, get_cleanup_spec
from caseload.documents.downloads import validate_documents
from caseload.documents.mappings import Field, Mappings
from caseload.documents.typed_columns import build_typed_columns
from caseload.functions import sql
from caseload.functions.text import keyword, keywords, strip
from caseload.operators.keyed import last_per_key
from caseload.operators.staging import checkpoint_table
from caseload.sources.datasets import DatasetStore
from caseload.sources.landing import read_landing_ranges

Labels = Mapping[str, Sequence[str]]

# Candidate label fields per language, in priority order. The first string value is used.
LOOKUP_LABELS = {
    "label_fr": ("nameFr", "labelFr", "titleFr"),
    "label_nl": ("nameNl", "labelNl", "titleNl"),
}
LABELS = {
    "label_fr": ("nameOfficialFr", *LOOKUP_LABELS["label_fr"]),
    "label_nl": ("nameOfficialNl", *LOOKUP_LABELS["label_nl"]),
}


def rebuild_from_folders(
    store: DatasetStore, mappings: Mappings, *folders: str
) -> dict[str, DataFrame]:
    """Run ``rebuild_entities`` on landing folders where each ``ENTITY.json`` is a UTF-8 JSON array of any size."""
    return rebuild_entities(read_landing_ranges(store.spark, *folders), mappings, store)


def rebuild_entities(
    files_df: DataFrame,
    mappings: Mappings,
    store: DatasetStore,
    labels: Labels = LABELS,
    quarantine_section: str = "quarantine",
) -> dict[str, DataFrame]:
    """Overwrite each mapped entity's table in the store's ``entities`` section and return the saved tables.

    Unreadable files and rejected documents overwrite ``files`` and ``documents`` in ``quarantine_section``.
    Alongside its reshaped fields, each row has lineage columns, labels, the source document's ``field_names``
    and the fields that held arrays (``list_fields``). The schema depends only on the mapping: an unexpected
    array is stored as JSON text, in its own column if that is a string column and otherwise in ``other_fields``.
    """
    validated = validate_documents(files_df, mappings)
    store.section(quarantine_section).save_all(
        {"files": validated.unreadable_files, "documents": validated.rejected}
    )

    types_by_entity = {
        entity: _get_source_types(fields, get_cleanup_spec(entity))
        for entity, fields in mappings.items()
    }
    paths = sorted(
        {path for entity_types in types_by_entity.values() for path in entity_types}
    )
    is_array_by_path = {
        path: f"{json.as_list(json.field('document', path))} IS NOT NULL"
        for path in paths
    }
    latest_df = last_per_key(
        validated.accepted, ["entity", "doc_id"], ["file_id", "doc_position"]
    )
    latest_df = checkpoint_table(
        latest_df.withColumn("list_fields", F.expr(sql.names_where(is_array_by_path))),
        "entity",
    )

    tables = {}
    for entity, fields in mappings.items():
        entity_df = _build_entity_table(
            latest_df.filter(F.col("entity") == entity),
            types_by_entity[entity],
            get_cleanup_spec(entity),
            labels,
        )
        tables[entity] = _with_keyword_columns(entity_df, fields)
    return store.section("entities").save_all(tables)


def get_scalar_field(entity_df: DataFrame, name: str) -> Column:
    """Return an entity field as a scalar, or null if the source value was an array or the field is undeclared."""
    if name not in entity_df.columns:
        return F.lit(None)
    value = F.get(name, 0) if _is_array_field(entity_df, name) else F.col(name)
    return F.when(~F.array_contains("list_fields", name), value)


def _get_source_types(fields: list[Field], cleanup: CleanupSpec) -> dict[str, str]:
    """Return the declared SQL types of non-derived fields, keyed by source path."""
    source_names = {new: old for old, new in cleanup.renamed.items()}
    types = {
        source_names.get(f.path, f.path): f.sql_type
        for f in fields
        if f.path not in cleanup.derived
    }
    return {
        path: f"array<{sql_type}>" if path in cleanup.lists else sql_type
        for path, sql_type in types.items()
    }


def _build_entity_table(
    latest_df: DataFrame, types: dict[str, str], cleanup: CleanupSpec, labels: Labels
) -> DataFrame:
    dropped_paths = ["id", *cleanup.dropped]
    field_names_sql = f"sort_array(array_except(map_keys({json.as_object('document')}), {sql.string_array(dropped_paths)}))"
    columns = {
        **{
            label: json.first_string("document", fields)
            for label, fields in labels.items()
        },
        "field_names": field_names_sql,
        **build_typed_columns("document", {**types, **cleanup.inputs}, dropped_paths),
    }
    entity_df = cleanup.apply(
        latest_df.selectExpr(
            "doc_id",
            "file_id",
            "doc_position",
            "list_fields",
            *sql.alias_expressions(columns),
        )
    )
    return (
        entity_df.withColumns({label: strip(F.col(label)) for label in labels})
        if cleanup.padded
        else entity_df
    )


def _with_keyword_columns(df: DataFrame, fields: list[Field]) -> DataFrame:
    """Add an exact-match ``FIELD_keyword`` column for each field that declares ``ignore_above``."""
    keyword_columns = {}
    for field in fields:
        if field.ignore_above is not None:
            to_keyword = keywords if _is_array_field(df, field.path) else keyword
            keyword_columns[f"{field.path.replace('.', '_')}_keyword"] = to_keyword(
                F.col(field.path), field.ignore_above
            )
    return df.withColumns(keyword_columns)


def _is_array_field(df: DataFrame, path: str) -> bool:
    return isinstance(df.select(path).schema[0].dataType, ArrayType)
