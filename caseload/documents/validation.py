"""Validate downloaded documents against the declared schema. Nulls are valid except for the id and update date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.documents import json_values as json
from caseload.documents.cleanups import ORGANISATIONS
from caseload.documents.mappings import Field, Mappings
from caseload.functions import sql
from caseload.functions.dates import parse_short_date

COORDINATE_LIMITS = {"address.lat": 90, "address.lon": 180}


def fits_short(number_expr: str) -> str:
    """Return a SQL predicate that checks whether a number fits in a signed 16-bit integer."""
    return f"({number_expr} BETWEEN -32768 AND 32767)"


def with_failing_fields(documents_df: DataFrame, mappings: Mappings) -> DataFrame:
    """Add ``doc_id`` and the paths that fail validation to rows with an ``entity`` and a JSON ``document``.

    ``failing_fields`` is empty for a valid document and null for a null document. A value that is not an
    object with an integer id reports only ``id``.
    """
    when_clauses = [
        "WHEN document IS NULL THEN NULL",
        "WHEN doc_id IS NULL THEN array('id')",
    ]
    for entity, fields in mappings.items():
        failure_conditions = {
            path: f"NOT ({check})"
            for path, check in _build_field_checks(entity, fields).items()
        }
        when_clauses.append(
            f"WHEN entity = {sql.text(entity)} THEN {sql.names_where(failure_conditions)}"
        )
    return (
        documents_df.withColumn("doc_id", F.expr(json.as_integer(_field_sql("id"))))
        .withColumn("_updated", F.expr(json.as_string(_field_sql("lastUpdate"))))
        .withColumn("_updated", parse_short_date(F.col("_updated")))
        .withColumn("failing_fields", F.expr(f"CASE {' '.join(when_clauses)} END"))
        .drop("_updated")
    )


def _build_field_checks(entity: str, fields: list[Field]) -> dict[str, str]:
    """Map each validated path to a SQL predicate that is true when its value is valid."""
    type_checks = {"short": _is_short("v"), "boolean": "string(v) IN ('true', 'false')"}
    checks = {
        path: f"forall({_source_values_sql(entity, path)}, v -> {_is_absent_or('v', type_checks[field_type])}) IS NOT FALSE"
        for path, field_type, _ in fields
        if field_type in type_checks
    }
    if entity == ORGANISATIONS:
        checks["address.location"] = " AND ".join(
            _is_absent_or(
                _field_sql(path), f"abs({json.as_number(_field_sql(path))}) <= {limit}"
            )
            for path, limit in COORDINATE_LIMITS.items()
        )
        checks["lastUpdate"] = "_updated IS NOT NULL"
    return checks


def _field_sql(path: str) -> str:
    return json.field("document", path)


def _source_values_sql(entity: str, path: str) -> str:
    """Return SQL for the array of source values that populate a stored field."""
    if (entity, path) == (ORGANISATIONS, "categoryIds"):
        return f"transform({json.as_elements(_field_sql('categoriesObject'))}, category -> {json.field('category', 'id')})"
    return json.as_elements(_field_sql(path))


def _is_absent_or(json_expr: str, predicate: str) -> str:
    return f"(({predicate}) IS TRUE OR {json.is_absent(json_expr)})"


def _is_short(json_expr: str) -> str:
    integer_string = rf"regexp_substr({json.as_string(json_expr)}, r'\A[+-]?[0-9]+\z')"
    return fits_short(
        f"coalesce({json.as_integer(json_expr)}, try_cast({integer_string} AS bigint))"
    )
