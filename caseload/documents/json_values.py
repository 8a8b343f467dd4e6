"""SQL expression builders for JSON values of unknown schema, stored as Spark variants."""

from collections.abc import Iterable

from caseload.functions import sql


def field(document: str, path: str) -> str:
    """Extract the value at a dotted path, or null if the path does not exist."""
    json_path = "".join(f'["{name}"]' for name in path.split("."))
    return f"try_variant_get({document}, {sql.text(f'${json_path}')})"


def is_absent(value: str) -> str:
    """Check whether a value is missing or JSON null."""
    return f"({value} IS NULL OR is_variant_null({value}))"


def as_list(value: str) -> str:
    """Cast a JSON array to an array of variants; null for any other value."""
    return f"try_cast({value} AS array<variant>)"


def as_object(value: str) -> str:
    """Cast a JSON object to a map; null for any other value."""
    return f"try_cast({value} AS map<string, variant>)"


def as_elements(value: str) -> str:
    """Coerce a value to an array, wrapping non-array values; null if the value is missing or JSON null."""
    return f"coalesce({as_list(value)}, IF({is_absent(value)}, NULL, array({value})))"


def as_string(value: str) -> str:
    """Cast a JSON string to a SQL string; null for any other value."""
    return f"IF(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def as_integer(value: str) -> str:
    """Cast an unquoted integer that fits in 64 bits to bigint; null for any other value, including ``12.0``."""
    return (
        f"IF(schema_of_variant({value}) = 'BIGINT', try_cast({value} AS bigint), NULL)"
    )


def as_number(value: str) -> str:
    """Cast an unquoted number to double; null for any other value."""
    return f"IF(schema_of_variant({value}) RLIKE '^(BIGINT|DECIMAL|DOUBLE)', try_cast({value} AS double), NULL)"


def first_string(document: str, paths: Iterable[str]) -> str:
    """Return the first string value among the given fields."""
    return f"coalesce({', '.join(as_string(field(document, path)) for path in paths)})"
