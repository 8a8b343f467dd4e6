"""SQL string builders for expressions that are repeated across many columns.

Each node of a ``Column`` expression takes several JVM calls, which adds seconds of driver overhead on a wide
table before any job starts. Parsing a whole SQL string costs the same as building one node.
"""

from collections.abc import Iterable, Mapping


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str | None) -> str:
    """Build a string literal. All but letters, digits and underscores are escaped to prevent SQL injection."""
    if value is None:
        return "string(NULL)"
    return (
        "'"
        + "".join(c if c.isalnum() or c == "_" else f"\\U{ord(c):08X}" for c in value)
        + "'"
    )


def number(value: float | None) -> str:
    """Build a double literal with no loss of precision."""
    return "double(NULL)" if value is None else f"double('{float(value)!r}')"


def string_array(values: Iterable[str]) -> str:
    """Build an array of string literals."""
    return array(map(text, values), "string")


def array(elements: Iterable[str], element_type: str) -> str:
    """Build an array with an explicit cast, so that it is typed even when empty."""
    return f"CAST(array({', '.join(elements)}) AS array<{element_type}>)"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct from a mapping of field names to expressions."""
    return f"named_struct({', '.join(f'{text(name)}, {value}' for name, value in fields.items())})"


def names_where(conditions: Mapping[str, str]) -> str:
    """Build an array of the names whose condition is true, preserving their order."""
    nullable_names = array(
        (
            f"IF({condition}, {text(name)}, NULL)"
            for name, condition in conditions.items()
        ),
        "string",
    )
    return f"array_compact({nullable_names})"


def alias_expressions(expressions: Mapping[str, str]) -> list[str]:
    """Build a select list that aliases each expression to its name."""
    return [
        f"{expression} AS {quoted(name)}" for name, expression in expressions.items()
    ]
