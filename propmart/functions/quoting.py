"""Quote Python strings as Spark SQL identifiers and literals."""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def literals(values: Iterable[str]) -> str:
    """Return comma-separated string literals for ``IN (...)`` or ``array(...)``."""
    return ", ".join(literal(value) for value in values)
