"""Quoting and escaping for Spark SQL literals and identifiers."""

from __future__ import annotations

from collections.abc import Iterable


def literal(text: str) -> str:
    """Escape and quote ``text`` as a single-line SQL string literal."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("\n", "\\n") + "'"
    )


def format_literals(values: Iterable[str]) -> str:
    """Format ``values`` as comma-separated literals for a SQL list or array.

    Empty input yields a null literal, which never matches any value.
    """
    return ", ".join(map(literal, values)) or "string(NULL)"


def quote_identifier(name: str) -> str:
    """Escape and quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"
