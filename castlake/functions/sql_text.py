"""Quoting helpers for SQL statements that cannot be parameterized, such as view definitions."""


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str | None) -> str:
    """Quote a SQL string literal, escaping ``${...}`` to prevent variable substitution."""
    if text is None:
        return "NULL"
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"
