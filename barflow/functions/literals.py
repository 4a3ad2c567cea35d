"""Render Python values as SQL literals."""

import datetime
import re
from collections.abc import Sequence


def literal(value: str | bool | int | float | datetime.date | Sequence) -> str:
    """Render a SQL literal. Lists and tuples become arrays, and floats become doubles rather than decimals."""
    if isinstance(value, str):
        # Escape ${name}, since Spark applies variable substitution even inside quotes.
        return (
            "'"
            + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
            + "'"
        )
    if isinstance(value, datetime.date):
        return f"date'{value.isoformat()}'"
    if isinstance(value, float):
        return f"{float(value)!r}D"
    if isinstance(value, int):
        return str(value)
    return f"array({', '.join(map(literal, value))})"


def is_in(value: str, choices: Sequence) -> str:
    return f"{value} in ({', '.join(map(literal, choices))})"


def interpolate_columns(template: str) -> str:
    """Build an expression that replaces each ``$column`` in ``template`` with that column's value."""
    parts = re.split(r"\$(\w+)", template)
    return f"concat({', '.join(f'string({p})' if i % 2 else literal(p) for i, p in enumerate(parts))})"
