"""Helpers for rendering rule tables as SQL strings.

Every ``Column`` operation takes several JVM round trips, so expressions with hundreds of parts are
built as SQL strings and passed to Spark once.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date


def literal(value: str | date) -> str:
    """Render a string or date as an escaped SQL literal."""
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    # Escape the brace to prevent Spark's ${...} variable substitution.
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def case(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """Build a CASE expression that returns the value of the first matching ``(condition, value)`` pair."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {value}" for condition, value in branches
    )
    return f"CASE {when_clauses} ELSE {otherwise} END" if when_clauses else otherwise


def either(conditions: Iterable[str]) -> str:
    """Combine SQL conditions with OR. Evaluates to false if there are none."""
    return f"({' OR '.join(conditions) or 'false'})"


def text_match(
    expr: str, exact_values: Iterable[str] = (), containing: Iterable[str] = ()
) -> str:
    """Build a predicate that checks whether ``expr`` is in ``exact_values`` or has any substring in ``containing``."""
    values_sql = ", ".join(map(literal, exact_values))
    in_conditions = [f"{expr} IN ({values_sql})"] if values_sql else []
    return either(
        in_conditions
        + [f"contains({expr}, {literal(substring)})" for substring in containing]
    )
