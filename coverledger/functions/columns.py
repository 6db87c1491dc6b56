"""General-purpose helpers for building column expressions."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str

FINGERPRINT_COLUMNS = ("print_high", "print_low")


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def unique_column_name(base_name: str, *dfs: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in the DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    while base_name.lower() in existing_names:
        base_name += "_"
    return base_name


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Evaluates to false if there are none."""
    return reduce(or_, list(conditions) or [F.lit(False)])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Evaluates to true if there are none."""
    return reduce(and_, list(conditions) or [F.lit(True)])


def first_match(cases: Iterable[tuple[Column, Any]], otherwise: Any = None) -> Column:
    """Return the value of the first matching ``(condition, value)`` pair, or ``otherwise`` if none matches."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            F.when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return F.lit(otherwise) if case_expr is None else case_expr.otherwise(otherwise)


def null_to_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def null_to_blank(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null, so that empty join keys never match each other."""
    return F.nullif(text, F.lit(""))


def total(value: ColumnOrName) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return null_to_zero(F.sum(value))


def totals(*names: str) -> list[Column]:
    """Return the :func:`total` of each named column, aliased to its original name."""
    return [F.expr(f"coalesce(sum(`{name}`), 0) AS `{name}`") for name in names]


def list_position(text: ColumnOrName, values: Iterable[str]) -> Column:
    """Return the 1-based position of ``text`` in ``values``, or null if it is not found."""
    return F.nullif(F.array_position(F.lit(list(values)), as_column(text)), F.lit(0))


def fingerprint(*values: ColumnOrName) -> list[Column]:
    """Hash the values into two 64-bit columns, for shuffles that only need to test equality.

    With 128 bits in total, the risk of a collision is negligible at any realistic row count.
    The hash ignores nulls; if their position matters, pass it as an additional value.
    """
    return [
        F.xxhash64(F.lit(name), *values).alias(name) for name in FINGERPRINT_COLUMNS
    ]
