"""Parsers for spreadsheet-stored and manually entered numbers, such as ``0.1``, ``0,1``, ``1E-1`` or ``10 %``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverledger.functions.sql_text import literal

_NUMBER_PATTERN = literal(
    r"^(-?[0-9]+)(?:[.,]([0-9]+))?(?:[eE]([-+]?[0-9]+))?(?: *%)?\z"
)


def parse_decimal(column: str, decimal_type: str) -> Column:
    """Parse a string as ``decimal_type``, with exact rounding half away from zero. Returns null for invalid input."""
    digits, exponent = _digits_and_exponent(column)
    value = f"try_cast({digits} || 'E' || ({exponent} - if(endswith({column}, '%'), 2, 0)) AS {decimal_type})"
    return F.expr(f"CASE WHEN {column} RLIKE {_NUMBER_PATTERN} THEN {value} END")


def parse_integer(column: str) -> Column:
    """Parse a string as an int. Returns null for invalid input, percentages and non-integer values."""
    digits, exponent = _digits_and_exponent(column)
    is_integer = (
        f"{exponent} + length({digits}) - length(trim(TRAILING '0' FROM {digits})) >= 0"
    )
    value = F.when(
        F.expr(f"NOT endswith({column}, '%') AND {is_integer}"),
        parse_decimal(column, "decimal(10,0)"),
    )
    return value.try_cast("int")


def _digits_and_exponent(column: str) -> tuple[str, str]:
    """Return SQL expressions for the number's signed integer significand and its base-10 exponent."""
    integer_part, fraction, exponent = (
        f"regexp_extract({column}, {_NUMBER_PATTERN}, {group})" for group in (1, 2, 3)
    )
    digits = f"({integer_part} || {fraction})"
    # Clamp the exponent: beyond this bound the value overflows or rounds to zero anyway, and evaluating it could hang.
    bound = f"(length({column}) + 40)"
    clamped_exponent = f"int(least(greatest(coalesce(try_cast({exponent} AS double), 0), -{bound}), {bound}))"
    return (
        digits,
        f"if({digits} RLIKE '[1-9]', {clamped_exponent} - length({fraction}), 0)",
    )
