"""Parsing and exact arithmetic for manually entered monetary amounts."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverledger.functions.columns import ColumnOrName, as_column

# Fits any bigint while leaving enough precision for multiplication.
AMOUNT_DECIMAL_TYPE = "decimal(19,0)"

# There is no decimal point if three or more digits follow the last dot, or one of several dots has no preceding digit.
_NO_DECIMAL_POINT = r"\.\d{3,}+\z|\.\.|^\..*\."


def parse_money(text: ColumnOrName, thousands_below: int = 1000) -> Column:
    """Parse a Vietnamese currency string such as ``1.234.567 đ`` or ``1.234,50`` into an integer amount.

    Only digits and separators are parsed, so signs are dropped. Values below ``thousands_below`` are interpreted as
    thousands. Rounds half to even. Returns null if there are no digits or the amount overflows bigint.
    """
    text = as_column(text)
    commas_as_dots = F.translate(F.regexp_replace(text, "[^0-9,]+", ""), ",", ".")
    normalized = F.when(text.contains(","), commas_as_dots).otherwise(
        F.regexp_replace(text, "[^0-9.]+", "")
    )
    decimal_text = F.when(
        normalized.rlike(_NO_DECIMAL_POINT), F.replace(normalized, F.lit("."))
    ).otherwise(F.regexp_replace(normalized, r"\.(?=\d*+\.)", ""))
    amount = decimal_text.try_cast("decimal(22,2)")
    return F.bround(
        amount * F.when(amount < thousands_below, 1000).otherwise(1)
    ).try_cast("bigint")


def share(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator`` as a double, or null unless the denominator is positive."""
    denominator = as_column(denominator)
    return F.when(denominator > 0, as_column(numerator).cast("double") / denominator)


def rounded_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide two integers to four decimal places, rounding half away from zero; 0 unless ``denominator`` is positive.

    Uses integer division because floating-point error can round ties in the wrong direction.
    """
    numerator = as_column(numerator).cast(AMOUNT_DECIMAL_TYPE)
    denominator = as_column(denominator).cast(AMOUNT_DECIMAL_TYPE)
    rounding_offset = F.when(numerator < 0, -denominator).otherwise(denominator)
    basis_points = F.call_function(
        "div", numerator * 20000 + rounding_offset, denominator * 2
    )
    return F.when(denominator > 0, basis_points).otherwise(0) * Decimal("0.0001")
