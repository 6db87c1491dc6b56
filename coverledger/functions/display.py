"""Display formatters. All are locale-independent and never return null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverledger.functions.columns import (
    ColumnOrName,
    as_column,
    null_to_blank,
    null_to_zero,
)


def grouped_digits(number: ColumnOrName) -> Column:
    """Format as an integer with comma thousands separators, rounding half away from zero. Null becomes ``0``."""
    return F.format_number(F.round(null_to_zero(number)).cast("decimal(38,0)"), 0)


def percent_text(ratio: ColumnOrName) -> Column:
    """Format a ratio as a percentage with two decimal places, such as ``27.50%``. Null becomes ``''``."""
    percent = (as_column(ratio).cast("decimal(30,4)") * 100).cast("decimal(32,2)")
    return null_to_blank(F.concat(percent.cast("string"), F.lit("%")))


def plain_text(value: ColumnOrName) -> Column:
    """Cast a value to string, with dates formatted as ``yyyy-MM-dd``. Null becomes ``''``."""
    return null_to_blank(as_column(value).cast("string"))
