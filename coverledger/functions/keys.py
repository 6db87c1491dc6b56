"""Normalized join keys for inconsistently entered values. A missing or empty key is null and never matches."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverledger.functions.columns import ColumnOrName, as_column, blank_to_null
from coverledger.functions.text import fold_accents


def strip_leading_zeros(column: str) -> Column:
    """Strip leading zeros, which spreadsheets may add or drop."""
    return F.expr(f"trim(LEADING '0' FROM {column})")


def without_zeros(column: str) -> Column:
    """Build a join key from a phone number or team code by stripping leading zeros."""
    return blank_to_null(strip_leading_zeros(column))


def seller_key(column: str) -> Column:
    """Build a join key from a seller's phone, name or code, ignoring case and leading zeros."""
    return F.upper(without_zeros(column))


def plate_key(plate: ColumnOrName) -> Column:
    """Build a join key from a number plate, ignoring case and punctuation."""
    return blank_to_null(F.upper(F.regexp_replace(plate, r"[^\p{L}\p{N}]+", "")))


def match_key(text: ColumnOrName) -> Column:
    """Build a join key from an insurer or payee name, ignoring case and surrounding spaces."""
    return F.upper(F.trim(text))


def normalize_name(name: ColumnOrName) -> Column:
    """Lowercase a person's name and remove spaces and accents. Returns ``''`` if the name is missing."""
    return F.lower(fold_accents(name, drop_spaces=True))


def customer_key(
    birth_date: ColumnOrName = "insured_dob", name: ColumnOrName = "insured_name"
) -> Column:
    """Birth date and folded name, such as ``19900102đangthianh``. A missing part is left out."""
    dob_digits = F.replace(as_column(birth_date).cast("string"), F.lit("-"))
    return blank_to_null(F.concat_ws("", dob_digits, normalize_name(name)))
