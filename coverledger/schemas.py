"""Schema definitions and validation for the input and cleaned tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

Schema = Mapping[str, str]

SALE: Schema = {
    "paid_date": "date",
    "seller_ref": "string",
    "product": "string",
    "provider": "string",
    "amount": "bigint",
    "sale_channel": "string",
    "line": "string",
    "contract_no": "string",
    "insured_name": "string",
    "insured_dob": "date",
    "buyer_name": "string",
    "start_date": "date",
    "end_date": "date",
    "seq_no": "string",
    "customer_phone": "string",
    "buyer_dob": "date",
    "plan": "string",
    "plate": "string",
}

LEDGER: Schema = {"entry_id": "bigint", "entered_at": "timestamp_ntz", **SALE}

CLEAN_SALES: Schema = {
    "book_id": "bigint",
    "sheet": "string",
    "row_idx": "bigint",
    **SALE,
    "reassigned": "boolean",
}

# Partition column for cleaned sales: the first day of the payment month.
PAID_MONTH = "paid_month"
STORED_SALES: Schema = {**CLEAN_SALES, PAID_MONTH: "date"}

CLEAN_ROSTER: Schema = {
    "row_no": "bigint",
    "agent_code": "string",
    "agent_name": "string",
    "phone": "string",
    "title": "string",
    "status": "string",
    "channel_raw": "string",
    "channel": "string",
    "team_code": "string",
    "sm_name": "string",
    "sd_name": "string",
    "sd_code": "string",
    "referrer_phone": "string",
    "hire_date": "date",
    "title_date": "date",
    "dob": "date",
}

ROSTER: Schema = {
    "staff_row": "bigint",
    **{
        name: dtype
        for name, dtype in CLEAN_ROSTER.items()
        if name not in ("row_no", "channel_raw")
    },
}

STAFF_SHEET: Schema = {
    "row_no": "bigint",
    **{name: "string" for name in CLEAN_ROSTER if name not in ("row_no", "channel")},
}

RATE_CARD: Schema = {
    "rate_row": "bigint",
    "provider": "string",
    "product": "string",
    "valid_from": "date",
    "valid_to": "date",
    "bonus_rate": "decimal(9,6)",
    "sm_or_rate": "decimal(9,6)",
    "sd_or_rate": "decimal(9,6)",
    "sm_io_rate": "decimal(9,6)",
    "sd_io_rate": "decimal(9,6)",
    "contest": "int",
}

SHEET_ROWS: Schema = {
    "book_id": "bigint",
    "sheet": "string",
    "fetched_at": "timestamp_ntz",
    "row_idx": "bigint",
    "cells": "array<string>",
}

WORKBOOK_FILES: Schema = {
    "path": "string",
    "book_id": "bigint",
    "priority": "int",
    "content": "binary",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def columns_of_type(schema: Schema, type_prefix: str) -> list[str]:
    """Return the names of columns whose type starts with ``type_prefix``, in schema order."""
    return [name for name, dtype in schema.items() if dtype.startswith(type_prefix)]


def validate_schema(df: DataFrame, schema: Schema, table_name: str) -> None:
    """Check ``df`` against ``schema``, raising a :class:`SchemaError` that lists any missing or mistyped columns."""
    actual_types = dict(df.dtypes)
    errors = [
        (
            f"column {name} is {actual_types[name]}, not {expected_type}"
            if name in actual_types
            else f"column {name} is missing"
        )
        for name, expected_type in schema.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
