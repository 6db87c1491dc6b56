"""Test labelled reports against a plain Python reference implementation of the display formatting."""

from __future__ import annotations

from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import pytest

from coverledger.expected_sql import load_expected_sql
from coverledger.labels import STATUS_WORDS, TOTAL_LABEL, Labels
from coverledger.plans.publishing import bundle, presentation
from coverledger.plans.publishing.presentation import MEASURES, ROW_IDS
from tests.comparison import run_sql
from tests.scenario import SALES, SETTINGS, inputs


def format_display_value(column: str, value: object) -> str:
    if column in MEASURES:
        return f"{int(Decimal(str(value or 0)).quantize(1, ROUND_HALF_UP)):,}"
    if value is None:
        return ""
    if column == "renewal_ratio":
        return (
            f"{(Decimal(str(value)) * 100).quantize(Decimal('0.01'), ROUND_HALF_UP)}%"
        )
    return STATUS_WORDS[value] if column == "renewal_status" else str(value)


def reference_cells(data_dir: str, report: str) -> Counter:
    columns, sql_rows = run_sql(data_dir, load_expected_sql(report))
    rows = [dict(zip(dict(columns), row)) for row in sql_rows]
    names = [name for name, _ in columns if name not in ROW_IDS]
    total_row = {
        name: sum(Decimal(str(row[name] or 0)) for row in rows)
        for name in names
        if name in MEASURES
    }
    total_row["renewal_ratio"] = (
        total_row["premium_renewed"] / total_row["premium_due"]
        if total_row.get("premium_due", 0) > 0
        else 0
    )
    default_label_column = "agent_name" if "agent_name" in names else "sd_name"
    total_row[
        "insured_name" if report == "renewal_detail" else default_label_column
    ] = TOTAL_LABEL
    rows_with_total = [*rows, total_row] if rows else []
    return Counter(
        (report, name, row is total_row, format_display_value(name, row.get(name)))
        for row in rows_with_total
        for name in names
    )


def test_name_matching_total_label_is_not_flagged_as_total(spark, tmp_path):
    tables = inputs(spark, sales=[{**SALES[0], "insured_name": TOTAL_LABEL}])
    cells_df = bundle.write_labelled(tables, str(tmp_path), SETTINGS).filter(
        "report = 'renewal_detail'"
    )
    names_df = cells_df.filter("column_name = 'insured_name'").select(
        "is_total", "value", "cells"
    )
    assert sorted(names_df.collect()) == [
        (False, TOTAL_LABEL, 1),
        (True, TOTAL_LABEL, 1),
    ]


def test_rejects_duplicate_column_headings(spark):
    with pytest.raises(ValueError, match="same heading"):
        presentation.get_column_headings(
            "agent_tracker", inputs(spark).roster, Labels(headings={"title": "Code"})
        )
