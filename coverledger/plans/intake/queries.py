"""Intake queries over a directory of tables. Queries that write use a temporary directory unless given ``output_dir``.

Queries that read delivered workbooks accept ``locations``: directories or files, in priority order, to read instead of
the table. ``identity`` then groups files into books; see :func:`coverledger.sources.folders.read_deliveries`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger.config import DEFAULTS, Settings
from coverledger.functions import money
from coverledger.functions.text import normalize_contract, squeeze
from coverledger.plans.intake import (
    cleaning,
    deliveries,
    fetches,
    lists,
    loading,
    quality,
    sheets,
    staging,
)
from coverledger.schemas import PAID_MONTH
from coverledger.sources import workbooks
from coverledger.sources.folders import (
    BookGrouping,
    delivered_files,
    read_workbook_folder,
)
from coverledger.sources.layouts import SALES_LAYOUTS
from coverledger.sources.storage import (
    materialize,
    resolve_output_dir,
    write_quality_issues,
    write_table,
)
from coverledger.sources.tables import Tables


def stage_sheets(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Stage a raw snapshot of every tab, padded to a uniform width, so any value can be traced to its source cell."""
    staged_tabs = staging.stage_tabs(
        Tables(spark, data_dir).sheet_rows, resolve_output_dir(spark, output_dir)
    )
    return staging.explode_staged_cells(staged_tabs)


def detect_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the header row in tabs that have title rows above it."""
    searchable_layouts = [layout for layout in SALES_LAYOUTS if layout.header_words]
    tabs = sheets.describe_tabs(Tables(spark, data_dir).sheet_rows, searchable_layouts)
    return tabs.select(*sheets.TAB_KEY, "header_idx", "detected", "data_rows")


def validate_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each book's seven tabs to catch schema drift or missing tabs before sales are lost."""
    return sheets.validate_layouts(Tables(spark, data_dir).sheet_rows)


def conform_sales(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Conform the seven sales tab layouts to a common schema, and report the rejected tabs."""
    grid = Tables(spark, data_dir).sheet_rows
    return sheets.conform_sales(
        grid, sheets.validate_tabs(grid, resolve_output_dir(spark, output_dir))
    )


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each manually entered date in the staff list is parsed."""
    return cleaning.parse_staff_dates(Tables(spark, data_dir).staff)


def parse_money(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Show how each manually entered premium in the sales books is parsed."""
    amount = money.parse_money("amount", settings.thousands_below)
    return _read_raw_sales(spark, data_dir).select(
        *sheets.ROW_KEY, F.col("amount").alias("raw"), amount.alias("amount")
    )


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized seller, insured name and contract number of each sale."""
    return _read_raw_sales(spark, data_dir).select(
        *sheets.ROW_KEY,
        squeeze("seller_ref").alias("seller_ref"),
        squeeze("insured_name").alias("insured_name"),
        normalize_contract("contract_no").alias("contract_no"),
    )


def rejected_cells(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Quarantine unparseable dates and amounts, and refunds parsed as sales, for the branches to fix."""
    invalid_cells = cleaning.find_rejected_cells(
        _read_raw_sales(spark, data_dir), settings
    )
    return write_quality_issues(
        invalid_cells,
        f"{resolve_output_dir(spark, output_dir)}/quarantine",
        "cells to correct",
    )


def clean_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all books' sales with parsed dates, integer amounts and normalized text, and record the row counts."""
    sales = loading.load_sales(
        Tables(spark, data_dir).sheet_rows,
        resolve_output_dir(spark, output_dir),
        settings,
    )
    return sales.drop(PAID_MONTH)


def clean_roster(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the staff list with parsed dates, standardized channel names and join keys for matching sales."""
    roster = cleaning.clean_roster(Tables(spark, data_dir, check=True).staff, settings)
    return write_table(roster, f"{resolve_output_dir(spark, output_dir)}/roster")


def merge_sheet_fetches(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Merge every fetch into a persisted table that tracks when each row was inserted and last updated."""
    merged_rows = fetches.merge_fetches(
        Tables(spark, data_dir).sheet_rows, resolve_output_dir(spark, output_dir)
    )
    return merged_rows.selectExpr(
        *sheets.ROW_KEY,
        "array_join(cells, '|', '') AS row_text",
        "inserted_at",
        "updated_at",
        "updates",
    )


def sheet_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unchanged, added and removed rows per fetch, to explain why a metric differs between two runs."""
    return fetches.count_sheet_changes(Tables(spark, data_dir).sheet_rows)


def corrected_sales(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the sales that were removed, or whose premium or seller changed, since the previous fetch."""
    return quality.corrected_sales(Tables(spark, data_dir).sheet_rows, settings)


def book_scorecard(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each book's share of commission-eligible sales, and why the rest are ineligible."""
    tables = Tables(spark, data_dir)
    return quality.book_scorecard(
        tables.sheet_rows, tables.staff, tables.rates, settings
    )


def read_workbooks(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """List the non-empty cells of the sales tabs in every delivered xlsx file, along with any read errors.

    If ``folder`` is given, the xlsx files under it are read instead of the deliveries table.
    """
    if folder:
        files = read_workbook_folder(spark, folder)
    else:
        files = Tables(spark, data_dir).workbook_files.select("path", "content")
    return workbooks.explode_grid_cells(
        workbooks.read_grids(files, deliveries.SALES_TABS)
    )


def first_available_source(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    locations: Sequence[str] = (),
    identity: BookGrouping | None = None,
) -> DataFrame:
    """Select each book's first valid file in priority order, and report the books that have none."""
    files = delivered_files(spark, data_dir, "sales", locations, identity)
    return deliveries.select_source_files(
        files, resolve_output_dir(spark, output_dir)
    ).drop("first_priority")


def load_workbook_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    locations: Sequence[str] = (),
    identity: BookGrouping | None = None,
) -> DataFrame:
    """Clean and load each book's first valid xlsx file into the sales table, overwriting the book's existing rows."""
    files = delivered_files(spark, data_dir, "sales", locations, identity)
    return deliveries.load_workbook_sales(
        files, resolve_output_dir(spark, output_dir), settings
    ).rows.drop(PAID_MONTH)


def read_staff_workbook(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    locations: Sequence[str] = (),
    identity: BookGrouping | None = None,
) -> DataFrame:
    """Read each branch's staff list as strings from its latest complete delivery, and report failed files."""
    files = delivered_files(spark, data_dir, "roster", locations, identity)
    return lists.read_staff_lists(
        files, resolve_output_dir(spark, output_dir), settings
    ).rows


def read_rate_card(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    locations: Sequence[str] = (),
    identity: BookGrouping | None = None,
) -> DataFrame:
    """Read each insurer's commission rates from its delivered workbooks, and quarantine unparseable cells."""
    files = delivered_files(spark, data_dir, "rates", locations, identity)
    return lists.read_rate_cards(
        files, resolve_output_dir(spark, output_dir), settings
    ).rows


def _read_raw_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = Tables(spark, data_dir).sheet_rows
    return sheets.conform_sales(grid, materialize(sheets.describe_tabs(grid)))
