"""Scheduled pipeline that publishes the daily reports from the raw sales workbooks, staff list and rate card.

Each run publishes one edition (see :mod:`coverledger.plans.publishing.editions`). Its eight reports, ``totals``,
``changes`` and ``run_counts`` are for consumers; ``intake`` retains the source data and the excluded rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.plans.intake import deliveries, inventory, lists
from coverledger.plans.intake.cleaning import clean_roster
from coverledger.plans.intake.loading import count_sales, load_sales
from coverledger.plans.intake.sheets import ROW_KEY
from coverledger.plans.intake.staging import stage_tabs
from coverledger.plans.publishing.bundle import WRITERS, write_reports
from coverledger.plans.publishing.changes import write_change_tables
from coverledger.plans.publishing.editions import new_edition
from coverledger.plans.publishing.reports import Reports
from coverledger.session import run_concurrently
from coverledger.sources.storage import write_table
from coverledger.sources.tables import Inputs, MissingInputError


def run_reports(
    grid: DataFrame,
    staff: DataFrame,
    rates: DataFrame,
    root: str,
    settings: Settings,
    file_format: str = "parquet",
) -> DataFrame:
    """Stage and clean fetched sheet rows, publish the reports, and return their totals and the input counts."""
    with new_edition(grid.sparkSession, root, settings) as edition:
        intake_dir = f"{edition}/intake"
        sales, roster = run_concurrently(
            grid.sparkSession,
            lambda: load_sales(
                stage_tabs(grid, intake_dir).select(*grid.columns), intake_dir, settings
            ),
            lambda: write_clean_roster(staff, edition, settings),
        )
        return publish_cleaned(
            Inputs(sales, roster, rates), edition, settings, file_format
        )


def run_reports_from_workbooks(
    files: Inputs, root: str, settings: Settings, file_format: str = "parquet"
) -> DataFrame:
    """Run the same pipeline as :func:`run_reports`, with all three inputs given as tables of delivered xlsx files.

    The counts include ``rows``, ``missing_books`` and ``fallback_books`` (loaded from an older copy) for each input,
    plus ``bad_cells`` for the rate card. Missing workbooks fail the run only if an input has no usable workbook.
    """
    spark = files.sales.sparkSession
    with new_edition(spark, root, settings) as edition:
        intake_dir = f"{edition}/intake"
        load_tasks = (
            partial(inventory.load_input, *item, intake_dir, settings)
            for item in files._asdict().items()
        )
        sales, staff, rates = run_concurrently(spark, *load_tasks)
        loaded_inputs = dict(zip(Inputs._fields, (sales, staff, rates)))
        inventory.write_inventory(loaded_inputs, intake_dir)
        bad_cells_expr = (
            "coalesce(sum(size(array_remove(split(bad_fields, ','), ''))), 0)"
        )
        counts = [
            *(_delivery_counts(*item, edition) for item in loaded_inputs.items()),
            rates.rows.selectExpr("'rates'", "'bad_cells'", bad_cells_expr),
        ]
        roster = write_clean_roster(
            lists.with_row_number(staff, "row_no"), edition, settings
        )
        cleaned = Inputs(
            sales.rows,
            roster,
            rates.rows.withColumn("rate_row", F.struct("path", "row_idx")),
        )
        return publish_cleaned(
            cleaned, edition, settings, file_format, reduce(DataFrame.union, counts)
        )


def write_clean_roster(staff: DataFrame, edition: str, settings: Settings) -> DataFrame:
    """Clean the staff list and write it to the edition's ``intake`` directory."""
    return write_table(clean_roster(staff, settings), f"{edition}/intake/roster")


def publish_cleaned(
    cleaned: Inputs,
    edition: str,
    settings: Settings,
    file_format: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Write the reports and ``counts`` (input row counts by default), and return the totals and counts."""
    sales, roster, rates = cleaned
    if counts is None:
        row_counts = [
            count_sales(sales),
            roster.selectExpr("'roster'", "count(*)"),
            rates.selectExpr("'rates'", "count(*)"),
        ]
        counts = reduce(DataFrame.union, row_counts).selectExpr(
            "'inputs' AS report", "measure", "row_count"
        )
    # A sale's position in its workbook is its unique key and tiebreaker, like the entry number in the ledger.
    ledger = sales.withColumn("entry_id", F.struct(*ROW_KEY))
    reports = Reports(
        Inputs(ledger, roster.withColumnRenamed("row_no", "staff_row"), rates),
        settings,
        share_work=True,
    )
    totals, stored_counts = run_concurrently(
        sales.sparkSession,
        lambda: write_edition_reports(
            sales.sparkSession, reports, edition, settings, file_format
        ),
        lambda: write_table(counts.coalesce(1), f"{edition}/run_counts"),
    )
    return totals.unionByName(stored_counts, allowMissingColumns=True)


def write_edition_reports(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    edition: str,
    settings: Settings,
    file_format: str = "parquet",
) -> DataFrame:
    """Write the reports to a new edition, with change tables for Parquet output, and return their totals."""
    totals = write_reports(spark, reports, edition, settings, file_format)
    if WRITERS[file_format] is write_table:
        write_change_tables(spark, edition)
    return totals


def _delivery_counts(
    name: str, delivery: deliveries.Delivery, edition: str
) -> DataFrame:
    """Count an input's rows, missing workbooks and fallback workbooks. Raise if it has no usable workbook."""
    count_exprs = (
        "count(priority)",
        "count_if(priority IS NULL)",
        "count_if(priority > first_priority)",
    )
    usable_count, missing_count, fallback_count = delivery.books.selectExpr(
        *count_exprs
    ).first()
    if not usable_count:
        raise MissingInputError(
            f"input {name} has no working book; the files tried are listed in {edition}/intake"
        )
    measures_expr = f"stack(3, 'rows', size, 'missing_books', {missing_count}L, 'fallback_books', {fallback_count}L)"
    row_count_df = delivery.rows.selectExpr("count(*) AS size")
    return row_count_df.selectExpr(
        f"'{name}' AS report", f"{measures_expr} AS (measure, row_count)"
    )
