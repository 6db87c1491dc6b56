"""Ingestion of sales books delivered as xlsx files, each with several candidate locations."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger import schemas
from coverledger.config import Settings
from coverledger.functions.dates import month_of
from coverledger.operators.joins import skew_join
from coverledger.plans.intake import cleaning, sheets
from coverledger.session import run_concurrently
from coverledger.sources import workbooks
from coverledger.sources.incremental import KeyedTable
from coverledger.sources.layouts import WORKBOOK_LAYOUTS
from coverledger.sources.storage import materialize, write_quality_issues, write_table

SALES_TABS = tuple(layout.sheet for layout in WORKBOOK_LAYOUTS)
FILE_KEY = ["book_id", "priority", "path"]

WORKBOOK_SALES: schemas.Schema = {
    "book_id": "bigint",
    "path": "string",
    **schemas.CLEAN_SALES,
}


class Delivery(NamedTuple):
    """Result of loading one input: its ``rows``, their source ``files`` and its ``books``.

    Each book has the ``priority`` of its selected file (null if none is valid) and the ``first_priority`` attempted.
    ``attempts`` lists every file with its ``problem``, which is null for valid files.
    """

    rows: DataFrame
    files: DataFrame
    books: DataFrame
    attempts: DataFrame


def select_source_files(
    files: DataFrame, root: str, mode: str = "errorifexists"
) -> DataFrame:
    """Select each book's first valid workbook in priority order, and count the failed attempts before it.

    A book with no valid file is returned with a null ``path``. Audit tables are written under ``root`` by
    :func:`write_file_audit`. Only validation results are shuffled, never file contents.
    """
    return _select_first_valid(_probe_files(files), root, mode)


def _probe_files(files: DataFrame) -> DataFrame:
    probed = workbooks.with_sheet_counts(files.withColumn("size", F.length("content")))
    return materialize(probed).withColumn(
        "problem", F.when(F.isnull("tabs"), workbooks.classify_file_error("size"))
    )


def _select_first_valid(attempts: DataFrame, root: str, mode: str) -> DataFrame:
    first_valid = attempts.groupBy("book_id").agg(
        F.expr(
            "min(struct(priority, path, tabs)) FILTER (WHERE tabs IS NOT NULL) AS chosen"
        )
    )
    tried = skew_join(attempts, first_valid, "book_id").filter(
        "chosen IS NULL OR struct(priority, path, tabs) <= chosen"
    )
    selections = materialize(
        tried.groupBy("book_id", "chosen")
        .agg(
            F.expr("count_if(tabs IS NULL) AS failed_before"),
            F.min("priority").alias("first_priority"),
        )
        .select(
            "book_id",
            "chosen.path",
            "chosen.priority",
            "chosen.tabs",
            "failed_before",
            "first_priority",
        )
    )
    missing = selections.filter("path IS NULL").selectExpr(
        "book_id", "failed_before AS places_tried"
    )
    write_file_audit(
        attempts, tried, selections.filter("path IS NOT NULL"), missing, root, mode
    )
    return selections


def write_file_audit(
    attempts: DataFrame,
    tried: DataFrame,
    used: DataFrame,
    missing: DataFrame,
    root: str,
    mode: str = "errorifexists",
) -> None:
    """Write a delivery's audit tables under ``root``.

    ``files_used`` lists selected files, ``failed_files`` failed attempts, and ``unlisted_files`` files with no book.
    ``missing_inputs`` lists books with no valid file.
    """
    failed = tried.filter("problem IS NOT NULL").select(*FILE_KEY, "problem")
    unlisted = attempts.filter("book_id IS NULL").select("priority", "path")
    run_concurrently(
        used.sparkSession,
        lambda: write_table(used.select(*FILE_KEY), f"{root}/files_used", mode),
        lambda: write_quality_issues(
            failed, f"{root}/failed_files", "files that do not work", mode
        ),
        lambda: write_quality_issues(
            unlisted, f"{root}/unlisted_files", "files that belong to no book", mode
        ),
        lambda: write_quality_issues(
            missing, f"{root}/missing_inputs", "books without a working copy", mode
        ),
    )


def workbook_sales_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the sales table that :func:`load_workbook_sales` writes under ``root``, partitioned by payment month."""
    schema = {**WORKBOOK_SALES, **schemas.STORED_SALES}
    return KeyedTable(
        spark, f"{root}/workbook_sales", schema, ["book_id"], schemas.PAID_MONTH
    )


def load_workbook_sales(files: DataFrame, root: str, settings: Settings) -> Delivery:
    """Clean and load each book's first valid file into the sales table under ``root``, returned as ``rows``.

    Reloading a book replaces its rows; a book with no valid file keeps its existing rows. Each load
    writes its file audit and its unreadable and rejected tabs to its own directory under ``findings``.
    """
    table = workbook_sales_table(files.sparkSession, root)
    audit_dir = f"{root}/findings/load={table.next_number()}"
    attempts = _probe_files(files)
    books = _select_first_valid(attempts, audit_dir, "overwrite")
    selected_files = books.filter("path IS NOT NULL")
    contents = files.join(selected_files, FILE_KEY, "left_semi").select(
        "book_id", "path", "content"
    )
    decoded = materialize(workbooks.read_grids(contents, SALES_TABS))

    is_readable = F.col("status") == workbooks.OK
    unreadable_tabs = decoded.filter(~is_readable).select("book_id", "path", "sheet")
    write_quality_issues(
        unreadable_tabs,
        f"{audit_dir}/broken_tabs",
        "tabs that could not be read",
        "overwrite",
    )

    # A file holds the only snapshot of its tabs, so any constant works as the fetch timestamp.
    grid = (
        decoded.filter(is_readable)
        .drop("status")
        .withColumn("fetched_at", F.expr("TIMESTAMP_NTZ '1970-01-01'"))
    )
    tabs = sheets.validate_tabs(grid, audit_dir, WORKBOOK_LAYOUTS, "overwrite")
    sales = cleaning.clean_sales(
        sheets.conform_sales(grid, tabs, keep=["path"]), settings
    )
    table.replace(
        sales.withColumn(schemas.PAID_MONTH, month_of("paid_date")),
        also_clear=selected_files,
    )
    return Delivery(table.read(), selected_files, books, attempts)
