"""Export one workbook of all reports per regional director, containing only that director's rows.

Rows are partitioned by director name, case-insensitively. Rows without a director go to the workbook keyed by ``''``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.columns import null_to_blank
from coverledger.plans.publishing.presentation import (
    RATIO,
    REPORT_STYLES,
    get_column_headings,
    sort_report,
    get_measure_columns,
)
from coverledger.session import run_concurrently
from coverledger.sources import workbook_sink
from coverledger.sources.storage import write_table
from coverledger.sources.workbook_sink import (
    MAX_ROWS_PER_SHEET,
    SheetSpec,
    WorkbookManifest,
)
from coverledger.sources.workbooks import OK, read_grids

TOTALS_SCHEMA = (
    "director string, report string, measure string, row_count bigint, total double"
)


class RegionalWorkbooks(NamedTuple):
    """The manifest of the written workbooks and the report name for each of its tables."""

    reports: Sequence[str]
    workbooks: WorkbookManifest


def write_workbooks(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    root: str,
    settings: Settings,
    capacity: int = MAX_ROWS_PER_SHEET,
) -> RegionalWorkbooks:
    """Write the files to ``root/workbooks`` and an index of their directors and sheets to ``root/workbook_index``."""
    labels = settings.labels
    report_names = list(reports)

    def prepare_sheet(name: str) -> tuple[SheetSpec, DataFrame]:
        report = sort_report(name, reports[name])
        if "renewal_status" in report.columns:
            report = report.replace(labels.status_words(), subset=["renewal_status"])
        ratios = (
            {RATIO: ("premium_renewed", "premium_due")}
            if RATIO in report.columns
            else {}
        )
        column_specs = (
            get_column_headings(name, report, labels),
            get_measure_columns(report),
            ratios,
        )
        tab = SheetSpec(
            labels.tab(name),
            *column_specs,
            REPORT_STYLES[name].label_column,
            labels.total,
        )
        return tab, workbook_sink.materialize_sheet_rows(
            report, tab, null_to_blank(F.upper("sd_name"))
        )

    tables = run_concurrently(
        spark, *(partial(prepare_sheet, name) for name in report_names)
    )
    manifest = workbook_sink.write_workbooks(tables, f"{root}/workbooks", capacity)
    report_col = F.lit(report_names)[F.col("table")].alias("report")
    index = manifest.sheets.select(
        F.col("reader").alias("director"), "file", report_col, "sheet", "rows"
    )
    write_table(index, f"{root}/workbook_index")
    return RegionalWorkbooks(report_names, manifest)


def read_totals(books: RegionalWorkbooks) -> DataFrame:
    """Read ``row_count`` and ``total`` per ``director``, ``report`` and ``measure`` back from the written files.

    ``total`` is the sum of the total rows, identified as the last row of each sheet, and is null if there are no
    data rows. An unreadable sheet fails the job.
    """
    _, tabs, sheets = books.workbooks
    spark = sheets.sparkSession
    # Safe to collect: one sheet name per report, plus one per million rows for the director with the most rows.
    if not (
        sheet_names := [name for (name,) in sheets.select("sheet").distinct().collect()]
    ):
        return spark.createDataFrame([], TOTALS_SCHEMA)
    grids = read_grids(workbook_sink.read_workbook_chunks(books.workbooks), sheet_names)
    checked_row_idx = F.when(grids.status == OK, grids.row_idx).otherwise(
        F.raise_error(F.concat(F.lit("cannot read "), "file"))
    )
    sheet_stats = grids.groupBy("file", "sheet").agg(
        F.count(checked_row_idx).alias("lines"),
        F.max_by("cells", "row_idx").alias("last"),
    )

    measure_positions = F.array(
        *(F.create_map(*_measure_positions(tab)) for tab in tabs)
    )[F.col("table")]
    sheet_measures = sheets.join(sheet_stats, ["file", "sheet"], "left").select(
        F.col("reader").alias("director"),
        F.lit(list(books.reports))[F.col("table")].alias("report"),
        F.explode(measure_positions).alias("measure", "at"),
        *("lines", "last"),
    )
    return sheet_measures.groupBy("director", "report", "measure").agg(
        F.expr("sum(if(lines = 1, 0, lines - 2)) AS row_count"),
        F.expr(
            "double(sum(if(lines = 1, NULL, CAST(last[at] AS decimal(38,6))))) AS total"
        ),
    )


def _measure_positions(tab: SheetSpec) -> list:
    return [
        F.lit(item)
        for measure in tab.measures
        for item in (measure, tab.place(measure))
    ]
