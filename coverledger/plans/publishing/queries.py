"""Publishing queries over a directory of tables. Queries that write output default to a scratch directory."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime, time, timedelta
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from coverledger.config import DEFAULTS, Settings
from coverledger.operators import summaries
from coverledger.plans.commissions.detail import sales_detail
from coverledger.plans.commissions.pricing import COMMISSIONS
from coverledger.plans.publishing import (
    bundle,
    daily_run,
    presentation,
    regional,
    snapshots,
    views,
)
from coverledger.plans.publishing.reports import Reports
from coverledger.plans.renewals import follow_up
from coverledger.session import run_concurrently
from coverledger.sources.csv_files import write_csv
from coverledger.sources.folders import BookGrouping, delivered_files
from coverledger.sources.storage import materialize, resolve_output_dir
from coverledger.sources.tables import Inputs, Tables

# The local times of the three daily runs.
MORNING = time(7, 22)
AFTERNOON = time(16, 11)
CLOSING = time(17, 28)


def full_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the daily reports from the raw sales sheets, staff list and rate card, and return their totals."""
    tables = Tables(spark, data_dir, check=True)
    raw_inputs = tables.sheet_rows, tables.staff, tables.rates
    return daily_run.run_reports(
        *raw_inputs, resolve_output_dir(spark, output_dir), settings, file_format
    )


def workbook_report_run(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    file_format: str = "parquet",
    books: Sequence[str] = (),
    staff: Sequence[str] = (),
    rates: Sequence[str] = (),
    manifest: DataFrame | None = None,
    identities: Mapping[str, BookGrouping] | None = None,
) -> DataFrame:
    """Publish the daily reports directly from delivered xlsx files, and report stale or missing workbooks.

    ``books``, ``staff`` and ``rates`` list directories or files, in priority order, that override the delivery tables.
    Files are grouped into workbooks by the ``sales``, ``roster`` or ``rates`` entry in ``identities``,
    falling back to ``manifest``.
    """
    read_tasks = (
        partial(
            delivered_files,
            spark,
            data_dir,
            name,
            locations,
            (identities or {}).get(name, manifest),
        )
        for name, locations in zip(Inputs._fields, (books, staff, rates))
    )
    files = Inputs(*run_concurrently(spark, *read_tasks))
    return daily_run.run_reports_from_workbooks(
        files, resolve_output_dir(spark, output_dir), settings, file_format
    )


def labelled_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the eight reports with their display headings and labels, and count the written cells."""
    inputs = Tables(spark, data_dir, check=True).inputs
    return bundle.write_labelled(
        inputs, resolve_output_dir(spark, output_dir), settings
    )


def director_workbooks(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write each regional director's rows to a separate xlsx workbook and return the totals read from the files."""
    reports = Reports(
        Tables(spark, data_dir, check=True).inputs, settings, share_work=True
    )
    return regional.read_totals(
        regional.write_workbooks(
            spark, reports, resolve_output_dir(spark, output_dir), settings
        )
    )


def report_bundle(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Write all eight daily reports from the typed tables under one root, and return their totals."""
    inputs = Tables(spark, data_dir, check=True).inputs
    return bundle.write_bundle(
        inputs, resolve_output_dir(spark, output_dir), settings, file_format
    )


def publish_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    as_of_times: Sequence[datetime] = (),
) -> DataFrame:
    """Publish a snapshot of the agent report as of each timestamp, keeping the last one per day.

    Defaults to backfilling yesterday's closing run and today's morning and afternoon runs.
    """
    today = settings.run_date
    yesterday = settings.run_date - timedelta(days=1)
    default_times = map(
        datetime.combine, (yesterday, today, today), (CLOSING, MORNING, AFTERNOON)
    )
    inputs = Tables(spark, data_dir).inputs
    output_path = f"{resolve_output_dir(spark, output_dir)}/agent_tracker"
    for as_of in as_of_times or default_times:
        published = snapshots.publish_as_of(
            inputs, "agent_tracker", as_of, output_path, settings
        )
    return published.drop("title", "channel", "sm_name", "sd_name")


def backfill_months(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Recompute the sellers' monthly history after corrections, for the given months (default: all)."""
    output_path = f"{resolve_output_dir(spark, output_dir)}/seller_months"
    return snapshots.backfill_months(
        Tables(spark, data_dir).inputs, output_path, settings, months
    )


def sql_over_views(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    sql: str | None = None,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a SQL query over the inputs and reports. Defaults to sales and open renewals per director."""
    if sql is None:
        sql = views.SOLD_AND_OPEN_BY_DIRECTOR
        parameters = {"late": "overdue", "soon": "due_soon"}
    return views.run_sql(Tables(spark, data_dir).inputs, settings, sql, parameters)


def detail_with_total(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    where: Column | str = "line IN ('BHSK', 'BHOTO')",
) -> DataFrame:
    """Filter the sales detail, by default to health and car insurance, and append a total of the matching rows."""
    detail = sales_detail(Tables(spark, data_dir).inputs, settings)
    return presentation.prepare_for_export(
        "sales_detail", presentation.filter_with_total("sales_detail", detail, where)
    )


def renewal_total_ratio(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the channel's overall renewal ratio to the regional summary, weighted by premium."""
    tables = Tables(spark, data_dir)
    name = "renewal_by_director"
    detail = follow_up.renewal_detail(tables.sales, tables.roster, settings)
    summary = materialize(
        follow_up.renewal_by_director(detail, tables.roster, settings)
    )
    report = presentation.sort_report(
        name, presentation.with_total_ratio(name, summary)
    )
    return report.select("is_total", *summary.columns, "ratio_text")


def filter_subtotals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Precompute sales detail subtotals for every combination of director, manager and product filters."""
    detail = sales_detail(Tables(spark, data_dir).inputs, settings)
    filters = {"by_sd": "sd_name", "by_sm": "sm_name", "by_product": "product"}
    measures = ["amount", "net_revenue", *COMMISSIONS]
    return summaries.cast_decimals_to_double(
        summaries.compute_subtotals(detail, filters, measures, count="sales")
    )


def display_export(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the sales detail as human-readable CSV and return the written rows."""
    formatted = presentation.format_for_display(
        "sales_detail", sales_detail(Tables(spark, data_dir).inputs, settings)
    )
    return write_csv(
        formatted, f"{resolve_output_dir(spark, output_dir)}/sales_detail"
    ).fillna("")


def column_widths(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the display width of each text column in the renewal detail, for a spreadsheet or UI."""
    tables = Tables(spark, data_dir)
    detail = materialize(
        follow_up.renewal_detail(tables.sales, tables.roster, settings)
    )
    return summaries.column_widths(detail, follow_up.calling_order())
