"""Write the eight reports and their totals under a single root directory."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.columns import null_to_blank
from coverledger.plans.publishing.presentation import (
    build_labelled_view,
    get_column_headings,
    get_measure_columns,
    prepare_for_export,
)
from coverledger.plans.publishing.regional import write_workbooks
from coverledger.plans.publishing.reports import Reports
from coverledger.session import run_concurrently
from coverledger.sources.csv_files import write_csv
from coverledger.sources.storage import materialize, write_table
from coverledger.sources.tables import Inputs

# "display" is human-readable CSV: configured headings, formatted numbers, and a total row at the end of each report.
# "xlsx" writes one workbook of all reports per regional director. Other tables are written as CSV.
WRITERS = {
    "parquet": write_table,
    "csv": write_csv,
    "display": write_csv,
    "xlsx": write_csv,
}


def write_bundle(
    inputs: Inputs, root: str, settings: Settings, file_format: str = "parquet"
) -> DataFrame:
    """Compute the eight reports and write them with :func:`write_reports`."""
    reports = Reports(inputs, settings, share_work=True)
    return write_reports(
        inputs.sales.sparkSession, reports, root, settings, file_format
    )


def write_reports(
    spark: SparkSession,
    reports: Mapping[str, DataFrame],
    root: str,
    settings: Settings,
    file_format: str = "parquet",
) -> DataFrame:
    """Write each sorted report to ``root/<report>`` and return the stored totals.

    The totals have one row per ``report`` and ``measure`` with ``row_count`` and ``total``. They are computed
    from the stored data, so they serve as control totals for the output. The reports are written concurrently.
    """
    if file_format not in WRITERS:
        raise ValueError(
            f"format must be one of {', '.join(WRITERS)}, not {file_format}"
        )
    write = WRITERS[file_format]
    materialized = dict.fromkeys(reports)

    def publish_report(name: str) -> DataFrame:
        path = f"{root}/{name}"
        if file_format in ("parquet", "csv"):
            return report_totals(
                name, write(prepare_for_export(name, reports[name]), path)
            )
        materialized[name] = materialize(reports[name])
        if file_format == "display":
            write(build_labelled_view(name, materialized[name], settings.labels), path)
        return report_totals(name, materialized[name])

    totals = run_concurrently(
        spark, *(partial(publish_report, name) for name in reports)
    )
    if file_format == "xlsx":
        write_workbooks(spark, materialized, root, settings)
    return write(reduce(DataFrame.union, totals).coalesce(1), f"{root}/totals")


def write_labelled(inputs: Inputs, root: str, settings: Settings) -> DataFrame:
    """Write each labelled report to ``root/<report>``, then read it back and count the cells per distinct value.

    Returns one row per ``report``, ``column_name``, ``is_total`` and ``value``, with the ``heading`` and the number
    of ``cells``. The total row is identified as the last row, since a user-entered name may match its label.
    """
    reports = Reports(inputs, settings, share_work=True)

    def publish_report(name: str) -> DataFrame:
        report = materialize(reports[name])
        written = write_csv(
            build_labelled_view(name, report, settings.labels), f"{root}/{name}"
        )
        row_position = F.struct(
            F.input_file_name().alias("file"),
            F.monotonically_increasing_id().alias("line"),
        )
        rows = materialize(
            written.select(F.array("*").alias("cells"), row_position.alias("place"))
        )
        is_total = F.col("place") == rows.agg(F.max("place")).scalar()
        return rows.select(
            is_total.alias("is_total"), F.posexplode("cells").alias("at", "value")
        ).select(
            F.lit(name).alias("report"),
            F.lit(list(get_column_headings(name, report, settings.labels)))[
                F.col("at")
            ].alias("column_name"),
            F.lit(written.columns)[F.col("at")].alias("heading"),
            "is_total",
            null_to_blank("value").alias("value"),
        )

    published = run_concurrently(
        inputs.sales.sparkSession, *(partial(publish_report, name) for name in reports)
    )
    cells = reduce(DataFrame.union, published)
    return cells.groupBy(cells.columns).agg(F.count("*").alias("cells"))


def report_totals(name: str, report: DataFrame) -> DataFrame:
    """Return the report's row count and the exact sum of each measure. Sums are null for an empty report."""
    sum_exprs = ", ".join(
        f"'{measure}', double(sum(CAST(coalesce({measure}, 0) AS decimal(38,6))))"
        for measure in get_measure_columns(report)
    )
    return (
        report.selectExpr("count(*) AS row_count", f"map({sum_exprs}) AS sums")
        .selectExpr(
            f"'{name}' AS report", "explode(sums) AS (measure, total)", "row_count"
        )
        .select("report", "measure", "row_count", "total")
    )
