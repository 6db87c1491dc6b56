"""Sort order, total rows and display formatting for the eight daily reports."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.functions.columns import ColumnOrName, null_to_zero
from coverledger.functions.display import grouped_digits, percent_text, plain_text
from coverledger.functions.money import rounded_ratio, share
from coverledger.labels import Labels
from coverledger.operators.summaries import (
    cast_decimals_to_double,
    with_grand_total,
    zero_fill,
)
from coverledger.plans.commissions.pricing import COMMISSIONS
from coverledger.plans.renewals.follow_up import calling_order

# Additive columns, summed in any report that contains them.
MEASURES = (
    "amount",
    "converted_sales",
    "net_revenue",
    "today_amount",
    *COMMISSIONS,
    "referrals",
    "agents",
    "new_agents",
    "active_agents",
    "renewed_amount",
    "policies",
    "premium_due",
    "premium_renewed",
)
RATIO = "renewal_ratio"
# Internal row identifiers, not meaningful to report users.
ROW_IDS = ("entry_id", "staff_row")


class ReportStyle(NamedTuple):
    """A report's total row label column and sort order."""

    label_column: str
    order: Callable[[], list[ColumnOrName]]


def _order_by_name() -> list[ColumnOrName]:
    return [F.asc_nulls_last("agent_name")]


def _order_by_amount_desc() -> list[ColumnOrName]:
    return [F.desc("amount"), "sd_name"]


def _order_by_month_and_premium() -> list[ColumnOrName]:
    return ["expiry_month", F.desc_nulls_last("premium_due")]


REPORT_STYLES = {
    "sales_detail": ReportStyle("agent_name", lambda: ["paid_date"]),
    "agent_tracker": ReportStyle("agent_name", _order_by_name),
    "manager_tracker": ReportStyle("agent_name", _order_by_name),
    "director_tracker": ReportStyle("sd_name", _order_by_amount_desc),
    "channel_tracker": ReportStyle("sd_name", _order_by_amount_desc),
    "renewal_detail": ReportStyle("insured_name", calling_order),
    "renewal_by_manager": ReportStyle("agent_name", _order_by_month_and_premium),
    "renewal_by_director": ReportStyle("sd_name", _order_by_month_and_premium),
}


def get_measure_columns(report: DataFrame) -> list[str]:
    """Return the report's additive measure columns."""
    return [name for name in report.columns if name in MEASURES]


def sort_report(name: str, report: DataFrame) -> DataFrame:
    """Sort the report in its configured order, with the total row, if any, last.

    A row hash breaks ties. This makes the order deterministic and mitigates skew by letting the sort spread
    a hot key, such as a busy day or a common name, across many tasks.
    """
    total_sort_key = ["is_total"] if "is_total" in report.columns else []
    return (
        report.withColumn("_tie", F.xxhash64("*"))
        .orderBy(*total_sort_key, *REPORT_STYLES[name].order(), "_tie")
        .drop("_tie")
    )


def prepare_for_export(name: str, report: DataFrame) -> DataFrame:
    """Sort the report and cast its decimal columns to double."""
    return cast_decimals_to_double(sort_report(name, report))


def filter_with_total(
    name: str, report: DataFrame, where: Column | str | None = None
) -> DataFrame:
    """Apply an optional filter and append a total row over the matching rows."""
    filtered = report if where is None else report.filter(where)
    return with_grand_total(
        filtered, get_measure_columns(report), REPORT_STYLES[name].label_column
    )


def with_total_ratio(
    name: str, summary: DataFrame, where: Column | str | None = None
) -> DataFrame:
    """Append a total row with a ratio of sums to a renewal summary, and format every ratio as ``ratio_text``."""
    df = filter_with_total(
        name, zero_fill(summary, get_measure_columns(summary)), where
    )
    is_total = F.col("is_total")
    ratio_operands = ("premium_renewed", "premium_due")
    return df.withColumns(
        {
            RATIO: F.when(is_total, null_to_zero(share(*ratio_operands))).otherwise(
                F.col(RATIO).cast("double")
            ),
            "ratio_text": percent_text(
                F.when(is_total, rounded_ratio(*ratio_operands)).otherwise(F.col(RATIO))
            ),
        }
    )


def build_labelled_view(name: str, report: DataFrame, labels: Labels) -> DataFrame:
    """Append a total row, format the report with :func:`format_for_display`, and apply the display labels."""
    df = with_grand_total(
        report,
        get_measure_columns(report),
        REPORT_STYLES[name].label_column,
        labels.total,
    )
    if RATIO in report.columns:
        total_ratio = rounded_ratio("premium_renewed", "premium_due")
        df = df.withColumn(
            RATIO, F.when(F.col("is_total"), total_ratio).otherwise(F.col(RATIO))
        )
    headings = get_column_headings(name, report, labels)
    formatted = format_for_display(name, df).select(*headings)
    if "renewal_status" in headings:
        formatted = formatted.replace(labels.status_words(), subset=["renewal_status"])
    return formatted.toDF(*headings.values())


def get_column_headings(name: str, report: DataFrame, labels: Labels) -> dict[str, str]:
    """Map each user-facing column to its display heading."""
    headings = {
        column: labels.heading(name, column)
        for column in report.columns
        if column not in ROW_IDS
    }
    if len({heading.lower() for heading in headings.values()}) < len(headings):
        raise ValueError(
            f"two columns of {name} have the same heading: {', '.join(headings.values())}"
        )
    return headings


def format_for_display(name: str, report: DataFrame) -> DataFrame:
    """Sort the report and format it as strings: thousands separators, percentages, plain dates and no nulls."""

    def format_column(column: str) -> Column:
        formatter = (
            percent_text
            if column == RATIO
            else grouped_digits if column in MEASURES else plain_text
        )
        return formatter(column).alias(column)

    return sort_report(name, report).select(*map(format_column, report.columns))
