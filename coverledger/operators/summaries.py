"""Totals and column profiles for final reports."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverledger.functions.columns import ColumnOrName, null_to_zero, totals
from coverledger.labels import TOTAL_LABEL
from coverledger.schemas import columns_of_type

# Column width is the longest of the header and the first values, plus padding, clamped to fixed bounds.
WIDTH_SAMPLE = 50
WIDTH_PADDING = 4
NARROWEST = 12
WIDEST = 40


def zero_fill(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace nulls in ``measures`` with 0."""
    return df.withColumns({name: null_to_zero(name) for name in measures})


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply this last, so that sums never depend on partitioning."""
    decimal_cols = columns_of_type(dict(df.dtypes), "decimal")
    return df.withColumns({name: F.expr(f"double(`{name}`)") for name in decimal_cols})


def with_grand_total(
    report: DataFrame, measures: Sequence[str], label_col: str, label: str = TOTAL_LABEL
) -> DataFrame:
    """Add an ``is_total`` flag and, unless the report is empty, a labelled row with the sums of ``measures``."""
    total_row = (
        report.agg(F.expr("count(*) > 0 AS is_total"), *totals(*measures))
        .filter("is_total")
        .withColumn(label_col, F.lit(label))
    )
    return report.withColumn("is_total", F.lit(False)).unionByName(
        total_row, allowMissingColumns=True
    )


def compute_subtotals(
    report: DataFrame, filters: Mapping[str, str], measures: Sequence[str], count: str
) -> DataFrame:
    """Compute row counts and sums for every combination of filters.

    ``filters`` maps a flag name to a column; the flag distinguishes a rolled-up column from a null value.
    Rows are pre-aggregated by all the filter columns, so the cube expands only those aggregates.
    """
    group_cols = list(filters.values())
    pre_aggregated = report.groupBy(*group_cols).agg(
        F.count("*").alias(count), *totals(*measures)
    )
    flags = [(F.grouping(column) == 0).alias(flag) for flag, column in filters.items()]
    cubed = pre_aggregated.cube(*group_cols).agg(*flags, *totals(count, *measures))
    return cubed.select(*filters, *group_cols, count, *measures)


def column_widths(report: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Profile each string column: non-null count, max length, max length of its first values, and display width.

    ``report`` is scanned twice. Each task keeps only its local top N values before they are merged.
    """
    string_cols = columns_of_type(dict(report.dtypes), "string")
    profile_exprs = [
        f"struct('{name}' AS column_name, count(`{name}`) AS filled, max(length(`{name}`)) AS longest)"
        for name in string_cols
    ]
    overall_stats = report.agg(
        F.expr(f"array({', '.join(profile_exprs)}) AS profiles")
    ).select(F.inline("profiles"))

    length_exprs = [
        F.expr(f"struct('{name}' AS column_name, length(`{name}`) AS _length)")
        for name in string_cols
    ]
    row_number = F.row_number().over(
        Window.partitionBy("column_name").orderBy(*order_by)
    )
    sample_stats = (
        report.select("*", F.inline(F.array(*length_exprs)))
        .filter("_length IS NOT NULL")
        .select("column_name", "_length", row_number.alias("_place"))
        .filter(F.col("_place") <= WIDTH_SAMPLE)
        .groupBy("column_name")
        .agg(F.max("_length").alias("sampled"))
    )
    padded_width = F.greatest("sampled", F.length("column_name")) + WIDTH_PADDING
    return overall_stats.join(sample_stats, "column_name", "left").select(
        "column_name",
        "filled",
        null_to_zero("longest").cast("bigint").alias("longest"),
        null_to_zero("sampled").cast("bigint").alias("sampled"),
        F.least(F.greatest(padded_width, F.lit(NARROWEST)), F.lit(WIDEST))
        .cast("bigint")
        .alias("width"),
    )
