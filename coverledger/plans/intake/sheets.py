"""Convert ragged cell grids into rows with named columns.

A *tab* is one sheet of one book, and a *snapshot* is a tab as of one fetch. The data can be heavily skewed
toward a single tab, so tab metadata is computed by aggregation and joined back to the rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger import schemas
from coverledger.functions.columns import first_match, null_to_blank, null_to_zero
from coverledger.functions.sql_text import literal
from coverledger.functions.text import matches
from coverledger.operators.joins import skew_join
from coverledger.sources.layouts import (
    CELL_FIELDS,
    HEADER_SEARCH_ROWS,
    SALES_LAYOUTS,
    SheetLayout,
)
from coverledger.sources.storage import materialize, write_quality_issues

TAB_KEY = ["book_id", "sheet"]
SNAPSHOT_KEY = [*TAB_KEY, "fetched_at"]
ROW_KEY = [*TAB_KEY, "row_idx"]

# Aggregate expressions for a snapshot's column count and first row.
SHAPE_AGGREGATES = {
    "width": "max(size(cells))",
    "first_row": "max(if(row_idx = 0, cells, NULL))",
}

_LAYOUT_TYPE = """struct<
    line: string, header_words: array<array<string>>, header_row: bigint, strict: boolean,
    needs_first_cell: boolean, positions: map<string, int>, headings: map<string, string>>"""


def newest_copies(grid: DataFrame) -> DataFrame:
    """Return the rows of each tab's latest snapshot."""
    latest_snapshots = grid.groupBy(*TAB_KEY).agg(
        F.max("fetched_at").alias("fetched_at")
    )
    return skew_join(grid, latest_snapshots, SNAPSHOT_KEY, "left_semi")


def summarize_latest_snapshots(grid: DataFrame, **aggregates: str) -> DataFrame:
    """Return one row per tab with ``fetched_at`` and the given aggregates of its latest snapshot, in a single scan."""
    aliased_exprs = ", ".join(f"{expr} AS {name}" for name, expr in aggregates.items())
    return (
        grid.groupBy(*SNAPSHOT_KEY)
        .agg(F.expr(f"struct({aliased_exprs}) AS facts"))
        .groupBy(*TAB_KEY)
        .agg(
            F.expr("max(fetched_at) AS fetched_at"),
            F.expr("max_by(facts, fetched_at) AS facts"),
        )
        .select(*SNAPSHOT_KEY, "facts.*")
    )


def describe_tabs(
    grid: DataFrame, layouts: Sequence[SheetLayout] = SALES_LAYOUTS
) -> DataFrame:
    """Return the metadata needed to parse the latest snapshot of each sales tab.

    Includes the tab's ``line``, ``header_idx``, whether the header was ``detected``, ``row_count``, ``data_rows``,
    the field ``positions``, the layout's ``missing_fields``, and whether the tab is ``rejected`` because of them.
    """
    tab_layout = _lookup_sheet_layout(layouts)
    row_text = "lower(array_join(array_remove(cells, ''), ' '))"
    is_header = f"forall(layout.header_words, words -> exists(words, word -> contains({row_text}, word)))"
    is_header_candidate = f"row_idx BETWEEN 0 AND {HEADER_SEARCH_ROWS - 1} AND size(layout.header_words) > 0"
    sales_tabs = grid.filter(matches("sheet", [layout.sheet for layout in layouts]))
    tabs = summarize_latest_snapshots(
        sales_tabs.withColumn("layout", tab_layout),
        row_count="count(*)",
        top_rows=f"collect_list(row_idx) FILTER (WHERE row_idx < {HEADER_SEARCH_ROWS})",
        found_idx=f"min(if({is_header_candidate} AND {is_header}, row_idx, NULL))",
        **SHAPE_AGGREGATES,
    )
    # Map each layout field to its column index in this tab, or to null if it is missing.
    field_positions = """map_concat(
        transform_values(layout.positions, (field, at) -> if(at < width, at, NULL)),
        transform_values(layout.headings, (field, name) -> int(nullif(array_position(first_row, name), 0)) - 1))"""
    resolved_tabs = tabs.withColumn("layout", tab_layout).selectExpr(
        "*",
        "coalesce(found_idx, layout.header_row) AS header_idx",
        f"{field_positions} AS places",
    )
    return resolved_tabs.selectExpr(
        *SNAPSHOT_KEY,
        "layout.line",
        "layout.needs_first_cell",
        "header_idx",
        "found_idx IS NOT NULL AS detected",
        "row_count",
        "row_count - size(filter(top_rows, idx -> idx <= header_idx)) AS data_rows",
        f"transform(array({', '.join(map(literal, CELL_FIELDS))}), field -> places[field]) AS positions",
        "array_join(sort_array(map_keys(map_filter(places, (f, at) -> at IS NULL))), ',') AS missing_fields",
        "layout.strict AND exists(map_values(places), at -> at IS NULL) AS rejected",
    )


def validate_tabs(
    grid: DataFrame,
    root: str,
    layouts: Sequence[SheetLayout] = SALES_LAYOUTS,
    mode: str = "errorifexists",
) -> DataFrame:
    """Write the rejected tabs under ``root`` and return the metadata from :func:`describe_tabs`."""
    tabs = materialize(describe_tabs(grid, layouts))
    write_rejected_tabs(rejected_tabs(tabs), root, mode)
    return tabs


def write_rejected_tabs(
    rejected: DataFrame, root: str, mode: str = "errorifexists"
) -> None:
    """Write the output of :func:`rejected_tabs` under ``root``, and warn if it is not empty."""
    write_quality_issues(
        rejected, f"{root}/rejected_tabs", "tabs rejected for a missing header", mode
    )


def rejected_tabs(tabs: DataFrame) -> DataFrame:
    """Return the rejected tabs with their missing fields and dropped row counts."""
    return tabs.filter("rejected").select(*TAB_KEY, "missing_fields", "data_rows")


def conform_sales(
    grid: DataFrame, tabs: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Map the data rows of ``tabs`` to the sale schema, leaving values as strings.

    All layouts are read in one pass, since each tab's metadata includes its field positions. ``keep`` lists
    extra columns to pass through from either DataFrame.
    """
    is_sale = "row_idx > header_idx AND (NOT needs_first_cell OR get(cells, 0) <> '')"
    data_rows = skew_join(grid, tabs.filter("NOT rejected"), SNAPSHOT_KEY).filter(
        is_sale
    )
    cell_exprs = {
        name: f"nullif(get(cells, positions[{index}]), '')"
        for index, name in enumerate(CELL_FIELDS)
    }
    field_exprs = [f"{cell_exprs.get(name, name)} AS `{name}`" for name in schemas.SALE]
    return data_rows.selectExpr("book_id", *keep, "sheet", "row_idx", *field_exprs)


def validate_layouts(
    grid: DataFrame, layouts: Sequence[SheetLayout] = SALES_LAYOUTS
) -> DataFrame:
    """Classify each book's expected sales tabs as missing, rejected, incomplete, stale or ok."""
    books = grid.groupBy("book_id").agg(F.max("fetched_at").alias("last_fetch"))
    expected_tabs = books.withColumn(
        "sheet", F.explode(F.lit([layout.sheet for layout in layouts]))
    )
    status = first_match(
        [
            (F.isnull("fetched_at"), "missing_tab"),
            (F.col("rejected"), "rejected"),
            (F.col("missing_fields") != "", "incomplete"),
            (F.col("fetched_at") < F.col("last_fetch"), "stale"),
        ],
        "ok",
    )
    return expected_tabs.join(describe_tabs(grid, layouts), TAB_KEY, "left").select(
        *TAB_KEY,
        status.alias("status"),
        null_to_blank("missing_fields").alias("missing_fields"),
        null_to_zero("row_count").alias("row_count"),
    )


def _lookup_sheet_layout(layouts: Sequence[SheetLayout]) -> Column:
    """Look up each row's layout struct by sheet name in a constant map."""
    layouts_by_sheet = {
        layout.sheet: {
            **asdict(layout),
            "positions": layout.fields if layout.is_positional else {},
            "headings": {} if layout.is_positional else layout.fields,
        }
        for layout in layouts
    }
    return F.from_json(
        F.lit(json.dumps(layouts_by_sheet)), f"map<string, {_LAYOUT_TYPE}>"
    )[F.col("sheet")]
