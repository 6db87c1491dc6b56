"""The landing table: raw fetched tabs with padded rows and column names, before any cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.functions.text import fold_accents, safe_sheet_name
from coverledger.operators.joins import skew_join
from coverledger.plans.intake.sheets import (
    SNAPSHOT_KEY,
    ROW_KEY,
    SHAPE_AGGREGATES,
    summarize_latest_snapshots,
)
from coverledger.sources.storage import materialize


def normalize_tabs(grid: DataFrame) -> DataFrame:
    """Return each tab's latest snapshot, with ``cells`` padded to a uniform width and ``column_names`` deduplicated."""
    headers = F.expr(
        "transform(array_repeat('', width), (blank, at) -> coalesce(get(first_row, at), blank))"
    )
    tabs = summarize_latest_snapshots(grid, **SHAPE_AGGREGATES).withColumns(
        {"headings": headers, "safe_name": safe_sheet_name("sheet")}
    )
    tab_metadata = tabs.select(
        *SNAPSHOT_KEY,
        "width",
        _deduplicate_column_names(F.col("headings")).alias("column_names"),
        "safe_name",
        _ascii_folder_name("safe_name").alias("tab"),
    )
    padded_cells = F.expr(
        "concat(cells, array_repeat(string(NULL), width - size(cells)))"
    )
    return (
        skew_join(grid, materialize(tab_metadata), SNAPSHOT_KEY)
        .withColumn("cells", padded_cells)
        .drop("width")
    )


def stage_tabs(grid: DataFrame, root: str) -> DataFrame:
    """Write the output of :func:`normalize_tabs` under ``root``, partitioned by sanitized tab name, and read it back.

    A rerun overwrites the staged data. The header row is kept, so cleaning can start from the result.
    """
    path = f"{root}/landing"
    tabs = normalize_tabs(grid)
    tabs.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "tab"
    ).parquet(path)
    return grid.sparkSession.read.schema(tabs.schema).parquet(path)


def explode_staged_cells(staged_tabs: DataFrame) -> DataFrame:
    """Explode each staged tab into one row per cell, excluding the header row."""
    cells = staged_tabs.filter("row_idx > 0").select(
        "*", F.posexplode("cells").alias("at", "value")
    )
    return cells.selectExpr(
        *ROW_KEY,
        "bigint(at) AS col_idx",
        "safe_name",
        "column_names[at] AS column_name",
        "value",
    )


def _deduplicate_column_names(names: Column) -> Column:
    """Add numeric suffixes to duplicate names, e.g. ``a, b, a, a`` becomes ``a, b, a_1, a_2``."""

    def add_suffix(name: Column, position: Column) -> Column:
        prior_occurrences = position - F.size(
            F.array_remove(F.slice(names, 1, position), name)
        )
        return F.concat_ws(
            "_", name, F.nullif(prior_occurrences, F.lit(0)).cast("string")
        )

    return F.transform(names, add_suffix)


def _ascii_folder_name(name: str) -> Column:
    """Build an ASCII directory name, since some JVMs cannot write accented paths. A checksum avoids collisions."""
    return F.concat_ws(
        "-", F.regexp_replace(fold_accents(name), r"\W+", "_"), F.hex(F.crc32(name))
    )
