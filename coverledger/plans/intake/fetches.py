"""Change tracking across successive snapshots of each tab.

Window partitions hold the snapshots of one tab or the versions of one row, never all of a tab's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coverledger import schemas
from coverledger.functions.columns import FINGERPRINT_COLUMNS, fingerprint
from coverledger.operators.joins import skew_join
from coverledger.plans.intake.sheets import SNAPSHOT_KEY, ROW_KEY, TAB_KEY
from coverledger.sources.incremental import KeyedTable

CURRENT_ROWS: schemas.Schema = {
    **schemas.SHEET_ROWS,
    "inserted_at": "timestamp_ntz",
    "updated_at": "timestamp_ntz",
    "updates": "bigint",
}


def current_rows_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table that :func:`merge_fetches` maintains under ``root``, with each tab's last applied fetch time."""
    return KeyedTable(spark, f"{root}/current_rows", CURRENT_ROWS, keys=TAB_KEY)


def merge_fetches(grid: DataFrame, root: str) -> DataFrame:
    """Merge the snapshots in ``grid`` into the current rows table under ``root``, and return that table.

    Snapshots at or before their tab's high-water mark are skipped, so rerunning an interrupted job is
    idempotent. Any backlog is merged in one pass, with the same result as merging snapshots sequentially.
    """
    table = current_rows_table(grid.sparkSession, root)
    existing_rows = table.read()
    watermarks = existing_rows.groupBy(*TAB_KEY).agg(
        F.max("fetched_at").alias("applied_at")
    )
    pending_rows = skew_join(grid, watermarks, TAB_KEY, "left").filter(
        "applied_at IS NULL OR fetched_at > applied_at"
    )
    if not pending_rows.isEmpty():
        incoming_rows = pending_rows.selectExpr(
            *schemas.SHEET_ROWS,
            "fetched_at AS inserted_at",
            "fetched_at AS updated_at",
            "0L AS updates",
        )
        affected_rows = skew_join(
            existing_rows,
            pending_rows.select(*TAB_KEY).distinct(),
            TAB_KEY,
            "left_semi",
        )
        table.replace(_collapse_row_versions(incoming_rows.unionByName(affected_rows)))
    return table.read()


def count_sheet_changes(grid: DataFrame) -> DataFrame:
    """Count unchanged, added and removed rows between consecutive snapshots of each tab, ignoring row order."""
    non_empty_positions = F.expr(
        "transform(cells, (cell, at) -> if(cell <> '', at, NULL))"
    )
    row_counts = grid.groupBy(
        *SNAPSHOT_KEY, *fingerprint(non_empty_positions, F.array_remove("cells", ""))
    ).count()
    fingerprint_window = Window.partitionBy(*TAB_KEY, *FINGERPRINT_COLUMNS).orderBy(
        "fetched_at"
    )
    lagged_counts = row_counts.withColumns(
        {
            "seen_at": F.lag("fetched_at").over(fingerprint_window),
            "seen": F.lag("count").over(fingerprint_window),
        }
    )
    snapshots = (
        lagged_counts.groupBy(*SNAPSHOT_KEY, "seen_at")
        .agg(
            F.sum("count").alias("size"),
            F.sum(F.least("count", "seen")).alias("shared"),
        )
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.sum("size").alias("size"),
            F.max(F.struct("seen_at", "shared")).alias("overlap"),
        )
    )
    previous_snapshot = F.lag(F.struct("fetched_at", "size")).over(
        Window.partitionBy(*TAB_KEY).orderBy("fetched_at")
    )
    return (
        snapshots.withColumn("previous", previous_snapshot)
        .filter("previous IS NOT NULL")
        .withColumn(
            "kept",
            F.expr("if(overlap.seen_at = previous.fetched_at, overlap.shared, 0)"),
        )
        .selectExpr(
            *SNAPSHOT_KEY,
            "previous.fetched_at AS previous_at",
            "kept",
            "size - kept AS added",
            "previous.size - kept AS removed",
        )
    )


def _collapse_row_versions(versions: DataFrame) -> DataFrame:
    """Collapse each row's versions into its state as of the tab's latest snapshot.

    A row's history resets whenever it is missing from a snapshot. Ranked newest first, the versions since
    the last reset are those whose version rank equals their snapshot's rank within the tab.
    """
    newest_first = Window.orderBy(F.desc("fetched_at"))
    snapshots = versions.select(*SNAPSHOT_KEY).distinct()
    snapshots = snapshots.withColumn(
        "copy_rank", F.row_number().over(newest_first.partitionBy(*TAB_KEY))
    )
    version_window = newest_first.partitionBy(*ROW_KEY)
    contiguous_versions = (
        skew_join(versions, snapshots, SNAPSHOT_KEY)
        .withColumn("version_rank", F.row_number().over(version_window))
        .filter("version_rank = copy_rank")
        .withColumn("changed", F.col("cells") != F.lead("cells").over(version_window))
    )
    return contiguous_versions.groupBy(*ROW_KEY).agg(
        F.expr("max(fetched_at) AS fetched_at"),
        F.expr("max_by(cells, fetched_at) AS cells"),
        F.expr("min(inserted_at) AS inserted_at"),
        F.expr("max(updated_at) FILTER (WHERE changed IS NOT FALSE) AS updated_at"),
        F.expr("sum(updates) + count_if(changed) AS updates"),
    )
