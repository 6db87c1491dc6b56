"""Incrementally refresh the daily reports as sales workbook snapshots arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger import schemas
from coverledger.config import Settings
from coverledger.operators.joins import skew_join
from coverledger.plans.intake import sheets
from coverledger.plans.intake.loading import extract_sales
from coverledger.plans.publishing.daily_run import publish_cleaned, write_clean_roster
from coverledger.plans.publishing.editions import new_edition
from coverledger.sources.incremental import BatchLog, KeyedTable
from coverledger.sources.storage import materialize
from coverledger.sources.tables import Inputs
from coverledger.streaming.arrivals import process_available_batches

_FETCHED_SCHEMA: schemas.Schema = {**schemas.SHEET_ROWS, "batch": "bigint"}
_REJECTED_SCHEMA: schemas.Schema = {
    "book_id": "bigint",
    "sheet": "string",
    "missing_fields": "string",
    "data_rows": "bigint",
}


def refresh_reports(
    arriving: DataFrame,
    staff_df: DataFrame,
    rates_df: DataFrame,
    root: str,
    settings: Settings,
    file_format: str = "parquet",
) -> DataFrame:
    """Ingest new sheet rows, republish the daily reports, and return their totals.

    A snapshot can span batches or arrive out of order, so batches are staged first and the latest snapshots
    are selected afterwards. Compaction drops superseded snapshots. Cleaned sales are stored per tab, and
    only tabs that received new rows are reprocessed; after changing a cleaning rule, start with a new
    ``root``.

    Reports are published once per call, even without new rows: the roster or the rates may have changed,
    or the previous call may have failed between storing and publishing.
    """
    spark = arriving.sparkSession
    state_dir = f"{root}/refresh"
    staging_log = BatchLog(
        spark, f"{state_dir}/sheet_rows", _FETCHED_SCHEMA, fold=sheets.newest_copies
    )
    sales_table = KeyedTable(
        spark,
        f"{state_dir}/sales",
        schemas.STORED_SALES,
        sheets.TAB_KEY,
        schemas.PAID_MONTH,
    )
    rejected_table = KeyedTable(
        spark, f"{state_dir}/rejected_tabs", _REJECTED_SCHEMA, sheets.TAB_KEY
    )

    def stage_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging_log.append(
            batch_df.withColumn("batch", F.lit(batch_id).cast("bigint")), batch_id
        )

    process_available_batches(arriving, state_dir, stage_batch)
    # Sales are written last and versioned by the last batch ID they cover, which serves as the commit marker.
    first_new_batch_id = sales_table.next_number()
    last_batch_id = max(staging_log.batch_numbers(), default=-1)
    if first_new_batch_id <= last_batch_id:
        sheet_rows_df = _get_snapshots_changed_since(
            first_new_batch_id, staging_log.read()
        )
        tabs_df = materialize(sheets.describe_tabs(sheet_rows_df))
        rejected_table.replace(sheets.rejected_tabs(tabs_df), also_clear=tabs_df)
        sales_table.replace(
            extract_sales(sheet_rows_df, tabs_df, settings),
            also_clear=tabs_df,
            number=last_batch_id,
        )

    with new_edition(spark, root, settings) as edition_dir:
        sheets.write_rejected_tabs(rejected_table.read(), f"{edition_dir}/intake")
        cleaned_inputs = Inputs(
            sales_table.read(),
            write_clean_roster(staff_df, edition_dir, settings),
            rates_df,
        )
        return publish_cleaned(cleaned_inputs, edition_dir, settings, file_format)


def _get_snapshots_changed_since(batch_id: int, staged_df: DataFrame) -> DataFrame:
    """Return all rows of each latest snapshot that received a row in batch ``batch_id`` or later.

    Change detection does not read cell data, and the row scan skips batches that predate all changed snapshots.
    """
    snapshots_df = staged_df.groupBy(*sheets.SNAPSHOT_KEY).agg(
        F.min("batch").alias("first"), F.max("batch").alias("last")
    )
    changed_df = materialize(
        sheets.newest_copies(snapshots_df).filter(F.col("last") >= batch_id)
    )
    (min_batch_id,) = changed_df.agg(
        F.coalesce(F.min("first"), F.lit(batch_id))
    ).first()
    return skew_join(
        staged_df.filter(F.col("batch") >= min_batch_id),
        changed_df,
        sheets.SNAPSHOT_KEY,
        "left_semi",
    )
