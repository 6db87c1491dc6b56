"""Write output partitioned by report month and run date, so a rerun overwrites only its own partitions."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from coverledger.config import Settings, first_of_month
from coverledger.functions.columns import any_of
from coverledger.functions.dates import in_period
from coverledger.operators.summaries import cast_decimals_to_double
from coverledger.plans.commissions.monthly import seller_months
from coverledger.plans.publishing.editions import (
    DAY_PARTITION,
    month_folder,
    new_edition,
    read_published,
)
from coverledger.plans.publishing.presentation import prepare_for_export
from coverledger.plans.publishing.reports import Reports
from coverledger.sources.storage import list_paths, materialize, write_table
from coverledger.sources.tables import Inputs

MONTH_PARTITION = ["report_year", "report_month"]

_SNAPSHOT_DATASET = "rows"


def publish_snapshot(
    report: DataFrame,
    store_path: str,
    settings: Settings,
    run_at: datetime | None = None,
) -> DataFrame:
    """Write ``report`` to its month and run date partition, replacing only that one, and return all snapshots.

    The previous snapshot stays readable until the write completes and is retained if it fails, so the report can
    safely be derived from it. Row order is preserved, and an empty report overwrites a non-empty one.
    """
    with new_edition(report.sparkSession, store_path, settings, run_at) as edition_path:
        write_table(report, f"{edition_path}/{_SNAPSHOT_DATASET}")
    return read_snapshots(report.sparkSession, store_path)


def read_snapshots(spark: SparkSession, store_path: str) -> DataFrame:
    """Read each run date's latest complete snapshot, with ``report_year``, ``report_month`` and ``run_date`` first."""
    snapshots = read_published(spark, store_path, _SNAPSHOT_DATASET)
    return snapshots.select(*DAY_PARTITION, *snapshots.drop(*DAY_PARTITION).columns)


def get_inputs_as_of(inputs: Inputs, as_of: datetime) -> Inputs:
    """Return the inputs without the sales entered at or after ``as_of``."""
    return inputs._replace(
        sales=inputs.sales.filter(
            f"entered_at IS NULL OR entered_at < TIMESTAMP_NTZ '{as_of}'"
        )
    )


def publish_as_of(
    inputs: Inputs,
    report_name: str,
    as_of: datetime,
    store_path: str,
    settings: Settings,
) -> DataFrame:
    """Publish a point-in-time snapshot of ``report_name``, as if it had been run at ``as_of``."""
    run_settings = replace(settings, run_date=as_of.date())
    return publish_snapshot(
        prepare_for_export(
            report_name,
            Reports(get_inputs_as_of(inputs, as_of), run_settings)[report_name],
        ),
        store_path,
        run_settings,
        as_of,
    )


def backfill_months(
    inputs: Inputs,
    store_path: str,
    settings: Settings,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Recompute the seller metrics for ``months`` (all months by default) and return the full table.

    Other partitions are left unchanged. A backfilled month that no longer has any sales is emptied.
    """
    spark = inputs.sales.sparkSession
    if months is None:
        target_months = _parse_partition_months(
            list_paths(spark, f"{store_path}/report_year=*/report_month=*")
        )
    else:
        target_months = {first_of_month(month) for month in months}
        month_filter = any_of(
            in_period("paid_date", month, first_of_month(month, 1))
            for month in target_months
        )
        inputs = inputs._replace(sales=inputs.sales.filter(month_filter))

    metrics = cast_decimals_to_double(seller_months(inputs, settings))
    if target_months:
        metrics = materialize(metrics)
        # Safe to collect: at most one row per calendar month.
        months_with_data = {
            date(year, month, 1)
            for year, month in metrics.select(*MONTH_PARTITION).distinct().collect()
        }
        for month in target_months - months_with_data:
            write_table(
                metrics.drop(*MONTH_PARTITION).limit(0),
                f"{store_path}/{month_folder(month)}",
                "overwrite",
            )

    # Rebalance to avoid small files while still splitting any month that is too large for one task.
    writer = metrics.hint("rebalance", *MONTH_PARTITION).write.partitionBy(
        *MONTH_PARTITION
    )
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        store_path
    )
    return (
        spark.read.schema(metrics.schema).parquet(store_path).select(*metrics.columns)
    )


def _parse_partition_months(paths: Iterable[str]) -> set[date]:
    matches = (
        re.search(r"report_year=(\d+)/report_month=(\d+)$", path) for path in paths
    )
    return {date(int(match[1]), int(match[2]), 1) for match in matches if match}
