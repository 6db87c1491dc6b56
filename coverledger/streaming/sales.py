"""Incrementally update sales metrics as ledger rows arrive.

Each job stores its checkpoint and output table under its own ``root``, processes the rows that arrived
since its last run, and returns the table. Monthly jobs store both per report month, so a new month starts
with empty state. The roster and rates are applied as of the time a sale is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger import schemas
from coverledger.config import Settings
from coverledger.functions.columns import (
    FINGERPRINT_COLUMNS,
    fingerprint,
    null_to_blank,
    totals,
)
from coverledger.functions.dates import date_literal
from coverledger.operators.joins import salted_join
from coverledger.operators.summaries import cast_decimals_to_double
from coverledger.plans.commissions import pricing
from coverledger.plans.commissions.attribution import (
    SELLER_KEY,
    select_sellers,
    filter_channel_staff,
    with_seller_key,
)
from coverledger.plans.commissions.detail import sales_detail
from coverledger.plans.publishing.snapshots import month_folder
from coverledger.sources.incremental import BatchLog, KeyedTable
from coverledger.sources.tables import Inputs
from coverledger.streaming.arrivals import process_available_batches

SELLER_DAILY_SALES_SCHEMA: schemas.Schema = {
    "staff_row": "bigint",
    "paid_date": "date",
    "agent_code": "string",
    "sales": "bigint",
    "amount": "bigint",
    "net_revenue": "bigint",
    "converted_sales": "bigint",
    "ag_bonus": "decimal(38,6)",
}


def update_daily_sales(arriving: DataFrame, root: str, settings: Settings) -> DataFrame:
    """Aggregate sales by payment date and line. Late rows update their date's totals; state is one row per group."""
    daily_df = (
        pricing.with_revenue(arriving.filter("paid_date IS NOT NULL"), settings)
        .groupBy("paid_date", null_to_blank("line").alias("line"))
        .agg(
            F.count("*").alias("sales"),
            F.expr("count_if(date(entered_at) > paid_date) AS late_sales"),
            *totals("amount", "net_revenue"),
        )
    )
    table = KeyedTable(
        arriving.sparkSession,
        f"{root}/daily_sales",
        dict(daily_df.dtypes),
        ["paid_date", "line"],
    )
    process_available_batches(
        daily_df, root, lambda changed_df, _: table.replace(changed_df), mode="update"
    )
    return table.read()


def update_seller_totals(inputs: Inputs, root: str, settings: Settings) -> DataFrame:
    """Update and return the monthly totals of the channel's sellers. ``inputs.sales`` must be a stream.

    Sales are aggregated by phone and payment date. This lets hot seller keys be partially aggregated in each
    task, limits the roster join to changed totals, and keeps ``today_amount`` in sync with the run date.
    """
    root = f"{root}/{month_folder(settings.month_start())}"
    revenue_columns = ("amount", "net_revenue", "converted_sales")
    priced_df = pricing.price(
        with_seller_key(pricing.filter_report_month(inputs.sales, settings)),
        inputs.rates,
        settings,
    )
    daily_df = priced_df.groupBy(SELLER_KEY, "paid_date").agg(
        F.count("*").alias("sales"), *totals(*revenue_columns, "ag_bonus")
    )
    sellers_df = select_sellers(
        filter_channel_staff(inputs.roster, settings), "staff_row", "agent_code"
    )
    table = KeyedTable(
        priced_df.sparkSession,
        f"{root}/seller_totals",
        SELLER_DAILY_SALES_SCHEMA,
        ["staff_row", "paid_date"],
    )

    def upsert_batch(changed_df: DataFrame, _: int) -> None:
        table.replace(salted_join(changed_df, sellers_df, [SELLER_KEY], "staff_row"))

    process_available_batches(daily_df, root, upsert_batch, mode="update")

    stored_df = table.read().withColumn(
        "today_amount", F.expr(pricing.today_amount(settings))
    )
    measures = totals("sales", *revenue_columns, "today_amount", "ag_bonus")
    return cast_decimals_to_double(
        stored_df.groupBy("staff_row", "agent_code").agg(*measures)
    )


def append_sales_detail(inputs: Inputs, root: str, settings: Settings) -> DataFrame:
    """Append to the monthly sales detail, skipping existing rows, and return it. ``inputs.sales`` must be a stream.

    Rows are deduplicated against the output table to avoid keeping a second copy in streaming state. The table is
    partitioned by payment date with a fingerprint per row, so a batch reads only the fingerprints of affected dates.
    """
    root = f"{root}/{month_folder(settings.month_start())}"
    output_schema = dict(cast_decimals_to_double(sales_detail(inputs, settings)).dtypes)
    storage_schema = {**output_schema, **dict.fromkeys(FINGERPRINT_COLUMNS, "bigint")}
    detail_log = BatchLog(
        inputs.sales.sparkSession,
        f"{root}/sales_detail",
        storage_schema,
        partition_by="paid_date",
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Safe to collect: at most one row per day of the month.
        paid_dates = (
            pricing.filter_report_month(batch_df, settings)
            .select("paid_date")
            .distinct()
            .collect()
        )
        existing_df = detail_log.read().filter(
            F.col("paid_date").isin([date_literal(day) for (day,) in paid_dates])
        )
        detail_df = cast_decimals_to_double(
            sales_detail(inputs._replace(sales=batch_df), settings)
        )
        fingerprinted_df = detail_df.select(
            "*", *fingerprint(*output_schema, F.array(*map(F.isnull, output_schema)))
        )
        detail_log.append(
            fingerprinted_df.join(existing_df, list(FINGERPRINT_COLUMNS), "left_anti"),
            batch_id,
        )

    process_available_batches(inputs.sales, root, append_batch)
    return detail_log.read().drop(*FINGERPRINT_COLUMNS)
