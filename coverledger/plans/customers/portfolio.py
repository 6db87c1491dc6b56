"""Customer policy portfolios, grouped by customer key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.columns import total
from coverledger.functions.dates import date_literal
from coverledger.operators import running
from coverledger.plans.renewals.matching import (
    CUSTOMER_KEY,
    filter_renewable,
    with_customer_key,
)


def with_policy_sequence(sales: DataFrame) -> DataFrame:
    """Number each customer's policies by start date. Skewed keys are split across multiple tasks."""
    order_by = [F.asc_nulls_last("start_date"), "entry_id"]
    policies = with_customer_key(sales).select("entry_id", CUSTOMER_KEY, "start_date")
    return running.with_row_number_by_key(
        policies, "position", CUSTOMER_KEY, order_by
    ).drop("start_date")


def find_lapsed_customers(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return customers whose latest renewable policy expired in the 12 months before the run date."""
    run_date = date_literal(settings.run_date)
    last_end_date = F.col("last.end_date")
    return (
        with_customer_key(
            filter_renewable(sales, settings).filter("end_date IS NOT NULL")
        )
        .filter(F.isnotnull(CUSTOMER_KEY))
        .groupBy(CUSTOMER_KEY)
        .agg(
            F.max(F.struct("end_date", "entry_id", "seller_ref")).alias("last"),
            F.count("*").alias("policies"),
            total("amount").alias("lifetime_amount"),
        )
        .filter(
            (last_end_date >= F.add_months(run_date, -12)) & (last_end_date < run_date)
        )
        .select(
            CUSTOMER_KEY,
            F.col("last.entry_id").alias("last_entry_id"),
            last_end_date.alias("last_end_date"),
            F.col("last.seller_ref").alias("last_seller_ref"),
            F.datediff(run_date, last_end_date).cast("bigint").alias("days_lapsed"),
            "policies",
            "lifetime_amount",
        )
    )
