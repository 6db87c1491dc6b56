"""Exact monthly time series over the full ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.columns import null_to_blank, total, totals
from coverledger.functions.dates import date_literal, month_of, months_after
from coverledger.functions.money import share
from coverledger.plans.renewals.matching import CUSTOMER_KEY, with_customer_key

# Number of months packed into each bigint bitmask.
_MONTHS_PER_WORD = 60


def late_entry_restatement(sales: DataFrame) -> DataFrame:
    """Compare sales entered by month-end close with late-arriving entries, per month and line."""
    entry_date = F.col("entered_at").cast("date")
    sales_with_delay = sales.filter("paid_date IS NOT NULL").select(
        month_of("paid_date").alias("month"),
        null_to_blank("line").alias("line"),
        "amount",
        F.when(
            entry_date > F.last_day("paid_date"), F.datediff(entry_date, "paid_date")
        ).alias("delay"),
    )
    monthly_totals = sales_with_delay.groupBy("month", "line").agg(
        F.count("*").alias("sales"),
        F.count("delay").alias("late_sales"),
        total(F.when(F.isnull("delay"), F.col("amount"))).alias("closed_amount"),
        total(F.when(F.isnotnull("delay"), F.col("amount"))).alias("late_amount"),
        F.max("delay").cast("bigint").alias("longest_delay"),
    )
    late_share = share("late_amount", F.expr("closed_amount + late_amount")).alias(
        "late_share"
    )
    return monthly_totals.select(
        *monthly_totals.columns[:-1], late_share, "longest_delay"
    )


def policies_in_force(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return policies, customers and premium in force per line at each month end before the report month.

    To avoid one row per policy per covered month, policies are pre-aggregated by first and last month,
    and each customer's months are merged into bitmasks, before exploding to calendar months.
    """
    history_start = date_literal(settings.history_start)
    last_month_index = months_after(
        date_literal(settings.month_start(-1)), history_start
    )
    coverage_periods = (
        sales.filter("start_date <= end_date")
        .withColumns(
            {
                "line": null_to_blank("line"),
                "first": F.greatest(
                    months_after("start_date", history_start), F.lit(0)
                ),
                "expires": months_after(F.date_add("end_date", 1), history_start) - 1,
            }
        )
        .withColumn("last", F.least("expires", last_month_index))
        .filter("first <= last")
    )
    monthly_policies = (
        coverage_periods.groupBy("line", "first", "last", "expires")
        .agg(F.count("*").alias("policies"), *totals("amount"))
        .withColumn("month", F.explode(F.sequence("first", "last")))
        .selectExpr(
            "line",
            "month",
            "policies",
            "amount",
            "if(month = expires, policies, 0) AS expiring",
        )
    )
    return (
        monthly_policies.unionByName(
            _customers_in_force(coverage_periods), allowMissingColumns=True
        )
        .groupBy(
            F.last_day(F.add_months(history_start, "month")).alias("month_end"), "line"
        )
        .agg(*totals("policies", "customers", "amount", "expiring"))
    )


def _customers_in_force(coverage_periods: DataFrame) -> DataFrame:
    word_size = _MONTHS_PER_WORD
    low_bit = f"greatest(first - word * {word_size}, 0)"
    high_bit = f"least(last - word * {word_size}, {word_size - 1})"
    return (
        with_customer_key(coverage_periods)
        .filter(F.isnotnull(CUSTOMER_KEY))
        .withColumn(
            "word",
            F.expr(
                f"explode(sequence(int(first div {word_size}), int(last div {word_size})))"
            ),
        )
        .groupBy("line", "word", CUSTOMER_KEY)
        .agg(
            F.expr(
                f"bit_or(shiftleft(2L, {high_bit}) - shiftleft(1L, {low_bit})) AS months"
            )
        )
        .groupBy("line", "word", "months")
        .agg(F.count("*").alias("customers"))
        .withColumn("bit", F.expr(f"explode(sequence(0, {word_size - 1}))"))
        .filter("bit_get(months, bit) = 1")
        .selectExpr("line", f"word * {word_size} + bit AS month", "customers")
    )
