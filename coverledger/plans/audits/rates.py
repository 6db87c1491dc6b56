"""Gaps and overlaps in the rate card, measured by the sales they affect.

Sales are pre-aggregated by insurer, product and day, the only fields that a rate depends on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.columns import first_match, null_to_blank, totals
from coverledger.functions.dates import date_literal
from coverledger.plans.commissions.pricing import RATE_KEY, RATES, with_rate_key

_RATE_KEY_JOIN_CONDITION = (
    "one.provider_key = other.provider_key AND one.product_key = other.product_key"
)


def summarize_unpriced_sales(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Aggregate sales with no effective rate by insurer, product and reason."""
    rate_card = with_rate_key(rates)
    is_effective = F.expr(
        f"{_RATE_KEY_JOIN_CONDITION} AND paid_date >= valid_from AND paid_date <= valid_to"
    )
    unpriced = (
        _aggregate_daily_sales(sales)
        .alias("one")
        .join(rate_card.alias("other"), is_effective, "left_anti")
    )
    known_keys = (
        rate_card.select(*RATE_KEY).distinct().withColumn("is_listed", F.lit(True))
    )
    reason = first_match(
        [
            (
                F.expr(
                    "paid_date IS NULL OR provider_key IS NULL OR product_key IS NULL"
                ),
                "missing_field",
            ),
            (F.isnull("is_listed"), "unknown_pair"),
        ],
        "outside_dates",
    )
    group_cols = [
        null_to_blank("provider_key").alias("provider"),
        null_to_blank("product_key").alias("product"),
    ]
    return (
        unpriced.join(known_keys, RATE_KEY, "left")
        .groupBy(*group_cols, reason.alias("reason"))
        .agg(
            *totals("sales", "amount"),
            F.min("paid_date").alias("first_paid"),
            F.max("paid_date").alias("last_paid"),
        )
    )


def find_rate_overlaps(sales: DataFrame, rates: DataFrame) -> DataFrame:
    """Return pairs of rates with overlapping validity periods, with totals of the sales they double-count."""
    rate_card = (
        with_rate_key(rates)
        .filter("valid_from <= valid_to")
        .withColumn("terms", F.struct(*RATES, "contest"))
    )
    overlap_condition = F.expr(
        f"{_RATE_KEY_JOIN_CONDITION} AND one.rate_row < other.rate_row"
        " AND one.valid_from <= other.valid_to AND other.valid_from <= one.valid_to"
    )
    pairs = (
        rate_card.alias("one")
        .join(rate_card.alias("other"), overlap_condition)
        .selectExpr(
            "one.provider_key",
            "one.product_key",
            "one.rate_row",
            "other.rate_row AS other_rate_row",
            "greatest(one.valid_from, other.valid_from) AS overlap_from",
            "least(one.valid_to, other.valid_to) AS overlap_to",
            "one.terms <=> other.terms AS same_rates",
        )
    )
    return _with_sales_between(pairs, sales, "overlap_from", "overlap_to").drop(
        *RATE_KEY
    )


def rate_gaps(sales: DataFrame, rates: DataFrame, settings: Settings) -> DataFrame:
    """Return periods in which a product on the rate card has no rate, with totals of the sales paid in them.

    The rate card is expected to cover the full history and the month after the report month, so a rate that
    is about to expire is flagged before any sale goes unpriced.
    """
    start = date_literal(settings.history_start)
    stop = date_literal(settings.month_start(2))
    rate_card = with_rate_key(rates).dropna(subset=RATE_KEY)
    periods = rate_card.filter(
        (F.col("valid_from") <= F.col("valid_to")) & (F.col("valid_from") < stop)
    )
    # Add a sentinel period just past the end of the range to close each product's trailing gap.
    with_sentinels = periods.select(*RATE_KEY, "valid_from", "valid_to").union(
        rate_card.select(*RATE_KEY, stop, stop).distinct()
    )
    preceding_window = (
        Window.partitionBy(*RATE_KEY)
        .orderBy("valid_from")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    gaps = with_sentinels.select(
        *RATE_KEY,
        F.greatest(
            F.date_add(F.max("valid_to").over(preceding_window), 1), start
        ).alias("gap_from"),
        F.date_sub("valid_from", 1).alias("gap_to"),
    )
    gaps_with_sales = _with_sales_between(
        gaps.filter("gap_from <= gap_to"), sales, "gap_from", "gap_to"
    )
    return gaps_with_sales.withColumnsRenamed(
        {"provider_key": "provider", "product_key": "product"}
    )


def _with_sales_between(
    periods: DataFrame, sales: DataFrame, start_col: str, end_col: str
) -> DataFrame:
    """Add the count and total amount of the product's sales paid within each distinct period."""
    in_period = F.expr(
        f"{_RATE_KEY_JOIN_CONDITION} AND paid_date >= {start_col} AND paid_date <= {end_col}"
    )
    joined = periods.alias("one").join(
        _aggregate_daily_sales(sales).alias("other"), in_period, "left"
    )
    return joined.groupBy(*(f"one.{name}" for name in periods.columns)).agg(
        *totals("sales", "amount")
    )


def _aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    return (
        with_rate_key(sales)
        .groupBy(*RATE_KEY, "paid_date")
        .agg(F.count("*").alias("sales"), *totals("amount"))
    )
