"""The referral graph. Each person is identified by a roster phone number and has at most one referrer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.columns import totals
from coverledger.functions.dates import date_literal, in_period, month_of, months_after
from coverledger.functions.keys import without_zeros
from coverledger.operators.ancestry import find_roots, sum_descendants
from coverledger.operators.joins import skew_join
from coverledger.operators.summaries import zero_fill
from coverledger.plans.commissions.attribution import (
    SELLER_KEY,
    select_sellers,
    join_sellers,
    distinct_seller_keys,
    with_seller_key,
)
from coverledger.plans.commissions.monthly import with_month
from coverledger.plans.commissions.pricing import filter_report_month
from coverledger.plans.trackers.teams import AGENT
from coverledger.sources.storage import materialize

COHORT_MONTHS = 12


def people(roster: DataFrame) -> DataFrame:
    """Deduplicate the roster by phone, keeping the ``referrer`` and ``hire_date`` of the first row."""
    record = F.struct(
        "staff_row", without_zeros("referrer_phone").alias("referrer"), "hire_date"
    )
    sellers = select_sellers(roster, record.alias("listing")).filter(
        F.isnotnull(SELLER_KEY)
    )
    first_records = sellers.groupBy(SELLER_KEY).agg(F.min("listing").alias("listing"))
    return first_records.select(SELLER_KEY, "listing.referrer", "listing.hire_date")


def referral_links(roster: DataFrame) -> DataFrame:
    """Return each person as ``node`` and their referrer as ``parent`` (null if not on the roster)."""
    nodes = people(roster).selectExpr(f"{SELLER_KEY} AS node", "referrer")
    parent_lookup = distinct_seller_keys(roster).selectExpr(
        f"{SELLER_KEY} AS referrer", f"{SELLER_KEY} AS parent"
    )
    return skew_join(nodes, parent_lookup, "referrer", "left").select("node", "parent")


def referral_lineage(roster: DataFrame) -> DataFrame:
    """Return each person's root referrer and depth, and whether they are part of a cycle."""
    return find_roots(referral_links(roster)).toDF(
        "phone", "referrer_phone", "root_phone", "depth", "on_loop"
    )


def referral_downline_sales(
    sales: DataFrame, roster: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the size, depth and report-month sales of each referrer's downline."""
    edges = materialize(referral_links(roster))
    sales_by_node = (
        with_seller_key(filter_report_month(sales, settings))
        .groupBy(F.col(SELLER_KEY).alias("node"))
        .agg(*totals("amount"))
    )
    node_metrics = edges.join(sales_by_node, "node", "left").selectExpr(
        "node",
        "parent",
        "1L AS downline",
        "bigint(amount IS NOT NULL) AS active",
        "coalesce(amount, 0) AS amount",
    )
    direct_counts = (
        edges.filter("parent <> node")
        .groupBy(F.col("parent").alias("node"))
        .agg(F.count("*").alias("direct"))
    )
    downline_totals = sum_descendants(
        node_metrics, ["downline", "active", "amount"]
    ).join(direct_counts, "node")
    return downline_totals.selectExpr(
        "node AS phone", "direct", "downline", "levels", "active", "amount"
    )


def recruit_cohorts(
    sales: DataFrame, roster: DataFrame, settings: Settings
) -> DataFrame:
    """Count active agents in each month of their first year, by hire month and referral status."""
    cohort_keys = ["hire_month", "referred"]
    history_range = (settings.history_start, settings.month_start(1))
    recruits = (
        people(roster.filter(F.col("title") == AGENT))
        .select(
            SELLER_KEY,
            month_of("hire_date").alias("hire_month"),
            F.isnotnull("referrer").alias("referred"),
        )
        .filter(in_period("hire_month", *history_range))
    )
    sales_with_month = with_month(sales.filter(in_period("paid_date", *history_range)))
    activity = (
        join_sellers(
            sales_with_month.groupBy(SELLER_KEY, "month").agg(*totals("amount")),
            recruits,
        )
        .groupBy(
            *cohort_keys,
            months_after("month", "hire_month").cast("bigint").alias("months_since"),
        )
        .agg(F.count("*").alias("active"), *totals("amount"))
    )
    elapsed_months = months_after(date_literal(settings.month_start()), "hire_month")
    month_offsets = F.sequence(
        F.lit(0), F.least(elapsed_months, F.lit(COHORT_MONTHS - 1)).cast("bigint")
    )
    cohort_sizes = recruits.groupBy(*cohort_keys).agg(F.count("*").alias("recruits"))
    month_spine = cohort_sizes.select(
        *cohort_keys, F.explode(month_offsets).alias("months_since"), "recruits"
    )
    return zero_fill(
        month_spine.join(activity, [*cohort_keys, "months_since"], "left"),
        ["active", "amount"],
    )
