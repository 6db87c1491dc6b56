"""Checks for duplicate sales and outlier amounts, and their effect on the reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverledger import schemas
from coverledger.config import Settings
from coverledger.functions.columns import (
    FINGERPRINT_COLUMNS,
    all_of,
    fingerprint,
    first_match,
    null_to_blank,
    total,
    totals,
)
from coverledger.functions.keys import normalize_name, plate_key
from coverledger.operators import running
from coverledger.operators.joins import skew_join
from coverledger.plans.commissions.attribution import (
    SELLER_KEY,
    select_sellers,
    filter_channel_staff,
    join_sellers,
    with_seller_key,
)
from coverledger.plans.commissions.detail import sales_detail
from coverledger.plans.commissions.pricing import filter_report_month, with_rates
from coverledger.sources.storage import materialize
from coverledger.sources.tables import Inputs

# A misparsed separator scales an amount by a factor of 1,000; real premiums for one product vary far less.
OUTLIER_FACTOR = 100

# A policy that extends another and overlaps it by at most this many days is an early renewal.
EARLY_RENEWAL_DAYS = 30


def find_duplicate_entries(sales: DataFrame) -> DataFrame:
    """Classify duplicate contract numbers as ``repeated`` (exact), ``split`` (only amounts differ) or ``shared``."""
    detail_cols = [
        name for name in schemas.SALE if name not in ("contract_no", "amount", "seq_no")
    ]
    detail_hashes = fingerprint(*detail_cols, F.array(*map(F.isnull, detail_cols)))
    versions = (
        sales.filter("contract_no <> ''")
        .groupBy("contract_no", *detail_hashes, "amount")
        .agg(F.count("*").alias("entries"), F.min("entry_id").alias("first_entry_id"))
    )
    same_details = all_of(
        F.min(hash_col) == F.max(hash_col) for hash_col in FINGERPRINT_COLUMNS
    )
    kind = first_match(
        [(F.count("*") == 1, "repeated"), (same_details, "split")], "shared"
    )
    contracts = versions.groupBy("contract_no").agg(
        F.sum("entries").alias("entries"),
        F.count("*").alias("versions"),
        kind.alias("kind"),
        F.min("first_entry_id").alias("first_entry_id"),
        total(F.expr("amount * entries")).alias("amount"),
        total(F.expr("amount * (entries - 1)")).alias("excess_amount"),
    )
    return contracts.filter("entries > 1")


def find_premium_outliers(sales: DataFrame, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Return sales whose amount is at least ``factor`` times above or below their product's exact median."""
    premiums = sales.filter("amount > 0 AND product IS NOT NULL").selectExpr(
        "entry_id", "upper(product) AS product", "amount"
    )
    # Integer division gives the same result as comparing by multiplication, and cannot overflow.
    direction = first_match(
        [
            (F.expr(f"amount div {factor} >= median_amount"), "high"),
            (F.expr(f"amount <= median_amount div {factor}"), "low"),
        ]
    )
    medians = running.compute_lower_medians(
        premiums, "product", "amount"
    ).withColumnRenamed("amount", "median_amount")
    flagged = skew_join(premiums, medians, "product").withColumn("direction", direction)
    return flagged.filter("direction IS NOT NULL").select(
        *premiums.columns, "median_amount", "direction"
    )


def overlapping_covers(
    sales: DataFrame, early_renewal_days: int = EARLY_RENEWAL_DAYS
) -> DataFrame:
    """Return policies that start while another is active for the same product and vehicle or person.

    Ties on start date are broken by longest term, then by entry order. Of the earlier policies, the one that
    ends last is reported. It is found with a running maximum over each insured subject's start dates, which
    avoids a self-join. ``kind`` is ``same_contract`` if both share a contract number, ``early_renewal`` if the
    overlap is short and the new policy ends later, and ``double_cover`` otherwise.
    """
    valid_sales = sales.filter(
        "start_date <= end_date AND product IS NOT NULL AND (plate <> '' OR insured_dob IS NOT NULL)"
    )
    normalized = valid_sales.withColumns(
        {
            "name": F.when(F.isnotnull("insured_dob"), normalize_name("insured_name")),
            "plate": plate_key("plate"),
        }
    )
    subject_expr = "coalesce(plate, insured_dob || ' ' || nullif(name, '')) AS subject"
    key_cols = ["subject", "product"]
    policy_cols = ["contract_no", "start_date", "end_date", "amount"]
    policies = normalized.selectExpr(
        "entry_id", subject_expr, "upper(product) AS product", *policy_cols
    )
    policies = materialize(policies.filter("subject IS NOT NULL"))

    preceding_window = (
        Window.partitionBy(*key_cols)
        .orderBy("start_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    overlap_dates = (
        policies.groupBy(*key_cols, "start_date")
        .agg(
            F.expr("count(*) AS policies"),
            F.expr("max((end_date, ~entry_id, entry_id, contract_no)) AS longest"),
        )
        .withColumn("running", F.max("longest").over(preceding_window))
        .filter("policies > 1 OR running.end_date >= start_date")
    )
    kind_expr = f"""CASE WHEN contract_no <> '' AND contract_no = earlier.contract_no THEN 'same_contract'
                    WHEN end_date > earlier.end_date AND overlap_days <= {early_renewal_days} THEN 'early_renewal'
                    ELSE 'double_cover' END AS kind"""
    return (
        skew_join(policies, overlap_dates, [*key_cols, "start_date"])
        .withColumn(
            "earlier",
            F.expr("greatest(running, if(longest.entry_id = entry_id, NULL, longest))"),
        )
        .filter("earlier.end_date >= start_date")
        .withColumn(
            "overlap_days",
            F.expr(
                "bigint(datediff(least(end_date, earlier.end_date), start_date) + 1)"
            ),
        )
        .selectExpr(
            *policies.columns,
            "earlier.entry_id AS earlier_entry_id",
            "overlap_days",
            kind_expr,
        )
    )


def reconcile_reports(inputs: Inputs, settings: Settings) -> DataFrame:
    """Reconcile attributed sales with the regional report and sales detail totals, per director."""
    month_sales = with_seller_key(filter_report_month(inputs.sales, settings))
    unioned = _union_by_name(
        month_sales.selectExpr(SELLER_KEY, "amount AS attributed_amount"),
        with_rates(month_sales, inputs.rates, settings).selectExpr(
            SELLER_KEY, "amount AS tracker_amount"
        ),
    )
    seller_totals = unioned.groupBy(SELLER_KEY).agg(
        *totals("attributed_amount", "tracker_amount")
    )
    amounts = _union_by_name(
        join_sellers(
            seller_totals,
            select_sellers(filter_channel_staff(inputs.roster, settings), "sd_name"),
        ),
        sales_detail(inputs, settings).selectExpr("sd_name", "amount AS detail_amount"),
    )
    return (
        amounts.groupBy(null_to_blank("sd_name").alias("sd_name"))
        .agg(*totals("attributed_amount", "tracker_amount", "detail_amount"))
        .selectExpr(
            "sd_name",
            "attributed_amount",
            "tracker_amount - attributed_amount AS added_by_rates",
            "tracker_amount",
            "tracker_amount - detail_amount AS dropped_as_repeats",
            "detail_amount",
        )
    )


def _union_by_name(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.unionByName(right, allowMissingColumns=True)
