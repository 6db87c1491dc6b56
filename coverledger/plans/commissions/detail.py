"""Row-level sales with commissions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.plans.commissions import pricing
from coverledger.plans.commissions.attribution import (
    select_sellers,
    filter_channel_staff,
    deduplicate_sellers,
    join_sellers,
    with_seller_key,
)
from coverledger.sources.tables import Inputs

CONTRACT_MEASURES = (
    "amount",
    "net_revenue",
    "converted_sales",
    "today_amount",
    *pricing.COMMISSIONS,
)

# The regional report rounds override and incentive rates to this many decimal places.
_REGIONAL_RATE_PLACES = 4


def sale_commissions(inputs: Inputs, settings: Settings) -> DataFrame:
    """Compute commissions over the full history, with one row per sale, matching roster row and effective rate."""
    attributed = join_sellers(
        with_seller_key(inputs.sales),
        select_sellers(inputs.roster, "staff_row", "channel"),
    )
    return pricing.price(attributed, inputs.rates, settings).select(
        "entry_id",
        "staff_row",
        "rate_row",
        "paid_date",
        "channel",
        "amount",
        "net_revenue",
        "converted_sales",
        *pricing.COMMISSIONS,
    )


def sales_detail(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return the channel's report month sales with seller details and commissions, deduplicating identical rows."""
    agent_cols = ["agent_code", "agent_name", "title", "channel"]
    org_cols = ["sm_name", "sd_name", "hire_date"]
    sellers = select_sellers(
        filter_channel_staff(inputs.roster, settings), *agent_cols, *org_cols
    ).distinct()
    attributed = join_sellers(
        with_seller_key(pricing.filter_report_month(inputs.sales, settings)), sellers
    )
    priced = pricing.price(attributed, inputs.rates, settings).selectExpr(
        *agent_cols,
        "paid_date",
        "product",
        "provider",
        "line",
        "upper(insured_name) AS insured_name",
        "upper(buyer_name) AS buyer_name",
        "contract_no",
        *org_cols,
        "amount",
        "net_revenue",
        "sm_or",
        "sd_or",
        "round(ag_bonus) AS ag_bonus",
        "sm_io",
        "sd_io",
    )
    return priced.distinct()


def contract_commissions(inputs: Inputs, settings: Settings) -> DataFrame:
    """Compute the channel's report month commissions per contract, summing split premiums before tax and rates."""
    agent_cols = [
        "agent_code",
        "agent_name",
        "title",
        "team_code",
        "hire_date",
        "sm_name",
        "sd_name",
    ]
    contract_cols = [
        "contract_no",
        "paid_date",
        "product",
        "provider",
        "line",
        "sale_channel",
    ]
    sellers = deduplicate_sellers(
        filter_channel_staff(inputs.roster, settings), *agent_cols
    )
    contracts = (
        join_sellers(
            with_seller_key(pricing.filter_report_month(inputs.sales, settings)),
            sellers,
        )
        .withColumn("sale_channel", F.upper("sale_channel"))
        .groupBy(*agent_cols, *contract_cols)
        .agg(F.expr("sum(amount * listings) AS amount"))
    )
    rated = pricing.with_rates(
        pricing.with_revenue(contracts, settings), inputs.rates, settings
    )
    rounded_rates = {
        rate: F.round(rate, _REGIONAL_RATE_PLACES)
        for rate in pricing.RATES
        if rate != "bonus_rate"
    }
    priced = pricing.with_commissions(rated.withColumns(rounded_rates))
    return priced.select(*agent_cols, *contract_cols, "rate_row", *CONTRACT_MEASURES)
