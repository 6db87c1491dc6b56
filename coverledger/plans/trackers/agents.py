"""The agent report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.columns import totals
from coverledger.functions.keys import without_zeros
from coverledger.operators.joins import skew_join
from coverledger.operators.summaries import zero_fill
from coverledger.plans.commissions.attribution import (
    SELLER_KEY,
    select_sellers,
    filter_channel_staff,
    join_sellers,
    with_seller_key,
)
from coverledger.plans.commissions.pricing import filter_report_month, price
from coverledger.plans.trackers.teams import AGENT
from coverledger.sources.tables import Inputs

_AGENT_COLUMNS = (
    "staff_row",
    "agent_code",
    "agent_name",
    "title",
    "channel",
    "sm_name",
    "sd_name",
)
_MEASURES = ("amount", "converted_sales", "net_revenue", "today_amount", "ag_bonus")


def agent_tracker(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return every agent in the channel, regardless of status, with their report-month sales and referral count.

    Agents are keyed by code and name. Sales under any phone listed for that key are attributed to the agent.
    """
    agent_keys = ["code", "name"]
    staff = select_sellers(
        filter_channel_staff(inputs.roster, settings),
        *_AGENT_COLUMNS,
        F.trim("agent_code").alias("code"),
        F.trim("agent_name").alias("name"),
    )
    priced_sales = price(
        with_seller_key(filter_report_month(inputs.sales, settings)),
        inputs.rates,
        settings,
    )
    sales_by_phone = priced_sales.groupBy(SELLER_KEY).agg(*totals(*_MEASURES))
    sales_by_agent = (
        join_sellers(sales_by_phone, staff)
        .groupBy(*agent_keys)
        .agg(*totals(*_MEASURES))
    )
    referrer_key = without_zeros("referrer_phone").alias(SELLER_KEY)
    referral_counts = inputs.roster.groupBy(referrer_key).agg(
        F.count("*").alias("referrals")
    )

    agents = skew_join(
        staff.filter(F.col("title") == AGENT), referral_counts, SELLER_KEY, "left"
    )
    agents = skew_join(agents, sales_by_agent, agent_keys, "left")
    return zero_fill(
        agents.select(*_AGENT_COLUMNS, *_MEASURES, "referrals"),
        [*_MEASURES, "referrals"],
    )
