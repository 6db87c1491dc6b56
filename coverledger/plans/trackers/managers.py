"""Reports on sales managers and their teams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.columns import totals
from coverledger.operators.joins import skew_join
from coverledger.plans.commissions.attribution import (
    SELLER_KEY,
    select_sellers,
    filter_channel_staff,
    join_sellers,
    with_seller_key,
)
from coverledger.plans.commissions.detail import CONTRACT_MEASURES
from coverledger.plans.commissions.pricing import (
    in_contest_season,
    filter_report_month,
    price,
)
from coverledger.plans.trackers import teams
from coverledger.sources.tables import Inputs

CONTEST_PLACES = 10


def manager_tracker(
    inputs: Inputs, settings: Settings, legacy_incentive: bool = False
) -> DataFrame:
    """Return the report month's team sales, commissions and headcounts for each manager with a team.

    With ``legacy_incentive``, ``sm_io`` sums incentive rates instead of amounts to match legacy reports.
    """
    measures = ("amount", "net_revenue", "ag_bonus", "today_amount", "sm_or", "sm_io")
    priced_sales = price(
        with_seller_key(filter_report_month(inputs.sales, settings)),
        inputs.rates,
        settings,
    ).withColumns(
        {
            "ag_bonus": F.round("ag_bonus"),
            "sm_io": F.col("sm_io_rate" if legacy_incentive else "sm_io"),
        }
    )
    seller_totals = priced_sales.groupBy(SELLER_KEY).agg(*totals(*measures))
    team_metrics = teams.aggregate_headcounts(
        teams.members(inputs.roster, seller_totals, settings), teams.TEAM_KEY, measures
    )

    manager_cols = [
        "agent_code",
        "agent_name",
        "team_code",
        "title",
        "hire_date",
        "sd_name",
    ]
    managers = (
        teams.channel_managers(inputs.roster, settings)
        .groupBy(*manager_cols)
        .agg(F.count("*").alias("listings"))
    )
    # Sales count once per roster row, so a manager listed twice gets double the totals. The narrow decimal types
    # avoid precision loss in the multiplication.
    scale_by_listings = "CAST(coalesce({}, 0) AS decimal(27,6)) * CAST(listings AS decimal(10,0))".format
    return skew_join(
        teams.with_team(managers, "agent_name"), team_metrics, teams.TEAM_KEY
    ).selectExpr(
        *manager_cols,
        "coalesce(amount, 0) * listings AS amount",
        "coalesce(net_revenue, 0) * listings AS net_revenue",
        f"{scale_by_listings('ag_bonus')} AS ag_bonus",
        "coalesce(today_amount, 0) * listings AS today_amount",
        f"round({scale_by_listings('sm_or')}) AS sm_or",
        *teams.HEADCOUNTS,
        f"{scale_by_listings('sm_io')} AS sm_io",
    )


def sum_team_and_own_production(
    production: DataFrame,
    roster: DataFrame,
    settings: Settings,
    measures: Sequence[str] = CONTRACT_MEASURES,
) -> DataFrame:
    """For each manager's roster row, sum their own sales and those of non-managers with the same team code.

    ``production`` must contain the seller's ``agent_code``, ``team_code`` and ``title`` plus the measures. Each
    row maps to at most one attribution key and each manager joins on two, so it is scanned only once.
    """
    own_key = F.struct(F.lit("own").alias("kind"), F.trim("agent_code").alias("code"))
    team_key = F.struct(F.lit("team").alias("kind"), F.trim("team_code").alias("code"))
    attribution_key = F.when(teams.is_manager(), own_key).when(
        teams.is_individual_contributor("upper(title)"), team_key
    )
    totals_by_key = (
        production.groupBy(attribution_key.alias("account"))
        .agg(*totals(*measures))
        .select("account.*", *measures)
    )

    manager_cols = ["staff_row", "agent_code", "agent_name", "team_code", "sd_name"]
    manager_keys = teams.channel_managers(roster, settings).select(
        *manager_cols, F.inline(F.array(own_key, team_key))
    )
    return (
        skew_join(manager_keys, totals_by_key, ["kind", "code"], "left")
        .groupBy(*manager_cols)
        .agg(*totals(*measures))
    )


def contest_standings(
    inputs: Inputs, settings: Settings, max_rank: int = CONTEST_PLACES
) -> DataFrame:
    """Return the top teams by manager incentive for each contest year. Tied teams share a rank."""
    team_cols = ["team_code", "sm_name"]
    contest_sales = inputs.sales.filter(in_contest_season(settings))
    seller_totals = (
        price(with_seller_key(contest_sales), inputs.rates, settings)
        .filter("sm_io IS NOT NULL")
        .groupBy(SELLER_KEY, F.year("paid_date").cast("bigint").alias("contest_year"))
        .agg(*totals("sm_io", "net_revenue"))
    )
    sellers = select_sellers(
        filter_channel_staff(inputs.roster, settings).dropna(subset=team_cols),
        *team_cols,
        "agent_code",
    )
    team_totals = (
        join_sellers(seller_totals, sellers)
        .groupBy("contest_year", *team_cols)
        .agg(
            *totals("sm_io", "net_revenue"),
            F.count_distinct("agent_code").alias("sellers"),
        )
    )
    # Spark pushes the rank limit below the shuffle, so only each task's top-ranked rows are shuffled.
    rank = F.rank().over(Window.partitionBy("contest_year").orderBy(F.desc("sm_io")))
    top_teams = team_totals.withColumn("place", rank).filter(F.col("place") <= max_rank)
    return top_teams.selectExpr(
        "contest_year",
        *team_cols,
        "bigint(place) AS place",
        "sm_io",
        "net_revenue",
        "sellers",
    )
