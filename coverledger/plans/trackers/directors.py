"""Reports on regional directors and on the channel as a whole."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.columns import null_to_zero, total, totals
from coverledger.functions.dates import date_literal, in_period
from coverledger.functions.money import share
from coverledger.operators import running
from coverledger.operators.joins import skew_join
from coverledger.operators.summaries import zero_fill
from coverledger.plans.commissions.attribution import (
    SELLER_KEY,
    select_sellers,
    filter_channel_staff,
    join_sellers,
    with_seller_key,
)
from coverledger.plans.commissions.detail import contract_commissions
from coverledger.plans.commissions.pricing import filter_report_month, with_rates
from coverledger.plans.trackers import teams
from coverledger.plans.trackers.managers import sum_team_and_own_production
from coverledger.sources.storage import materialize
from coverledger.sources.tables import Inputs

# Seller measures roll up to the seller's director; manager commissions roll up to the manager's director.
_SELLER_MEASURES = ("amount", "net_revenue", "ag_bonus", "sd_or", "sd_io")
_MANAGER_MEASURES = ("sm_or", "sm_io")
_REPORT_MEASURES = (
    "amount",
    "net_revenue",
    "ag_bonus",
    "sm_or",
    "sd_or",
    "new_agents",
    "agents",
    "active_agents",
    "sm_io",
    "sd_io",
)


def director_headcount(
    sales: DataFrame, roster: DataFrame, settings: Settings
) -> DataFrame:
    """Count the agents, new recruits and active sellers in the teams of each director's managers."""
    active_sellers = (
        with_seller_key(filter_report_month(sales, settings))
        .select(SELLER_KEY)
        .distinct()
    )
    return _headcount_by_region(
        teams.members(roster, active_sellers, settings), roster, settings
    )


def director_tracker(inputs: Inputs, settings: Settings) -> DataFrame:
    """Return report-month sales, commissions at every level and headcounts for each director with sales.

    Sales are grouped by exact director name; manager commissions and headcounts are joined case-insensitively.
    Sales are scanned only once, because active sellers are derived from the per-seller production totals.
    """
    production = materialize(
        contract_commissions(inputs, settings)
        .groupBy("sd_name", "sm_name", "team_code", "agent_code", "title")
        .agg(*totals(*_SELLER_MEASURES, *_MANAGER_MEASURES))
    )
    sales_by_director = (
        production.filter("sd_name IS NOT NULL")
        .groupBy("sd_name")
        .agg(*totals(*_SELLER_MEASURES))
    )
    manager_overrides = (
        sum_team_and_own_production(
            production, inputs.roster, settings, _MANAGER_MEASURES
        )
        .groupBy(F.upper("sd_name").alias("region"))
        .agg(*(F.round(F.sum(name)).alias(name) for name in _MANAGER_MEASURES))
    )
    active_sellers = teams.with_team(production, "sm_name").withColumn(
        "active_agents", teams.is_individual_contributor("title")
    )
    people = teams.get_roster_team_members(inputs.roster, settings).unionByName(
        active_sellers, allowMissingColumns=True
    )
    headcounts = _headcount_by_region(
        people, inputs.roster, settings
    ).withColumnRenamed("sd_name", "region")
    regions = sales_by_director.withColumn("region", F.upper("sd_name"))
    joined = regions.join(manager_overrides, "region", "left").join(
        headcounts, "region", "left"
    )
    return zero_fill(
        joined.select("sd_name", *_REPORT_MEASURES),
        [*_MANAGER_MEASURES, *teams.HEADCOUNTS],
    )


def channel_tracker(regions: DataFrame, settings: Settings) -> DataFrame:
    """Prepend the channel director's code and name to each row of :func:`director_tracker`."""
    director = settings.director
    return regions.select(
        F.lit(director.code).alias("cd_code"),
        F.lit(director.name).alias("cd_name"),
        "*",
    )


def director_contribution(inputs: Inputs, settings: Settings) -> DataFrame:
    """Rank directors by their :func:`director_tracker` amount, with share, cumulative share and manager count."""
    sales_with_rates = with_rates(
        with_seller_key(filter_report_month(inputs.sales, settings)),
        inputs.rates,
        settings,
    )
    attributed_sales = join_sellers(
        sales_with_rates.groupBy(SELLER_KEY).agg(*totals("amount")),
        _sellers_by_region(inputs.roster, settings),
    )
    manager_counts = (
        teams.channel_managers(inputs.roster, settings)
        .groupBy(F.upper("sd_name").alias("sd_name"))
        .agg(F.count_distinct("agent_code").alias("managers"))
    )
    sort_keys = [F.desc("amount"), "sd_name"]
    regions = (
        attributed_sales.groupBy("sd_name")
        .agg(*totals("amount"))
        .join(manager_counts, "sd_name", "left")
    )
    regions = running.bucket_by_range(regions, sort_keys)
    grand_total = regions.agg(F.sum("amount")).scalar()
    ranked = running.with_bucketed_row_number(regions, "position", sort_keys)
    ranked = running.with_preceding_sum(
        ranked, "ahead", "amount", sort_keys
    ).withColumn("whole", grand_total)
    return ranked.select(
        "sd_name",
        "position",
        "amount",
        share("amount", "whole").alias("share"),
        share(F.expr("ahead + amount"), "whole").alias("running_share"),
        null_to_zero("managers").alias("managers"),
    )


def month_to_date_progress(
    sales: DataFrame, roster: DataFrame, settings: Settings
) -> DataFrame:
    """Return each director's daily and month-to-date sales through the run date, with a prior-year comparison."""
    month_start = settings.month_start()
    elapsed_days = (
        min(settings.run_date + timedelta(days=1), settings.month_start(1))
        - month_start
    ).days
    in_report_month = in_period("paid_date", month_start, settings.month_start(1))
    in_prior_year_month = in_period(
        "paid_date", settings.month_start(-12), settings.month_start(-11)
    )
    sales_by_seller_day = (
        with_seller_key(
            sales.filter(
                (in_report_month | in_prior_year_month)
                & (F.day("paid_date") <= elapsed_days)
            )
        )
        .groupBy(SELLER_KEY, F.day("paid_date").alias("day"))
        .agg(
            total(F.when(in_report_month, F.col("amount"))).alias("amount"),
            total(F.when(in_prior_year_month, F.col("amount"))).alias("year_ago"),
        )
    )
    attributed_sales = join_sellers(
        sales_by_seller_day, _sellers_by_region(roster, settings)
    )
    daily_sales = attributed_sales.groupBy("sd_name", "day").agg(
        *totals("amount", "year_ago")
    )
    # Collect each director's days (at most 31) into one map, then explode a date spine to fill the gaps.
    sales_maps = daily_sales.groupBy("sd_name").agg(
        F.expr(
            "map_from_entries(collect_list(struct(day, struct(amount, year_ago)))) AS sold"
        )
    )
    date_spine = sales_maps.withColumn(
        "day", F.explode(F.sequence(F.lit(1), F.lit(elapsed_days)))
    )
    amount = null_to_zero(F.expr("sold[day].amount"))
    prior_year_amount = null_to_zero(F.expr("sold[day].year_ago"))
    mtd_window = Window.partitionBy("sd_name").orderBy("day")
    return date_spine.select(
        "sd_name",
        F.date_add(date_literal(month_start), F.col("day") - 1).alias("day"),
        amount.alias("amount"),
        F.sum(amount).over(mtd_window).alias("month_to_date"),
        F.sum(prior_year_amount).over(mtd_window).alias("year_ago_to_date"),
    )


def _headcount_by_region(
    people: DataFrame, roster: DataFrame, settings: Settings
) -> DataFrame:
    """Roll up team headcounts to the director of each team's manager."""
    managers = teams.with_team(teams.channel_managers(roster, settings), "agent_name")
    team_regions = (
        managers.select(*teams.TEAM_KEY, F.upper("sd_name").alias("sd_name"))
        .dropna()
        .distinct()
    )
    return teams.aggregate_headcounts(
        skew_join(people.drop("sd_name"), team_regions, teams.TEAM_KEY), ["sd_name"]
    )


def _sellers_by_region(roster: DataFrame, settings: Settings) -> DataFrame:
    staff = filter_channel_staff(roster, settings).filter("sd_name IS NOT NULL")
    return select_sellers(staff, F.upper("sd_name").alias("sd_name"))
