"""Performance report queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverledger.config import DEFAULTS, Settings
from coverledger.operators.summaries import cast_decimals_to_double
from coverledger.plans.commissions.detail import contract_commissions
from coverledger.plans.publishing.presentation import prepare_for_export
from coverledger.plans.trackers import agents, directors, managers
from coverledger.sources.tables import Tables


def agent_tracker(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the daily agent report: sales, bonus and recruits per agent, including agents with no sales."""
    return prepare_for_export(
        "agent_tracker", agents.agent_tracker(Tables(spark, data_dir).inputs, settings)
    )


def manager_tracker(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the daily manager report: sales, commissions, and new and active agent counts per team."""
    return prepare_for_export(
        "manager_tracker",
        managers.manager_tracker(Tables(spark, data_dir).inputs, settings),
    )


def manager_tracker_compat(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the legacy manager report, which sums incentive rates instead of amounts."""
    report = managers.manager_tracker(
        Tables(spark, data_dir).inputs, settings, legacy_incentive=True
    )
    return prepare_for_export("manager_tracker", report)


def team_plus_own(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the production on which each manager earns overrides: team sales plus their own sales."""
    inputs = Tables(spark, data_dir).inputs
    return cast_decimals_to_double(
        managers.sum_team_and_own_production(
            contract_commissions(inputs, settings), inputs.roster, settings
        )
    )


def contest_standings(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank teams by incentive earned in each contest season and return the top ten ranks."""
    return cast_decimals_to_double(
        managers.contest_standings(Tables(spark, data_dir).inputs, settings)
    )


def director_headcount(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count in-service agents, this month's hires and agents with sales in each region."""
    tables = Tables(spark, data_dir)
    return directors.director_headcount(tables.sales, tables.roster, settings)


def director_tracker(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the daily regional report: revenue, all commissions and headcounts per director, largest first."""
    return prepare_for_export(
        "director_tracker",
        directors.director_tracker(Tables(spark, data_dir).inputs, settings),
    )


def channel_tracker(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the regional report for the head of the channel."""
    regional_report = directors.director_tracker(
        Tables(spark, data_dir).inputs, settings
    )
    return prepare_for_export(
        "channel_tracker", directors.channel_tracker(regional_report, settings)
    )


def director_contribution(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each region's share of the month's business and its manager count."""
    return directors.director_contribution(Tables(spark, data_dir).inputs, settings)


def month_to_date_progress(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each region's month-to-date sales with the prior year, day by day."""
    tables = Tables(spark, data_dir)
    return directors.month_to_date_progress(tables.sales, tables.roster, settings)
