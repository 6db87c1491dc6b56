"""Team membership and headcounts for the sales force.

Agents (AG) report to sales managers (SM), who report to regional directors (SD). A team is identified by a
composite key of team code and manager name. The name is in ``agent_name`` on a manager's row and in
``sm_name`` on a member's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.dates import in_period
from coverledger.functions.keys import without_zeros
from coverledger.functions.text import matches
from coverledger.operators.joins import skew_join
from coverledger.plans.commissions.attribution import SELLER_KEY, filter_channel_staff

AGENT, MANAGER, DIRECTOR = "AG", "SM", "SD"
# Active and pending statuses; excludes staff who have left.
IN_SERVICE_STATUSES = ("A", "P")

TEAM_KEY = ["team", "team_leader"]
HEADCOUNTS = ("agents", "new_agents", "active_agents")


def is_manager() -> Column:
    """Return whether the row's title is any grade of sales manager."""
    return matches("upper(title)", containing=[MANAGER])


def is_individual_contributor(title_expr: str) -> Column:
    """Return whether the SQL expression ``title_expr`` is non-null and not a manager or director title."""
    return ~matches(title_expr, containing=[MANAGER, DIRECTOR])


def channel_managers(roster: DataFrame, settings: Settings) -> DataFrame:
    """Filter the roster to the channel's sales managers."""
    return filter_channel_staff(roster, settings).filter(is_manager())


def with_team(staff: DataFrame, leader_column: str) -> DataFrame:
    """Add the team key columns, taking the manager's name from ``leader_column``."""
    return staff.withColumns(
        {"team": F.trim("team_code"), "team_leader": F.trim(leader_column)}
    )


def get_roster_team_members(roster: DataFrame, settings: Settings) -> DataFrame:
    """Return the roster rows that belong to a team, with ``agents`` and ``new_agents`` headcount flags."""
    is_agent = matches("title", [AGENT]) & matches("status", IN_SERVICE_STATUSES)
    is_new_hire = in_period(
        "hire_date", settings.month_start(), settings.month_start(1)
    )
    team_members = with_team(roster, "sm_name").dropna(subset=TEAM_KEY)
    return team_members.withColumns(
        {"agents": is_agent, "new_agents": is_agent & is_new_hire}
    )


def members(
    roster: DataFrame, seller_totals: DataFrame, settings: Settings
) -> DataFrame:
    """Return the roster rows that belong to a team, with their sales totals and headcount flags.

    ``seller_totals`` has one row per seller with a sale in the month. Sales are joined only to members in the channel.
    """
    join_key = F.when(F.col("channel") == settings.channel, without_zeros("phone"))
    team_members = get_roster_team_members(roster, settings).withColumn(
        SELLER_KEY, join_key
    )
    joined = skew_join(
        team_members,
        seller_totals.withColumn("has_sold", F.lit(True)),
        SELLER_KEY,
        "left",
    )
    return joined.withColumn(
        "active_agents", F.col("has_sold") & is_individual_contributor("title")
    )


def aggregate_headcounts(
    team_members: DataFrame, keys: list[str], measures: tuple[str, ...] = ()
) -> DataFrame:
    """Group :func:`members` rows by ``keys``, summing ``measures`` and counting distinct agent codes per flag."""
    sums = [F.sum(name).alias(name) for name in measures]
    flags = [F.bool_or(name).alias(name) for name in HEADCOUNTS]
    counts = [
        F.expr(f"count_if({name} AND agent_code IS NOT NULL) AS {name}")
        for name in HEADCOUNTS
    ]
    return (
        team_members.groupBy(*keys, "agent_code")
        .agg(*sums, *flags)
        .groupBy(*keys)
        .agg(*sums, *counts)
    )
