"""Checks for sales with no matching seller, and for roster rows that drop or duplicate sales."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.columns import (
    blank_to_null,
    first_match,
    null_to_zero,
    totals,
)
from coverledger.functions.keys import without_zeros
from coverledger.operators.joins import with_merge_hint, skew_join
from coverledger.operators.near_matches import find_hamming_matches
from coverledger.plans.commissions.attribution import (
    SELLER_KEY,
    distinct_seller_keys,
    with_seller_key,
)
from coverledger.plans.commissions.pricing import filter_report_month
from coverledger.plans.trackers import teams

# Key expressions for each kind of roster identifier. ``led_team`` is a composite key; the others use one part.
_IDENTIFIER_EXPRS = {
    "code": ("code", "''"),
    "phone": ("phone", "''"),
    "name": ("if(code IS NOT NULL, upper(name), NULL)", "''"),
    "team": ("if(manages, team, NULL)", "''"),
    "led_team": ("if(manages, name, NULL)", "team"),
}

# Maps each problem to (identifier kind, lookup key expressions, violation condition on the lookup result).
_CHECKS = {
    "repeated_code": ("code", _IDENTIFIER_EXPRS["code"], "holders > 1"),
    "repeated_phone": ("phone", _IDENTIFIER_EXPRS["phone"], "holders > 1"),
    "namesake": ("name", _IDENTIFIER_EXPRS["name"], "several_codes"),
    "shared_team": ("team", _IDENTIFIER_EXPRS["team"], "holders > 1"),
    "no_phone": ("phone", ("if(phone IS NULL, '', NULL)", "''"), "true"),
    "unknown_manager": ("led_team", ("manager", "team"), "holders IS NULL"),
    "unknown_referrer": ("phone", ("referrer", "''"), "holders IS NULL"),
}


def find_unattributed_sales(sales: DataFrame, roster: DataFrame) -> DataFrame:
    """Return sales that match no roster phone number, and whether they match an agent name or code instead."""
    aliases = roster.selectExpr(
        "staff_row",
        "stack(2, 0, 'name', upper(agent_name), 1, 'code', upper(agent_code)) AS (rank, reason, typed)",
    )
    alias_lookup = (
        aliases.groupBy("typed", "rank", "reason")
        .agg(F.count("*").alias("candidates"), F.min("staff_row").alias("staff_row"))
        .groupBy("typed")
        .agg(
            F.min(F.struct("rank", "reason", "candidates", "staff_row")).alias("known")
        )
    )
    unmatched = skew_join(
        sales.withColumn(SELLER_KEY, without_zeros("seller_ref")),
        distinct_seller_keys(roster),
        SELLER_KEY,
        "left_anti",
    )
    unmatched = unmatched.withColumn(
        "typed", F.when(F.isnotnull(SELLER_KEY), F.upper("seller_ref"))
    )
    return skew_join(unmatched, alias_lookup, "typed", "left").select(
        "entry_id",
        "paid_date",
        "seller_ref",
        "amount",
        F.expr(
            "coalesce(known.reason, if(typed IS NULL, 'blank', 'unknown')) AS reason"
        ),
        null_to_zero("known.candidates").alias("candidates"),
        "known.staff_row",
    )


def suggest_seller_matches(sales: DataFrame, roster: DataFrame) -> DataFrame:
    """Suggest roster phone numbers for unmatched numbers, ignoring spaces and allowing one wrong digit."""
    phones = distinct_seller_keys(roster)
    seller_totals = (
        with_seller_key(sales)
        .groupBy(SELLER_KEY)
        .agg(F.count("*").alias("sales"), *totals("amount"))
    )
    unmatched = (
        seller_totals.join(with_merge_hint(phones), SELLER_KEY, "left_anti")
        .withColumn("typed", F.replace(SELLER_KEY, F.lit(" ")))
        .filter(F.col("typed").rlike(r"^[0-9]+\z"))
        .groupBy("typed")
        .agg(*totals("sales", "amount"))
    )
    return find_hamming_matches(unmatched, phones.toDF("typed"), "typed").selectExpr(
        "typed",
        "closest AS suggested_phone",
        "differences",
        "candidates",
        "sales",
        "amount",
    )


def roster_conflicts(roster: DataFrame) -> DataFrame:
    """Return one row per roster row and failed check. All checks share one aggregation and one join."""

    def trim_to_null(name: str) -> Column:
        return blank_to_null(F.trim(name))

    normalized = roster.select(
        "staff_row",
        "agent_code",
        trim_to_null("agent_code").alias("code"),
        trim_to_null("agent_name").alias("name"),
        trim_to_null("team_code").alias("team"),
        trim_to_null("sm_name").alias("manager"),
        without_zeros("phone").alias("phone"),
        without_zeros("referrer_phone").alias("referrer"),
        teams.is_manager().alias("manages"),
    )
    join_keys = ["kind", "part1", "part2"]
    identifier_args = ", ".join(
        f"'{kind}', {', '.join(parts)}" for kind, parts in _IDENTIFIER_EXPRS.items()
    )
    identifier_counts = (
        normalized.selectExpr(
            "code",
            f"stack({len(_IDENTIFIER_EXPRS)}, {identifier_args}) AS (kind, part1, part2)",
        )
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("holders"),
            F.expr("min(code) < max(code) AS several_codes"),
        )
    )
    check_args = ", ".join(
        f"'{problem}', '{kind}', {', '.join(parts)}"
        for problem, (kind, parts, _) in _CHECKS.items()
    )
    checks = normalized.selectExpr(
        "staff_row",
        "agent_code",
        f"stack({len(_CHECKS)}, {check_args}) AS (problem, kind, part1, part2)",
    )
    is_violation = first_match(
        (F.col("problem") == problem, F.expr(condition))
        for problem, (_, _, condition) in _CHECKS.items()
    )
    joined = skew_join(
        checks.filter("part1 IS NOT NULL"), identifier_counts, join_keys, "left"
    )
    return joined.filter(is_violation).select("staff_row", "problem", "agent_code")


def director_mismatches(
    sales: DataFrame, roster: DataFrame, settings: Settings
) -> DataFrame:
    """Return team members whose regional director differs from their manager's, with their report month sales.

    The regional report attributes such a member's sales to one director, but their headcount and the
    manager's override to the other. If a manager has several roster rows, the first one is used.
    """
    seller_totals = (
        with_seller_key(filter_report_month(sales, settings))
        .groupBy(SELLER_KEY)
        .agg(*totals("amount"))
    )
    managers = (
        teams.with_team(teams.channel_managers(roster, settings), "agent_name")
        .groupBy(*teams.TEAM_KEY)
        .agg(F.min_by("sd_name", "staff_row").alias("manager_sd_name"))
    )
    members = skew_join(
        teams.members(roster, seller_totals, settings), managers, teams.TEAM_KEY
    )
    return members.filter(
        "upper(sd_name) IS DISTINCT FROM upper(manager_sd_name)"
    ).selectExpr(
        "staff_row",
        "agent_code",
        "team_code",
        "sm_name",
        "sd_name",
        "manager_sd_name",
        "coalesce(amount, 0) AS amount",
    )
