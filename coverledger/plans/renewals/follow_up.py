"""Daily renewal reports: policies to follow up, and renewal performance by manager and director."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.columns import ColumnOrName, first_match, list_position
from coverledger.functions.dates import date_literal
from coverledger.functions.keys import match_key, seller_key, strip_leading_zeros
from coverledger.functions.money import rounded_ratio
from coverledger.functions.sql_text import either, text_match
from coverledger.functions.text import matches
from coverledger.operators import running
from coverledger.operators.joins import salted_join, skew_join
from coverledger.plans.commissions.attribution import filter_channel_staff
from coverledger.plans.renewals.matching import POLICY_FIELDS, first_renewals
from coverledger.plans.trackers.teams import DIRECTOR, MANAGER, IN_SERVICE_STATUSES

# Ordered from most to least urgent.
STATUSES = ("due_soon", "overdue", "not_due", "renewed")

_SELLER_FIELDS = (
    "agent_code",
    "agent_name",
    "title",
    "channel",
    "team_code",
    "sm_name",
    "sd_code",
    "sd_name",
)


def renewal_status(settings: Settings) -> Column:
    """Derive one of :data:`STATUSES` from the ``renewed_amount`` and ``end_date`` columns."""
    due_soon_cutoff = settings.run_date + timedelta(
        days=settings.renewals.due_soon_days
    )
    return first_match(
        [
            (F.col("renewed_amount") > 0, "renewed"),
            (F.col("end_date") < date_literal(settings.run_date), "overdue"),
            (F.col("end_date") <= date_literal(due_soon_cutoff), "due_soon"),
        ],
        "not_due",
    )


def payment_due(settings: Settings) -> Column:
    """Return the due date of the renewal payment."""
    return F.date_sub("end_date", settings.renewals.payment_lead_days)


def calling_order() -> list[ColumnOrName]:
    """Return the sort keys that order :func:`renewal_detail` rows by call priority."""
    return [
        list_position("renewal_status", STATUSES),
        "end_date",
        "entry_id",
        F.asc_nulls_last("staff_row"),
    ]


def renewal_detail(
    sales: DataFrame, roster: DataFrame, settings: Settings, double_lookup: bool = False
) -> DataFrame:
    """Return the channel's expiring policies with their seller, renewal, payment due date and status.

    A policy appears once per roster row that matches its seller by name or phone. With ``double_lookup``,
    names and phones are matched separately and both results are kept, as in the legacy reports.
    """
    policies = first_renewals(sales, settings).withColumns(
        {
            "seller_ref": F.upper(strip_leading_zeros("seller_ref")),
            "insured_name": F.upper("insured_name"),
            "buyer_name": F.upper("buyer_name"),
        }
    )
    key_map = F.create_map(
        F.lit("name"), seller_key("agent_name"), F.lit("phone"), seller_key("phone")
    )
    if double_lookup:
        extra_keys = ["matched_by"]
        seller_refs = F.explode(key_map).alias("matched_by", "seller_ref")
        policies = policies.withColumn(
            "matched_by", F.explode(F.lit(["name", "phone"]))
        )
    else:
        extra_keys = []
        seller_refs = F.explode(F.array_distinct(F.map_values(key_map))).alias(
            "seller_ref"
        )
    sellers = roster.select("staff_row", *_SELLER_FIELDS, seller_refs)

    in_channel = either(
        [
            text_match("channel", [settings.channel]),
            text_match(
                "sale_channel",
                [settings.director.title],
                containing=[settings.channel.upper()],
            ),
            text_match("sd_name", [settings.director.name]),
        ]
    )
    channel_policies = salted_join(
        policies, sellers, [*extra_keys, "seller_ref"], "staff_row", "left"
    ).filter(in_channel)
    return channel_policies.selectExpr(
        "entry_id",
        *extra_keys,
        "staff_row",
        *POLICY_FIELDS,
        *_SELLER_FIELDS,
        "renewal.seller_ref AS renewal_seller_ref",
        "renewal.buyer_name AS renewal_buyer_name",
        "renewal.contract_no AS renewal_contract_no",
        "renewal.product AS renewal_product",
        "renewal.sale_channel AS renewal_channel",
        "renewal.start_date AS renewal_start_date",
        "renewal.amount AS renewed_amount",
        "bigint(month(end_date)) AS expiry_month",
    ).withColumns(
        {
            "payment_due": payment_due(settings),
            "renewal_status": renewal_status(settings),
        }
    )


def renewal_by_manager(
    detail: DataFrame, roster: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate renewals by expiry month and manager. Policies without a known manager form one group."""
    manager_cols = ["agent_code", "agent_name", "title", "sd_name"]
    managers = filter_channel_staff(roster, settings).select(
        F.upper("agent_name").alias("leader"), *manager_cols
    )
    return _aggregate_by_leader(detail, "sm_name", managers, manager_cols)


def renewal_by_director(
    detail: DataFrame, roster: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate renewals by expiry month and director. Policies without a director are excluded."""
    directors = filter_channel_staff(roster, settings).selectExpr(
        "upper(agent_name) AS leader", "agent_code AS sd_code", "agent_name", "title"
    )
    policies_with_director = detail.filter("sd_name IS NOT NULL")
    return _aggregate_by_leader(
        policies_with_director, "sd_name", directors, ["sd_code", "sd_name", "title"]
    )


def build_renewal_worklist(detail: DataFrame) -> DataFrame:
    """Number the expiring policies by call priority, both channel-wide and per manager."""
    output_cols = [
        "renewal_status",
        "end_date",
        "payment_due",
        "sm_name",
        "agent_name",
        "insured_name",
        "amount",
    ]
    sort_keys = calling_order()
    worklist = running.bucket_by_range(
        detail.select("entry_id", "staff_row", *output_cols), sort_keys
    )
    worklist = running.with_bucketed_row_number(worklist, "position", sort_keys)
    worklist = running.with_bucketed_row_number(
        worklist, "manager_position", sort_keys, within=["sm_name"]
    )
    return worklist.select(
        "entry_id", "staff_row", "position", "manager_position", *output_cols
    )


def orphan_policies(
    detail: DataFrame, roster: DataFrame, settings: Settings
) -> DataFrame:
    """Find unrenewed expiring policies with no in-service seller and pick an assignee for each.

    The assignee is the former seller's manager if the roster has an in-service leader with that name. Otherwise it
    falls back to their director, subject to the same check, and then to the channel director.
    """
    is_in_service = matches("upper(status)", IN_SERVICE_STATUSES)
    policy_cols = ["entry_id", "insured_name", "end_date", "renewal_status", "amount"]
    staff_status = roster.select("staff_row", is_in_service.alias("is_serving"))
    orphans = (
        skew_join(
            detail.filter("renewal_status <> 'renewed'"),
            staff_status,
            "staff_row",
            "left",
        )
        .groupBy(*policy_cols)
        .agg(
            F.bool_or("is_serving").alias("is_served"),
            F.min(F.struct("staff_row", "agent_code", "sm_name", "sd_name")).alias(
                "seller"
            ),
        )
        .filter("is_served IS NOT TRUE")
    )
    is_leader = matches(
        "upper(title)", [settings.director.title], containing=[MANAGER, DIRECTOR]
    )
    leaders = (
        roster.filter(is_in_service & is_leader)
        .select(match_key("agent_name").alias("leader"))
        .distinct()
    )
    for level in ("sm", "sd"):
        keyed_orphans = orphans.withColumn("leader", match_key(f"seller.{level}_name"))
        orphans = skew_join(
            keyed_orphans,
            leaders.withColumn(f"{level}_serves", F.lit(True)),
            "leader",
            "left",
        )
    assignment_rules = (
        (F.col(f"{level}_serves"), F.col(f"seller.{level}_name"))
        for level in ("sm", "sd")
    )
    return orphans.select(
        *policy_cols,
        F.expr(
            "if(seller.staff_row IS NULL, 'unknown_seller', 'seller_inactive') AS reason"
        ),
        "seller.agent_code",
        first_match(assignment_rules, settings.director.name).alias("hand_to"),
    )


def _aggregate_by_leader(
    detail: DataFrame, name_col: str, leaders: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Sum renewals by expiry month and leader, pre-aggregating to limit join fan-out on duplicate names."""
    totals_by_name = detail.groupBy("expiry_month", name_col).agg(
        F.count("contract_no").alias("policies"),
        F.sum("amount").alias("premium_due"),
        F.sum("renewed_amount").alias("premium_renewed"),
    )
    return (
        totals_by_name.withColumn("leader", F.upper(name_col))
        .join(leaders.distinct(), "leader", "left")
        .groupBy("expiry_month", *group_cols)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("policies", "premium_due", "premium_renewed")
            )
        )
        .withColumn("renewal_ratio", rounded_ratio("premium_renewed", "premium_due"))
    )
