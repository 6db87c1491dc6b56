"""Match policies to their renewals.

Policies have no customer ID and a renewal gets a new contract number, so the join key is the customer key:
birth date and normalized name. Placeholder names can make this key heavily skewed.
To avoid a many-to-many self-join of a customer's policies, candidates are first reduced to the best one per
day or year.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.config import Settings, first_of_month
from coverledger.functions.columns import null_to_blank
from coverledger.functions.dates import in_period
from coverledger.functions.keys import customer_key
from coverledger.functions.text import matches
from coverledger.operators.joins import skew_join, with_adjacent_events
from coverledger.sources.storage import fits_single_partition, materialize

CUSTOMER_KEY = "customer_key"
CUSTOMER_YEAR_KEY = [CUSTOMER_KEY, "renewal_year"]

# Expiring policies are deduplicated on these columns.
POLICY_FIELDS = (
    "seller_ref",
    "insured_name",
    "insured_dob",
    "buyer_name",
    "provider",
    "product",
    "sale_channel",
    "contract_no",
    "start_date",
    "end_date",
    "amount",
)

# An unmarked purchase must start within this many days of a policy's end date, either side, to count as its renewal.
SUCCESSOR_DAYS = 45


def with_customer_key(sales: DataFrame) -> DataFrame:
    """Add the customer key column unless it is already present."""
    return (
        sales
        if CUSTOMER_KEY in sales.columns
        else sales.withColumn(CUSTOMER_KEY, customer_key())
    )


def filter_renewable(sales: DataFrame, settings: Settings) -> DataFrame:
    """Filter sales to the renewable lines of business."""
    return sales.filter(matches("line", settings.renewals.lines))


def is_marked_renewal(settings: Settings) -> Column:
    """Whether the sale was entered as a renewal."""
    return matches("sale_channel", containing=[settings.renewals.channel_mark])


def is_expiring(settings: Settings) -> Column:
    """Whether the policy ends within the follow-up horizon, which starts with the month of the run date."""
    this_month = first_of_month(settings.run_date)
    return in_period(
        "end_date",
        this_month,
        first_of_month(this_month, settings.renewals.horizon_months),
    )


def first_renewals(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return the expiring policies, each with the matched ``renewal`` struct used by the daily reports.

    Only the earliest policy per customer and sale channel is eligible. It matches the first marked
    renewal with a later start date, provided that date falls in the following calendar year.
    """
    renewable_sales = filter_renewable(sales, settings)
    expiring = renewable_sales.filter(is_expiring(settings)).withColumn(
        "provider", null_to_blank("provider")
    )
    policies = (
        with_customer_key(expiring)
        .groupBy(CUSTOMER_KEY, *POLICY_FIELDS)
        .agg(F.min("entry_id").alias("entry_id"))
    )

    sort_keys = [
        "start_date",
        F.isnull("contract_no").alias("unnumbered"),
        "contract_no",
        "entry_id",
    ]
    earliest_policies = (
        policies.dropna(subset=[CUSTOMER_KEY, "start_date"])
        .groupBy(CUSTOMER_KEY, "sale_channel")
        .agg(F.min(F.struct(*sort_keys)).alias("policy"))
        .select(CUSTOMER_KEY, "policy.start_date", "policy.entry_id")
    )
    renewal_struct = F.struct(
        *sort_keys, "seller_ref", "buyer_name", "product", "sale_channel", "amount"
    )
    candidates = _candidates(renewable_sales, settings).select(
        CUSTOMER_KEY, "start_date", renewal_struct.alias("event")
    )
    if not fits_single_partition(sales):
        # Pre-filter with a semi join: few historical renewals belong to a customer with an expiring policy.
        candidates = skew_join(
            candidates,
            earliest_policies.select(CUSTOMER_KEY),
            CUSTOMER_KEY,
            "left_semi",
        )
    renewed = (
        with_adjacent_events(
            earliest_policies, candidates, [CUSTOMER_KEY], "start_date"
        )
        .filter("year(next_event.start_date) = year(start_date) + 1")
        .selectExpr("entry_id", "next_event AS renewal")
    )
    return policies.join(renewed, "entry_id", "left")


def dated_policies(sales: DataFrame, settings: Settings) -> DataFrame:
    """Return renewable policies with non-null start and end dates, adding the customer key and expected renewal year."""
    policies = filter_renewable(sales, settings).filter(
        "start_date IS NOT NULL AND end_date IS NOT NULL"
    )
    return with_customer_key(policies).withColumn(
        "renewal_year", F.year("start_date") + 1
    )


def first_renewal_per_year(
    sales: DataFrame, settings: Settings, *extra_fields: str
) -> DataFrame:
    """Return the earliest marked renewal per customer and year as a ``renewal`` struct including ``extra_fields``."""
    renewal_struct = F.struct("start_date", "entry_id", "amount", *extra_fields)
    candidates = _candidates(filter_renewable(sales, settings), settings).withColumn(
        "renewal_year", F.year("start_date")
    )
    return candidates.groupBy(*CUSTOMER_YEAR_KEY).agg(
        F.min(renewal_struct).alias("renewal")
    )


def with_renewals(policies: DataFrame, renewals: DataFrame) -> DataFrame:
    """Left join :func:`dated_policies` to :func:`first_renewal_per_year` and flag the ``renewed`` policies."""
    return skew_join(policies, renewals, CUSTOMER_YEAR_KEY, "left").withColumns(
        {
            "renewal_entry_id": F.expr("renewal.entry_id"),
            "renewed_amount": F.expr("renewal.amount"),
            "gap_days": F.expr("bigint(datediff(renewal.start_date, end_date) - 1)"),
            "renewed": F.expr("coalesce(renewal.amount > 0, false)"),
        }
    )


def match_policy_renewals(
    sales: DataFrame, settings: Settings, *extra_fields: str
) -> DataFrame:
    """Match every historical policy to its next-year renewal. One renewal may match several policies."""
    return with_renewals(
        dated_policies(sales, settings),
        first_renewal_per_year(sales, settings, *extra_fields),
    )


def unlabelled_renewals(
    sales: DataFrame, settings: Settings, tolerance_days: int = SUCCESSOR_DAYS
) -> DataFrame:
    """Match unrenewed policies to the unmarked purchase nearest their end date, by customer and line."""
    join_keys = [CUSTOMER_KEY, "line"]
    keyed_sales = with_customer_key(
        filter_renewable(sales, settings).filter("start_date IS NOT NULL")
    ).filter(F.isnotnull(CUSTOMER_KEY))
    renewable_sales = materialize(
        keyed_sales.select(
            *join_keys, "entry_id", "sale_channel", "start_date", "end_date", "amount"
        )
    )
    # A successor must start after the policy starts, even when the policy's end date precedes its start date.
    policies = dated_policies(renewable_sales, settings).withColumn(
        "day", F.greatest("start_date", "end_date")
    )
    purchases = renewable_sales.filter(
        ~is_marked_renewal(settings).eqNullSafe(True)
    ).selectExpr(
        *join_keys,
        "start_date AS day",
        "struct(entry_id, start_date, sale_channel, amount) AS event",
    )
    adjacent_purchases = with_adjacent_events(
        policies.select(*join_keys, "day").distinct(), purchases, join_keys, "day"
    )

    def score_candidate(event_col: str) -> Column:
        purchase = F.col(event_col)
        distance = F.abs(F.datediff(purchase["start_date"], "end_date"))
        is_eligible = (purchase["start_date"] > F.col("start_date")) & (
            distance <= tolerance_days
        )
        return F.when(
            is_eligible,
            F.struct(distance.alias("distance"), purchase.alias("purchase")),
        )

    unrenewed = skew_join(
        policies,
        first_renewal_per_year(renewable_sales, settings),
        CUSTOMER_YEAR_KEY,
        "left_anti",
    )
    return (
        skew_join(unrenewed, adjacent_purchases, [*join_keys, "day"])
        .withColumn(
            "successor",
            F.least(score_candidate("last_event"), score_candidate("next_event"))[
                "purchase"
            ],
        )
        .filter("successor IS NOT NULL")
        .selectExpr(
            "entry_id",
            "successor.entry_id AS successor_entry_id",
            "successor.sale_channel AS successor_channel",
            "successor.amount AS successor_amount",
            "bigint(datediff(successor.start_date, end_date)) AS days_apart",
        )
    )


def _candidates(renewable_sales: DataFrame, settings: Settings) -> DataFrame:
    marked_renewals = renewable_sales.filter(
        is_marked_renewal(settings) & F.isnotnull("start_date")
    )
    return with_customer_key(marked_renewals).filter(F.isnotnull(CUSTOMER_KEY))
