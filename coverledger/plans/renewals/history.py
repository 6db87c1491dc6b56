"""Renewal analysis over the full history, with each policy matched independently."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverledger.config import Settings, first_of_month
from coverledger.functions.columns import null_to_blank, null_to_zero, total
from coverledger.functions.dates import date_literal, month_of
from coverledger.functions.keys import match_key, seller_key
from coverledger.functions.money import share
from coverledger.operators.joins import skew_join
from coverledger.plans.renewals import matching


def renewal_rate_history(sales: DataFrame, settings: Settings) -> DataFrame:
    """Compute count and premium renewal rates per past expiry month and line, plus the prior-year premium rate."""
    expired = sales.filter(
        F.col("end_date") < date_literal(first_of_month(settings.run_date))
    )
    policies = matching.dated_policies(expired, settings)
    monthly_rates = (
        matching.with_renewals(
            policies, matching.first_renewal_per_year(sales, settings)
        )
        .groupBy(month_of("end_date").alias("expiry_month"), "line")
        .agg(
            F.count("*").alias("policies"),
            F.count_if("renewed").alias("renewed_policies"),
            total("amount").alias("premium_due"),
            total("renewed_amount").alias("premium_renewed"),
        )
        .withColumns(
            {
                "count_ratio": share("renewed_policies", "policies"),
                "premium_ratio": null_to_zero(share("premium_renewed", "premium_due")),
            }
        )
    )
    yoy_window = Window.partitionBy("line", F.month("expiry_month")).orderBy(
        F.year("expiry_month")
    )
    return monthly_rates.withColumn(
        "year_ago_ratio", F.max("premium_ratio").over(yoy_window.rangeBetween(-1, -1))
    )


def renewal_movement(sales: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate renewed policies by original insurer and renewal insurer."""
    renewed = matching.match_policy_renewals(
        sales, settings, "provider", "seller_ref"
    ).filter("renewed_amount > 0")
    return renewed.groupBy(
        null_to_blank(match_key("provider")).alias("from_provider"),
        null_to_blank(match_key("renewal.provider")).alias("to_provider"),
    ).agg(
        F.count("*").alias("renewals"),
        total("amount").alias("premium_before"),
        total("renewed_amount").alias("premium_after"),
        F.count_if(seller_key("seller_ref") != seller_key("renewal.seller_ref")).alias(
            "seller_changed"
        ),
        F.count_if(F.col("gap_days") > 0).alias("late"),
    )


def renewal_chains(sales: DataFrame, settings: Settings) -> DataFrame:
    """Summarize each policy's chain of successive renewals.

    A customer has at most one renewal per year, which is in turn renewed by the next year's. A chain is
    therefore a run of consecutive years (gaps and islands), which a window per customer finds without
    iteration. A renewal with no end date cannot itself be renewed and ends its chain.
    """
    yearly_renewals = matching.first_renewal_per_year(sales, settings, "end_date")
    customer_window = Window.partitionBy(matching.CUSTOMER_KEY).orderBy(
        F.desc("renewal_year")
    )
    has_next_year = (
        F.lag("renewal_year")
        .over(customer_window)
        .eqNullSafe(F.col("renewal_year") + 1)
    )
    chains = yearly_renewals.withColumn(
        "closes", ~has_next_year | F.isnull("renewal.end_date")
    )
    chains = chains.withColumn("run", F.count_if("closes").over(customer_window))
    chain_window = Window.partitionBy(matching.CUSTOMER_KEY, "run").orderBy(
        F.desc("renewal_year")
    )
    chain_totals = chains.select(
        *matching.CUSTOMER_YEAR_KEY,
        F.count("*").over(chain_window).alias("renewals"),
        F.first("renewal").over(chain_window).alias("last"),
        F.sum("renewal.amount").over(chain_window).alias("later_amount"),
    )
    return skew_join(
        matching.dated_policies(sales, settings),
        chain_totals,
        matching.CUSTOMER_YEAR_KEY,
        "left",
    ).selectExpr(
        "entry_id",
        "coalesce(renewals, 0) AS renewals",
        "coalesce(last.entry_id, entry_id) AS last_entry_id",
        "if(last IS NULL, end_date, last.end_date) AS last_end_date",
        "coalesce(amount, 0) + coalesce(later_amount, 0) AS chain_amount",
    )
