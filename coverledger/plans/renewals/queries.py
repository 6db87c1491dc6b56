"""Renewal queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverledger.config import DEFAULTS, Settings
from coverledger.plans.publishing.presentation import prepare_for_export
from coverledger.plans.renewals import follow_up, history, matching
from coverledger.sources.tables import Tables


def first_renewals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match expiring policies to the sales that renew them. The daily reports build on this."""
    return matching.first_renewals(Tables(spark, data_dir).sales, settings).selectExpr(
        "entry_id",
        "customer_key",
        "end_date",
        "amount",
        "renewal.entry_id AS renewal_entry_id",
        "renewal.start_date AS renewal_start_date",
        "renewal.amount AS renewed_amount",
    )


def renewal_detail(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the daily renewal list with each policy's payment due date and status, most urgent first."""
    tables = Tables(spark, data_dir)
    return prepare_for_export(
        "renewal_detail",
        follow_up.renewal_detail(tables.sales, tables.roster, settings),
    )


def renewal_detail_compat(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the legacy renewal list, matching sellers by name and phone separately and keeping both results."""
    tables = Tables(spark, data_dir)
    return follow_up.renewal_detail(
        tables.sales, tables.roster, settings, double_lookup=True
    )


def renewal_by_manager(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of expiring premium renewed by each manager's team."""
    tables = Tables(spark, data_dir)
    detail = follow_up.renewal_detail(tables.sales, tables.roster, settings)
    return prepare_for_export(
        "renewal_by_manager",
        follow_up.renewal_by_manager(detail, tables.roster, settings),
    )


def renewal_by_director(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the share of expiring premium renewed in each region."""
    tables = Tables(spark, data_dir)
    detail = follow_up.renewal_detail(tables.sales, tables.roster, settings)
    return prepare_for_export(
        "renewal_by_director",
        follow_up.renewal_by_director(detail, tables.roster, settings),
    )


def renewal_worklist(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Turn the renewal list into numbered call queues: one for the channel and one per manager."""
    tables = Tables(spark, data_dir)
    return follow_up.build_renewal_worklist(
        follow_up.renewal_detail(tables.sales, tables.roster, settings)
    )


def orphan_policies(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the expiring policies whose seller has left or is unknown, with a follow-up assignee for each."""
    tables = Tables(spark, data_dir)
    detail = follow_up.renewal_detail(tables.sales, tables.roster, settings)
    return follow_up.orphan_policies(detail, tables.roster, settings)


def policy_renewals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check each historical policy independently for a renewal in the following year."""
    return matching.match_policy_renewals(
        Tables(spark, data_dir).sales, settings
    ).select(
        "entry_id",
        "line",
        "end_date",
        "amount",
        "renewal_entry_id",
        "renewed_amount",
        "gap_days",
        "renewed",
    )


def unlabelled_renewals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find renewals that were not marked as such, which cause renewal rates to be understated."""
    return matching.unlabelled_renewals(Tables(spark, data_dir).sales, settings)


def renewal_rate_history(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report monthly renewal rates per line of business, with a year-over-year comparison."""
    return history.renewal_rate_history(Tables(spark, data_dir).sales, settings)


def renewal_movement(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report customer movement between insurers at renewal, with the premium before and after."""
    return history.renewal_movement(Tables(spark, data_dir).sales, settings)


def renewal_chains(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each policy's renewal chain: renewal count, final end date and total premium."""
    return history.renewal_chains(Tables(spark, data_dir).sales, settings)
