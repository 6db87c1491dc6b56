"""Referral and recruitment queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverledger.config import DEFAULTS, Settings
from coverledger.plans.referrals import network
from coverledger.sources.tables import Tables


def referral_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each person to their root referrer and flag referral cycles."""
    return network.referral_lineage(Tables(spark, data_dir).roster)


def referral_downline_sales(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the headcount and sales of each referrer's downline across all levels."""
    tables = Tables(spark, data_dir)
    return network.referral_downline_sales(tables.sales, tables.roster, settings)


def recruit_cohorts(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare monthly active agent counts for referred and non-referred cohorts in their first year."""
    tables = Tables(spark, data_dir)
    return network.recruit_cohorts(tables.sales, tables.roster, settings)
