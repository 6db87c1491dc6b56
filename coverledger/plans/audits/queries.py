"""Data quality queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverledger.config import DEFAULTS, Settings
from coverledger.plans.audits import entries, rates, sellers
from coverledger.sources.tables import Tables


def unattributed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sales with no matching seller, and whether a name or code was entered instead of a phone number."""
    tables = Tables(spark, data_dir)
    return sellers.find_unattributed_sales(tables.sales, tables.roster)


def seller_match_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest roster phone number for unmatched seller numbers."""
    tables = Tables(spark, data_dir)
    return sellers.suggest_seller_matches(tables.sales, tables.roster)


def roster_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List roster rows with duplicate or missing keys, or dangling references."""
    return sellers.roster_conflicts(Tables(spark, data_dir).roster)


def director_mismatches(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find team members whose sales are attributed to a different regional director than their manager's."""
    tables = Tables(spark, data_dir)
    return sellers.director_mismatches(tables.sales, tables.roster, settings)


def unpriced_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales with no matching rate by insurer, product and reason."""
    tables = Tables(spark, data_dir)
    return rates.summarize_unpriced_sales(tables.sales, tables.rates)


def rate_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of rates with overlapping validity periods, with totals of the sales they pay twice."""
    tables = Tables(spark, data_dir)
    return rates.find_rate_overlaps(tables.sales, tables.rates)


def rate_gaps(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List past and upcoming periods in which a product has no rate, with totals of the sales paid in them."""
    tables = Tables(spark, data_dir)
    return rates.rate_gaps(tables.sales, tables.rates, settings)


def duplicate_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify duplicate contract numbers as repeated entries, split premiums or shared numbers."""
    return entries.find_duplicate_entries(Tables(spark, data_dir).sales)


def premium_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts at least 100 times above or below their product's median, which suggests a misparsed separator."""
    return entries.find_premium_outliers(Tables(spark, data_dir).sales)


def overlapping_covers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vehicles and people with overlapping policies for the same product."""
    return entries.overlapping_covers(Tables(spark, data_dir).sales)


def reconcile_reports(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each region's total between the regional report and the sales detail report."""
    return entries.reconcile_reports(Tables(spark, data_dir).inputs, settings)
