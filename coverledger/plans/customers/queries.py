"""Customer queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverledger.config import DEFAULTS, Settings
from coverledger.plans.customers import households, portfolio, resolution
from coverledger.sources.tables import Tables


def policy_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each customer's policies to distinguish first purchases from repeat purchases."""
    return portfolio.with_policy_sequence(Tables(spark, data_dir).sales)


def lapsed_customers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a win-back list of customers whose coverage lapsed within the past year."""
    return portfolio.find_lapsed_customers(Tables(spark, data_dir).sales, settings)


def customer_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group policies into households to measure each household's total value."""
    return households.group_households(Tables(spark, data_dir).sales)


def similar_insured_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List likely typos: pairs of names with the same birth date and an edit distance of 1."""
    return resolution.find_similar_insured_names(Tables(spark, data_dir).sales)


def resolve_customers(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each sale a customer ID using entity resolution on name, birth date, phone and number plate."""
    return resolution.resolve_customers(Tables(spark, data_dir).sales, settings)


def resolved_renewals(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List renewals that are missed or attributed to the wrong policy when matching on name and birth date."""
    return resolution.resolved_renewals(Tables(spark, data_dir).sales, settings)
