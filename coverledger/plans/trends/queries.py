"""Historical trend queries over the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverledger.config import DEFAULTS, Settings
from coverledger.plans.trends import estimates, history
from coverledger.sources.tables import Tables


def late_entry_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the sales entered after each month end, to show how much closing figures are later restated."""
    return history.late_entry_restatement(Tables(spark, data_dir).sales)


def policies_in_force(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the policies in force per line at each past month end."""
    return history.policies_in_force(Tables(spark, data_dir).sales, settings)


def approx_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customer and seller counts per insurer by month, by year and overall."""
    return estimates.approx_reach(Tables(spark, data_dir).sales)


def approx_premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 99th percentile of premiums per year, line and insurer."""
    return estimates.approx_premium_quantiles(Tables(spark, data_dir).sales)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seller and customer keys that occur too frequently to represent a single person."""
    return estimates.approx_frequent_values(Tables(spark, data_dir).sales)
