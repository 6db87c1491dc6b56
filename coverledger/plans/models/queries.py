"""Prediction queries over a directory of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from coverledger.config import DEFAULTS, Settings
from coverledger.plans.models import churn, forecast, segments
from coverledger.sources.tables import Tables


def renewal_propensity(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score expiring policies by renewal probability to prioritize follow-up calls."""
    return churn.renewal_propensity(Tables(spark, data_dir).sales, settings)


def seller_dormancy(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score active sellers by their risk of being inactive for three months, as an early churn warning."""
    tables = Tables(spark, data_dir)
    return churn.seller_dormancy(tables.sales, tables.roster, settings)


def sales_forecast(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast the month's daily sales counts per product line, alongside actuals to date."""
    return forecast.sales_forecast(Tables(spark, data_dir).sales, settings)


def seller_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sellers by product mix so training and contests can be targeted at each segment."""
    tables = Tables(spark, data_dir)
    return segments.seller_segments(tables.sales, tables.roster)
