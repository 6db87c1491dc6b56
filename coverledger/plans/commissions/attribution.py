"""Attribution of sales to sellers. The join key is the seller's phone number, ignoring leading zeros."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.config import Settings
from coverledger.functions.keys import without_zeros
from coverledger.operators.joins import skew_join

SELLER_KEY = "seller_phone"


def with_seller_key(sales: DataFrame) -> DataFrame:
    """Add the seller join key and drop sales where it is null."""
    return sales.withColumn(SELLER_KEY, without_zeros("seller_ref")).filter(
        F.isnotnull(SELLER_KEY)
    )


def select_sellers(roster: DataFrame, *columns: str | Column) -> DataFrame:
    """Select the seller join key and the given columns from the roster."""
    return roster.select(without_zeros("phone").alias(SELLER_KEY), *columns)


def deduplicate_sellers(roster: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the rows of :func:`select_sellers` to avoid join fan-out, keeping their count in ``listings``."""
    return (
        select_sellers(roster, *columns)
        .groupBy(SELLER_KEY, *columns)
        .agg(F.count("*").alias("listings"))
    )


def distinct_seller_keys(roster: DataFrame) -> DataFrame:
    """Return the distinct non-null seller keys in the roster."""
    return select_sellers(roster).dropna().distinct()


def filter_channel_staff(roster: DataFrame, settings: Settings) -> DataFrame:
    """Filter the roster to the configured channel."""
    return roster.filter(F.col("channel") == settings.channel)


def join_sellers(facts: DataFrame, sellers: DataFrame) -> DataFrame:
    """Inner-join sales or per-seller aggregates to every matching seller row, dropping unmatched rows."""
    return skew_join(facts, sellers, SELLER_KEY)
