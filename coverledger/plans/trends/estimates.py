"""Sketch-based aggregations: each task pre-aggregates its rows, so only the sketches are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverledger.functions.columns import null_to_blank
from coverledger.functions.dates import month_of
from coverledger.functions.keys import customer_key, match_key, seller_key

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%; counts are nearly exact at low cardinality.
DISTINCT_SKETCH_BITS = 14

# A quantile's relative rank error is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}

# A value is frequent if it occurs in at least 1 / FREQUENCY_DENOMINATOR of the rows.
FREQUENCY_DENOMINATOR = 500


def approx_reach(sales: DataFrame) -> DataFrame:
    """Count sales and estimate distinct customers and sellers per insurer by month, by year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall estimates.
    """
    sketch_cols = ("customers", "sellers")
    monthly_sketches = (
        sales.filter("paid_date IS NOT NULL")
        .select(
            month_of("paid_date").alias("month"),
            null_to_blank(match_key("provider")).alias("provider"),
            customer_key().alias("customers"),
            seller_key("seller_ref").alias("sellers"),
        )
        .groupBy("month", "provider")
        .agg(
            F.count("*").alias("sales"),
            *(
                F.hll_sketch_agg(name, DISTINCT_SKETCH_BITS).alias(name)
                for name in sketch_cols
            ),
        )
    )
    periods = F.array(
        F.date_format("month", "yyyy-MM"), F.date_format("month", "yyyy"), F.lit("all")
    )
    return (
        monthly_sketches.withColumn("period", F.explode(periods))
        .groupBy("period", "provider")
        .agg(
            F.sum("sales").alias("sales"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_cols
            ),
        )
    )


def approx_premium_quantiles(sales: DataFrame) -> DataFrame:
    """Return the exact min and max and approximate quantiles of positive premiums per year, line and insurer."""
    grouped_sales = sales.filter("paid_date IS NOT NULL AND amount > 0").groupBy(
        F.year("paid_date").cast("bigint").alias("paid_year"),
        null_to_blank("line").alias("line"),
        null_to_blank(match_key("provider")).alias("provider"),
    )
    quantiles = F.percentile_approx(
        "amount", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return grouped_sales.agg(
        F.count("*").alias("sales"),
        F.min("amount").alias("lowest"),
        F.max("amount").alias("highest"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_frequent_values(
    sales: DataFrame, frequency_denominator: int = FREQUENCY_DENOMINATOR
) -> DataFrame:
    """Return the seller and customer keys that occur in at least ``1 / frequency_denominator`` of non-null rows.

    The first pass finds candidates using a fixed number of counters per field, with no false negatives. The second
    counts only those candidates, so ``estimate`` is exact and the long tail of rare values is never shuffled.
    """
    keys = sales.select(
        seller_key("seller_ref").alias("seller_ref"),
        customer_key().alias("customer_key"),
    )
    frequent_items = keys.freqItems(
        keys.columns, support=0.5 / frequency_denominator
    ).toDF(*keys.columns)
    candidates = frequent_items.unpivot([], keys.columns, "field", "kept").selectExpr(
        "field", "explode(kept) AS value", "true AS is_candidate"
    )
    # Safe to broadcast: there are at most 2 * frequency_denominator candidates per field, regardless of ledger size.
    return (
        keys.unpivot([], keys.columns, "field", "value")
        .filter("value IS NOT NULL")
        .join(F.broadcast(candidates), ["field", "value"], "left")
        .groupBy("field", F.expr("if(is_candidate, value, NULL) AS value"))
        .agg(F.count("*").alias("estimate"))
        .withColumn("total", F.sum("estimate").over(Window.partitionBy("field")))
        .filter(
            F.isnotnull("value")
            & (F.col("estimate") * frequency_denominator >= F.col("total"))
        )
    )
