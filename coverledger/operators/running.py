"""Row numbers and running totals over groups of any size.

A window function processes an entire group in one task. To avoid that, rows are first split into buckets
that follow the sort order. Each window then covers only a group's rows within one bucket, and the offset
from the preceding buckets comes from an aggregate with one row per group and bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverledger.functions.columns import ColumnOrName, null_to_zero
from coverledger.operators.joins import skew_join
from coverledger.sources.storage import materialize

BUCKET_COL = "_slice"

# Each value-based bucket spans 2 ** _VALUE_BITS integers.
_VALUE_BITS = 20

# Groups of up to this many rows are small enough for a single task.
HOT_KEY_THRESHOLD = 20_000


def bucket_by_range(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition the rows into similarly sized buckets by ``order_by``, which must be unique.

    The boundaries are sampled, so the result is materialized to keep the buckets stable across task retries.
    """
    return materialize(
        df.repartitionByRange(*order_by).withColumn(BUCKET_COL, F.spark_partition_id())
    )


def bucket_by_value(df: DataFrame, value_col: ColumnOrName) -> DataFrame:
    """Bucket the rows by an integer sort key that is unique within each group."""
    return df.withColumn(BUCKET_COL, F.shiftright(value_col, _VALUE_BITS))


def with_bucketed_row_number(
    bucketed: DataFrame,
    output_col: str,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number within each group. Null keys form their own group."""
    counted = with_preceding_sum(bucketed, output_col, F.lit(1), order_by, within)
    return counted.withColumn(output_col, F.col(output_col) + 1)


def with_row_number_by_key(
    df: DataFrame, output_col: str, key: str, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add a 1-based row number per ``key``, for data where most keys have few rows. Null keys get null.

    Only keys with more than :data:`HOT_KEY_THRESHOLD` rows incur the cost of bucketing.
    """
    materialized = materialize(df)
    keyed = materialized.filter(F.isnotnull(key))
    hot_keys = materialize(
        keyed.groupBy(key).count().filter(F.col("count") > HOT_KEY_THRESHOLD)
    )
    parts = [
        materialized.filter(F.isnull(key)).withColumn(
            output_col, F.lit(None).cast("bigint")
        )
    ]
    if not hot_keys.isEmpty():
        bucketed = bucket_by_range(
            skew_join(keyed, hot_keys, key, "left_semi"), [key, *order_by]
        )
        parts.append(
            with_bucketed_row_number(bucketed, output_col, order_by, within=[key]).drop(
                BUCKET_COL
            )
        )
        keyed = skew_join(keyed, hot_keys, key, "left_anti")
    parts.append(
        keyed.withColumn(
            output_col, F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
        )
    )
    return reduce(DataFrame.unionByName, parts)


def with_preceding_sum(
    bucketed: DataFrame,
    output_col: str,
    value_col: ColumnOrName,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value_col`` over the group's preceding rows, or 0 if there are none."""
    partials = _with_preceding_aggregates(bucketed, F.sum, value_col, order_by, within)
    return partials.withColumn(
        output_col, null_to_zero("_near") + null_to_zero("_far")
    ).drop("_near", "_far")


def with_preceding_max(
    bucketed: DataFrame,
    output_col: str,
    value_col: ColumnOrName,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the maximum of ``value_col`` over the group's preceding rows, or null if there are none."""
    partials = _with_preceding_aggregates(bucketed, F.max, value_col, order_by, within)
    return partials.withColumn(output_col, F.greatest("_near", "_far")).drop(
        "_near", "_far"
    )


def compute_lower_medians(df: DataFrame, key: str, value_col: str) -> DataFrame:
    """Compute the exact median of an integer column per non-null ``key``, using the lower median for even counts.

    The bucket containing the median is located from the bucket sizes, and only that bucket is sorted.
    """
    value_counts = bucket_by_value(df.groupBy(key, value_col).count(), value_col)
    total_count = F.sum("_size").over(Window.partitionBy(key))
    preceding_count = F.sum("_size").over(
        Window.partitionBy(key).orderBy(BUCKET_COL)
    ) - F.col("_size")
    median_buckets = (
        value_counts.groupBy(key, BUCKET_COL)
        .agg(F.sum("count").alias("_size"))
        .withColumn("_rank", F.shiftright(total_count + 1, 1) - preceding_count)
        .filter("_rank >= 1 AND _rank <= _size")
    )
    candidates = skew_join(value_counts, median_buckets, [key, BUCKET_COL])
    cumulative = candidates.withColumn(
        "_upto", F.sum("count").over(Window.partitionBy(key).orderBy(value_col))
    )
    return cumulative.filter("_upto >= _rank AND _upto - count < _rank").select(
        key, value_col
    )


def _with_preceding_aggregates(
    bucketed: DataFrame,
    agg_func: Callable[[ColumnOrName], Column],
    value_col: ColumnOrName,
    order_by: Sequence[ColumnOrName],
    within: Sequence[str],
) -> DataFrame:
    """Aggregate a group's preceding rows in the same bucket into ``_near``, and its preceding buckets into ``_far``."""
    # Wrapping the keys in a struct makes the join null-safe. The first field is a placeholder in case there are no keys.
    keyed = bucketed.withColumn("_group", F.struct(F.isnotnull(BUCKET_COL), *within))
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    bucket_offsets = (
        keyed.groupBy("_group", BUCKET_COL)
        .agg(agg_func(value_col).alias("_whole"))
        .withColumn(
            "_far",
            agg_func("_whole").over(
                preceding_window.partitionBy("_group").orderBy(BUCKET_COL)
            ),
        )
        .filter(F.isnotnull("_far"))
        .drop("_whole")
    )
    local_agg = agg_func(value_col).over(
        preceding_window.partitionBy("_group", BUCKET_COL).orderBy(*order_by)
    )
    return (
        keyed.withColumn("_near", local_agg)
        .join(bucket_offsets, ["_group", BUCKET_COL], "left")
        .drop("_group")
    )
