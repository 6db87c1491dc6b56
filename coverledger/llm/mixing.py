"""Source mixing by Poisson resampling to target weights, using only DataFrame expressions."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.functions.columns import (
    first_match,
    null_to_zero,
    unique_column_name,
    total,
)
from coverledger.llm.frames import with_lookup
from coverledger.llm.sampling import uniform
from coverledger.session import get_shuffle_partitions
from coverledger.sources.storage import materialize

# Approximate limit on the copies of one row that a task generates in a single explode.
_COPIES_PER_CHUNK = 256
# Above this mean, Stirling's series is accurate to double precision for every count that can be sampled.
_LARGE_MEAN_THRESHOLD = 1000


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
    seed: int = 0,
    size: Column | None = None,
    id_column: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Upsample or downsample each source to its target weight and return the rows in random order.

    A source's target is its entry in ``weights`` (0 if missing) or, without ``weights``, its size to the power of
    ``exponent``, normalized over all sources with a positive size. Size is the sum of ``size``, which defaults to the
    text length in characters. The expected output size is ``epochs`` times the input size. Each document's copy count
    is Poisson distributed, with the mean ``rate`` that brings its source to its ``target_weight``. Adds those two
    columns, the zero-based ``copy`` and the sort key ``shuffle_key``, overwriting any input columns with those names.

    Sampling and ordering are deterministic in the seed, id and text, so task retries are safe and rows with the same
    id and text get the same random draw. Null is a separate source, keyed by ``None``. Null text has size 0 but is
    sampled normally. A zero-size source or an empty input produces no rows. Long texts are not truncated.
    """
    key = F.struct(F.col(source).alias("source"))
    sizes = docs.select(
        key.alias("key"), (F.length(text) if size is None else size).alias("size")
    )
    rates = _compute_sampling_rates(
        sizes.groupBy("key").agg(total("size").alias("size")), weights, exponent, epochs
    )

    hash_column = unique_column_name("_identity", docs)
    count_column = unique_column_name("_count", docs)
    with_rates = with_lookup(docs, key, rates, ["target_weight", "rate"])
    with_hashes = with_rates.withColumn(
        hash_column, F.xxhash64(F.lit(seed), id_column, text)
    )
    with_counts = with_hashes.withColumn(
        count_column, poisson_quantile(uniform(hash_column), F.col("rate"))
    )
    is_high_rate = F.col("rate") > _COPIES_PER_CHUNK
    copies = _explode_copies(
        with_counts.filter(~is_high_rate), F.lit(0), F.col(count_column)
    )
    if not rates.filter(is_high_rate).isEmpty():
        # A tiny source with a large weight would cause skew, so spread its replication across all tasks.
        copies = copies.union(
            _explode_copies_in_chunks(
                with_counts.filter(is_high_rate), hash_column, count_column
            )
        )
    keyed = copies.withColumn("shuffle_key", F.xxhash64(hash_column, "copy")).drop(
        hash_column, count_column
    )
    # The keys are uniform, so equal-width ranges give balanced partitions without a sampling pass.
    n_partitions = get_shuffle_partitions(docs.sparkSession)
    partition_id = F.least(
        F.floor((F.col("shuffle_key") / 2.0**64 + 0.5) * n_partitions).cast("int"),
        F.lit(n_partitions - 1),
    )
    return keyed.repartitionById(n_partitions, partition_id).sortWithinPartitions(
        "shuffle_key", id_column, "copy"
    )


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count at which the Poisson CDF exceeds ``probability``.

    Terms are computed in log space because the leading ones underflow for a large mean. The tail mass beyond ten
    standard deviations on either side is negligible at double precision.
    """
    margin = 10 * F.sqrt(mean) + 10
    min_k = (
        F.when(mean > _LARGE_MEAN_THRESHOLD, F.floor(mean - margin))
        .otherwise(0)
        .cast("int")
    )
    counts = F.sequence(min_k + 1, F.ceil(mean + margin).cast("int"))
    stirling = (
        F.log(2 * math.pi * min_k) / 2
        + 1 / (12.0 * min_k)
        - 1 / (360 * F.pow(min_k, 3))
    )
    initial_log_pmf = F.when(
        min_k > 0, min_k * F.log(mean / min_k) + min_k - mean - stirling
    ).otherwise(-mean)

    def make_state(log_pmf: Column, cdf: Column, k: Column) -> Column:
        return F.struct(log_pmf.alias("log_term"), cdf.alias("below"), k.alias("count"))

    def update_state(acc: Column, k: Column) -> Column:
        cdf = acc["below"] + F.exp(acc["log_term"])
        return F.when(
            cdf <= probability, make_state(acc["log_term"] + F.log(mean / k), cdf, k)
        ).otherwise(acc)

    return F.aggregate(
        counts,
        make_state(initial_log_pmf, F.lit(0.0), min_k),
        update_state,
        lambda acc: acc["count"],
    )


def _explode_copies(df: DataFrame, start: Column, count: Column) -> DataFrame:
    return df.withColumn(
        "copy", F.explode(F.slice(F.sequence(start, start + count), 1, count))
    )


def _explode_copies_in_chunks(
    df: DataFrame, hash_column: str, count_column: str
) -> DataFrame:
    start = unique_column_name("_first", df)
    chunks = df.withColumn(
        start, F.explode(F.sequence(F.lit(0), count_column, F.lit(_COPIES_PER_CHUNK)))
    )
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), hash_column, start
    )
    return _explode_copies(
        repartitioned,
        F.col(start),
        F.least(F.col(count_column) - F.col(start), F.lit(_COPIES_PER_CHUNK)),
    ).drop(start)


def _compute_sampling_rates(
    sizes: DataFrame,
    weights: Mapping[str | None, float] | None,
    exponent: float,
    epochs: float,
) -> DataFrame:
    """Return the ``key``, ``target_weight`` and ``rate`` of each source.

    The sizes are materialized so that Spark can tell whether the result is small enough to broadcast.
    """
    if (
        not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values()))
        or not 0 <= exponent <= 1
    ):
        raise ValueError(
            "weights and epochs must be finite and not negative, and the exponent from 0 to 1"
        )
    if weights is None:
        raw_weight = F.pow("size", exponent)
    else:
        cases = (
            (F.col("key.source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        raw_weight = first_match(cases, otherwise=0.0)
    weighted = materialize(
        sizes.withColumn("wish", F.when(F.col("size") > 0, raw_weight).otherwise(0.0))
    )
    # Sum as decimals so that the total does not depend on row order.
    total_size, total_weight = weighted.agg(
        total("size"), total(F.col("wish").cast("decimal(38,18)")).cast("double")
    ).first()
    target_weight = null_to_zero(F.try_divide("wish", F.lit(total_weight)))
    rate = null_to_zero(F.try_divide(target_weight * (epochs * total_size), "size"))
    return weighted.select(
        "key", target_weight.alias("target_weight"), rate.alias("rate")
    )
