"""Joins that stay parallel when the join keys are skewed.

Tables that can grow never get a broadcast hint. Spark broadcasts a side only when its size is below
``spark.sql.autoBroadcastJoinThreshold``, and shuffles both sides otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverledger.functions.columns import unique_column_name
from coverledger.session import get_shuffle_partitions
from coverledger.sources.storage import fits_single_partition

_IS_PROBE = "_is_probe"
# Salts hash to arbitrary partitions, so several per task are needed to balance the load.
_SALTS_PER_TASK = 8


def skew_join(
    facts: DataFrame, lookup: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key of ``facts`` across tasks.

    Spark splits a skewed partition only if both sides were shuffled for this join and no downstream
    operator relies on that partitioning. It silently skips the optimization when a side was just aggregated
    by the join keys, or when the result is grouped by them. Adding a hash of the keys as an extra join key
    forces a dedicated shuffle without changing which rows match.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    for key in keys:
        if (
            facts.schema[key].dataType.simpleString()
            != lookup.schema[key].dataType.simpleString()
        ):
            raise TypeError(f"join key {key} must have the same type on both sides")
    hash_col = unique_column_name("_route", facts, lookup)
    key_hash = F.xxhash64(*keys)
    return (
        facts.withColumn(hash_col, key_hash)
        .join(lookup.withColumn(hash_col, key_hash), [hash_col, *keys], how)
        .drop(hash_col)
    )


def with_merge_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for the next join of ``df``, which can spill and collects neither side to the driver.

    Spark estimates a side's size from its file sizes and ignores ``explode``. Without the hint, it could broadcast
    a table that is a hundred times larger in memory than estimated.
    """
    return df.hint("merge")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_key: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting ``lookup`` by its ``row_key`` column to spread hot keys across all tasks.

    AQE cannot split the right side of a left join, and does not run in stateful streams. Each fact row is first
    joined to the salts present for its key, so it is replicated at most once per match. Salting is skipped when
    the lookup fits in a single partition.
    """
    if fits_single_partition(lookup):
        return skew_join(facts, lookup, keys, how)
    salt_col = unique_column_name("_salt", facts, lookup)
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    salted_lookup = lookup.withColumn(
        salt_col, F.pmod(F.xxhash64(row_key), F.lit(num_salts))
    )
    salted_facts = skew_join(
        facts, salted_lookup.select(*keys, salt_col).distinct(), keys, how
    )
    return skew_join(salted_facts, salted_lookup, [*keys, salt_col], how).drop(salt_col)


def with_adjacent_events(
    probes: DataFrame, events: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Run a backward and forward as-of join without generating probe-event pairs.

    ``events`` has the keys, the date and an ``event`` struct; only the minimum event per day is used. Each
    probe gets ``last_event``, on or before its date, and ``next_event``, after it. Events are reduced to one
    per key and day before the window moves a key's rows to one task; the caller must do the same for the probes.
    """
    daily_events = events.groupBy(*keys, date_col).agg(F.min("event").alias("event"))
    timeline = probes.withColumn(_IS_PROBE, F.lit(True)).unionByName(
        daily_events.withColumn(_IS_PROBE, F.lit(False)), allowMissingColumns=True
    )
    running_window = Window.partitionBy(*keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_non_null = F.last("event", ignorenulls=True)
    adjacent_events = {
        "last_event": last_non_null.over(running_window.orderBy(date_col, _IS_PROBE)),
        "next_event": last_non_null.over(
            running_window.orderBy(F.desc(date_col), F.desc(_IS_PROBE))
        ),
    }
    return (
        timeline.withColumns(adjacent_events).filter(_IS_PROBE).drop("event", _IS_PROBE)
    )
