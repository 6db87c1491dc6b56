"""Bounded, deterministic stratified sampling of labelled texts for model training."""

from __future__ import annotations

import heapq
from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator, Mapping
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.functions.columns import ColumnOrName
from coverledger.sources.storage import materialize


def uniform(*seeds: ColumnOrName) -> Column:
    """Hash the given columns to a deterministic, uniformly distributed value in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / float(1 << 53)


def count_top_classes(labelled: DataFrame, top_n: int) -> dict[Hashable, int]:
    """Return row counts for the ``top_n`` most frequent values of ``label``, breaking ties by smallest label."""
    return dict(
        labelled.groupBy("label").count().orderBy(F.desc("count"), "label").take(top_n)
    )


def allocate_quotas(counts: Mapping[Hashable, int], budget: int) -> Counter[Hashable]:
    """Allocate ``budget`` across labels, half evenly and the rest by frequency, capping each quota at its row count.

    This keeps a few majority classes from crowding out the minority ones, and a long tail from doing the reverse.
    """
    quotas: Counter[Hashable] = Counter()

    def iter_priorities(
        rank: int, label: Hashable, exponent: int
    ) -> Iterator[tuple[float, int, Hashable]]:
        return (
            (slot / counts[label] ** exponent, rank, label)
            for slot in range(quotas[label] + 1, counts[label] + 1)
        )

    ranked_labels = sorted(counts, key=counts.get, reverse=True)
    for exponent, target_total in ((0, budget // 2), (1, budget)):
        by_priority = heapq.merge(
            *(
                iter_priorities(rank, label, exponent)
                for rank, label in enumerate(ranked_labels)
            )
        )
        quotas.update(
            label for *_, label in islice(by_priority, target_total - quotas.total())
        )
    return quotas


def select_sample_candidates(
    labelled: DataFrame,
    counts: Mapping[Hashable, int],
    max_rows: Mapping[Hashable, int],
) -> DataFrame:
    """Return the distinct rows whose :func:`uniform` ``draw`` may be among the ``max_rows`` smallest for their label.

    Keeps about twice ``max_rows`` per label regardless of input size. The rest are filtered out before the shuffle.
    """
    fractions = F.create_map(
        *(
            F.lit(x)
            for label in max_rows
            for x in (label, (2 * max_rows[label] + 40) / counts[label])
        )
    )
    return labelled.filter(F.col("draw") < fractions[F.col("label")]).distinct()


def collect_sample(
    candidates: DataFrame,
    max_rows: Mapping[Hashable, int],
    max_bytes: Mapping[Hashable, int],
) -> dict[Hashable, list[bytes]]:
    """Collect the distinct non-empty texts with the smallest ``draw`` per ``label``, in ascending ``draw`` order.

    Each label is capped at its ``max_rows`` and ``max_bytes``. Texts that exceed the remaining byte budget are skipped.
    """
    texts = (
        candidates.filter("text <> ''")
        .groupBy("label", "text")
        .agg(F.min("draw").alias("draw"))
    )
    hashed = materialize(texts.withColumn("digest", F.xxhash64("label", "text")))
    selected: dict[Hashable, list[int]] = defaultdict(list)
    bytes_used: Counter[Hashable] = Counter()
    for label, _, digest, size in sorted(
        hashed.select("label", "draw", "digest", F.octet_length("text")).collect()
    ):
        if (
            bytes_used[label] + size <= max_bytes[label]
            and len(selected[label]) < max_rows[label]
        ):
            selected[label].append(digest)
            bytes_used[label] += size
    digest_table = pa.table(
        {"digest": pa.array(chain.from_iterable(selected.values()), pa.int64())}
    )
    sampled = hashed.join(
        F.broadcast(hashed.sparkSession.createDataFrame(digest_table)), "digest"
    )
    text_by_digest = dict(
        sampled.select("digest", F.col("text").cast("binary")).collect()
    )
    return {
        label: [bytes(text_by_digest[digest]) for digest in digests]
        for label, digests in selected.items()
    }
