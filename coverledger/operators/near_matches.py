"""Fuzzy matching of strings that differ by one character, without a cross join.

Each string is expanded into patterns with one wildcard position. Two strings share a pattern only if they
match, so an equi-join finds every match and the cost depends only on the input and output sizes. Only pattern
hashes are shuffled, and each candidate pair is verified against the original strings. Nothing is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.operators.joins import with_merge_hint, skew_join
from coverledger.sources.storage import materialize

# Patterns are hashed in chunks of this many characters.
_CHUNK_SIZE = 64


def one_edit_pairs(df: DataFrame, block: str, text: str) -> DataFrame:
    """Return pairs of rows in the same ``block`` whose ``text`` values have a Levenshtein distance of 1.

    ``df`` is scanned twice and must have one row per non-null block and text. The result holds the two rows
    as structs ``a`` and ``b``, where the text of ``a`` sorts first in code point order.
    """
    with_ids = df.select(
        F.xxhash64(block, text).alias("id"), block, text, F.struct("*").alias("row")
    )
    candidates = with_ids.join(
        with_merge_hint(_find_candidate_ids(with_ids, block, text)), "id", "left_semi"
    )
    rows = materialize(candidates.select("id", "row"))
    patterns = _hash_edit_patterns(
        rows.select("id", f"row.{block}", f"row.{text}"), block, text
    )

    pairs = patterns.toDF("pattern", "id_a").join(
        with_merge_hint(patterns.toDF("pattern", "id_b")), "pattern"
    )
    pairs = pairs.filter("id_a <> id_b").select("id_a", "id_b").distinct()
    for side in ("a", "b"):
        pairs = skew_join(
            pairs, with_merge_hint(rows.toDF(f"id_{side}", side)), f"id_{side}"
        )
    text_a = F.col("a")[text]
    text_b = F.col("b")[text]
    return pairs.filter(
        (text_a < text_b) & (F.levenshtein(text_a, text_b, 1) == 1)
    ).select("a", "b")


def find_hamming_matches(probes: DataFrame, known: DataFrame, text: str) -> DataFrame:
    """Match each probe to the ``known`` strings of the same length within a Hamming distance of 1.

    Both inputs must have one row per non-empty ``text``. Matched probes are returned with ``candidates`` (the match
    count), ``closest`` (the exact match, or else the first in sort order) and ``differences`` (its distance).
    """
    probe_df = probes.withColumn("id", F.xxhash64(text))
    known_df = known.select(F.xxhash64(text).alias("id"), text)
    left, right = (
        _hash_edit_patterns(df, f"length({text})", text, with_gaps=False)
        for df in (probe_df, known_df)
    )
    pairs = (
        left.join(with_merge_hint(right.toDF("pattern", "option_id")), "pattern")
        .select("id", "option_id")
        .distinct()
    )
    joined = skew_join(pairs, with_merge_hint(probe_df), "id")
    joined = skew_join(
        joined, with_merge_hint(known_df.toDF("option_id", "closest")), "option_id"
    )
    return (
        joined.withColumn(
            "differences", F.levenshtein(text, "closest", 1).cast("bigint")
        )
        .filter(f"differences >= 0 AND length(closest) = length({text})")
        .groupBy(*probes.columns)
        .agg(
            F.min(F.struct("differences", "closest")).alias("best"),
            F.count("*").alias("candidates"),
        )
        .select(*probes.columns, "best.closest", "best.differences", "candidates")
    )


def _find_candidate_ids(df: DataFrame, block: str, text: str) -> DataFrame:
    """Prefilter to ids that may have a match: a single edit leaves one half of the shorter string unchanged."""
    half_hashes = []
    for shorter_len in (F.length(text), F.length(text) - 1):
        prefix_len = F.shiftright(shorter_len, 1)
        half_hashes.append(
            F.xxhash64(block, shorter_len, F.lit("front"), F.left(text, prefix_len))
        )
        half_hashes.append(
            F.xxhash64(
                block,
                shorter_len,
                F.lit("back"),
                F.right(text, shorter_len - prefix_len),
            )
        )
    exploded = df.select("id", F.explode(F.array(*half_hashes)).alias("half"))
    return skew_join(
        exploded,
        with_merge_hint(exploded.groupBy("half").count().filter("count > 1")),
        "half",
        "left_semi",
    )


def _hash_edit_patterns(
    df: DataFrame, block: str, text: str, with_gaps: bool = True
) -> DataFrame:
    """Return a hashed ``pattern`` per ``id`` for each wildcard substitution and, if ``with_gaps``, insertion.

    Each hash combines the short chunk containing the wildcard with one hash of the rest of the string, so
    a string of thousands of characters is scanned once per chunk rather than once per position.
    """
    chunks = (
        df.selectExpr(
            "*", f"explode(sequence(0, length({text}), {_CHUNK_SIZE})) AS start"
        )
        .selectExpr(
            "*", "explode(array(0, 1)) AS blanked" if with_gaps else "1 AS blanked"
        )
        .selectExpr(
            "id",
            "blanked",
            f"substr({text}, start + 1, {_CHUNK_SIZE - 1} + blanked) AS piece",
            f"xxhash64({block}, left({text}, start), substr({text}, start + {_CHUNK_SIZE} + blanked)) AS rest",
        )
    )
    return (
        chunks.filter("length(piece) >= blanked")
        .selectExpr("*", "explode(sequence(0, length(piece) - blanked)) AS at")
        .selectExpr(
            "xxhash64(rest, left(piece, at), substr(piece, at + 1 + blanked)) AS pattern",
            "id",
        )
    )
