"""Line-level deduplication using sliding windows of consecutive lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.functions.columns import FINGERPRINT_COLUMNS, fingerprint
from coverledger.llm.frames import document_key, with_sparse_lookup
from coverledger.llm.spans import (
    SPANS_SCHEMA,
    total_span_length,
    split_around_spans,
    let,
    merge_spans,
)
from coverledger.operators.joins import skew_join
from coverledger.sources.storage import materialize

_TRIM_CHARS = " \t\r\f\v"


def remove_repeated_lines(
    docs: DataFrame,
    window_lines: int = 3,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Remove from ``text`` every line covered by a window that already occurs earlier in the corpus.

    A window is ``window_lines`` consecutive non-blank lines, compared after trimming ASCII whitespace. Blank lines
    inside a duplicate window are removed with it. Occurrences are ordered by document id (nulls last, ties broken by
    text hash), then by position in the document. Adds ``n_lines``, ``n_removed`` and ``removed`` (merged spans of
    zero-based line numbers), overwriting any input columns with those names.

    Null text stays null and has zero lines, text shorter than a window is unchanged, and text with every line removed
    becomes empty. Rows with the same id and text count as one document and get the same result. Long texts are not
    truncated, and empty input gives empty output.
    """
    if window_lines < 1:
        raise ValueError("a window needs at least one line")
    key = document_key(id_column, text)
    lines = F.split(text, "\n")
    doc_lines = docs.select(key.alias("key"), lines.alias("lines"))
    windows = materialize(
        doc_lines.select(
            "key", F.inline(_hash_line_windows(F.col("lines"), window_lines))
        )
    )

    position = F.struct("key", "start")
    stats = windows.groupBy(*FINGERPRINT_COLUMNS).agg(
        F.min(position).alias("first"), F.count("*").alias("occurrences")
    )
    duplicates = skew_join(
        windows, stats.filter("occurrences > 1"), FINGERPRINT_COLUMNS
    ).filter(position > F.col("first"))
    spans_by_doc = duplicates.groupBy("key").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    merged_spans = spans_by_doc.select(
        "key", merge_spans(F.col("spans")).alias("removed")
    )

    removed = F.coalesce("removed", F.array().cast(SPANS_SCHEMA))
    deduplicated_text = F.array_join(
        F.flatten(split_around_spans(lines, removed)), "\n"
    )
    return with_sparse_lookup(docs, key, merged_spans, ["removed"]).withColumns(
        {
            text: F.when(F.isnull("removed"), F.col(text)).otherwise(deduplicated_text),
            "removed": removed,
            "n_lines": F.when(F.col(text) != "", F.size(lines))
            .otherwise(0)
            .cast("bigint"),
            "n_removed": total_span_length(removed),
        }
    )


def _hash_line_windows(lines: Column, window_lines: int) -> Column:
    """Return the line span and 128-bit hash of each sliding window."""

    def trim_and_index(line: Column, line_number: Column) -> Column:
        return F.struct(
            line_number.alias("number"), F.btrim(line, F.lit(_TRIM_CHARS)).alias("line")
        )

    def build_windows(non_blank: Column) -> Column:
        def hash_window(first_line: Column, index: Column) -> Column:
            entries = [
                F.get(non_blank, index + offset) for offset in range(window_lines)
            ]
            hashes = fingerprint(*(entry["line"] for entry in entries))
            return F.struct(
                first_line["number"].alias("start"),
                (entries[-1]["number"] + 1).alias("end"),
                *hashes,
            )

        return F.transform(
            F.slice(
                non_blank, 1, F.greatest(F.size(non_blank) - window_lines + 1, F.lit(0))
            ),
            hash_window,
        )

    return let(
        F.filter(F.transform(lines, trim_and_index), lambda entry: entry["line"] != ""),
        build_windows,
    )
