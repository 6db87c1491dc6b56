"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are hashed and broadcast. Every window of every document is looked up in that
index, and each hit is verified against the benchmark text, so hash collisions never cause false positives.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverledger.functions.columns import unique_column_name
from coverledger.llm.arrays import SliceHashes, lengths_to_offsets, find_run_boundaries
from coverledger.llm.frames import (
    batch_texts,
    make_text_udf,
    with_struct_fields,
    with_lookup,
)
from coverledger.llm.spans import (
    SPANS_SCHEMA,
    total_span_length,
    merge_spans,
    replace_spans,
)
from coverledger.operators.running import bucket_by_range, with_preceding_sum
from coverledger.sources.storage import materialize

_SPACE = ord(" ")
# Words consist of ASCII letters, digits and any non-ASCII characters. All other bytes map to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()
_ARRAY_FIELDS = ("word_spans", "spans", "item_ids")
_SCAN_SCHEMA = f"struct<n_words: bigint, word_spans: {SPANS_SCHEMA}, spans: {SPANS_SCHEMA}, item_ids: array<string>>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_percent: float = 5,
    text: str = "text",
    broadcast_bytes: int = 16 << 20,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Matching ignores
    ASCII case and ASCII punctuation. A document word is a hit if it falls inside a matching window. Adds ``n_words``,
    ``n_hit``, ``spans`` (code point ranges of the matches, extended to the next word), ``item_ids`` (distinct, as
    sorted strings) and ``contaminated`` (true if there are hits and they cover at least ``min_percent`` of the words).

    Null text has zero words, and long text is never truncated. Items with a null id still match but are omitted from
    ``item_ids``. Duplicate items count once; duplicate documents are preserved. An empty benchmark matches nothing,
    empty input gives empty output, and input columns with the same name as an output column are overwritten.

    Each broadcast holds at most ``broadcast_bytes`` of benchmark text plus one item. A larger benchmark is split into
    chunks, which takes one scan of the documents per chunk and gives the same result.
    """
    spark = docs.sparkSession
    *earlier_chunks, last_chunk = _split_for_broadcast(benchmark, broadcast_bytes)

    def build_scan_column(chunk: DataFrame) -> Column:
        return make_text_udf(
            spark, WindowIndex(chunk.collect(), window_words).scan, _SCAN_SCHEMA
        )(text)

    def find_hits(chunk: DataFrame) -> DataFrame:
        """Return scan results for documents with hits. Uses explode because a filter would evaluate the UDF twice."""
        nonempty_result = F.explode(
            F.filter(
                F.array(build_scan_column(chunk)), lambda x: F.size(x["spans"]) > 0
            )
        )
        matched_docs = docs.select(text, nonempty_result.alias(scan_col))
        return materialize(
            matched_docs.select(join_key.alias("key"), F.col(scan_col).alias("found"))
        )

    join_key = F.sha2(text, 256)
    scan_col = unique_column_name("_latest", docs)
    prior_hits_col = unique_column_name("_stored", docs)
    arrays = {name: F.col(scan_col)[name] for name in _ARRAY_FIELDS}
    if earlier_chunks:
        hits_by_key = reduce(DataFrame.union, map(find_hits, earlier_chunks)).groupBy(
            "key"
        )
        merged_hits = F.struct(
            *(
                F.flatten(F.collect_set(f"found.{name}")).alias(name)
                for name in _ARRAY_FIELDS
            )
        )
        docs = with_lookup(
            docs,
            join_key,
            hits_by_key.agg(merged_hits.alias(prior_hits_col)),
            [prior_hits_col],
        )
        arrays = {
            name: F.concat(col, F.coalesce(F.col(prior_hits_col)[name], F.array()))
            for name, col in arrays.items()
        }

    n_words = F.col(scan_col)["n_words"]
    n_hit = total_span_length(merge_spans(arrays["word_spans"]))
    result = F.struct(
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        merge_spans(arrays["spans"]).alias("spans"),
        F.sort_array(F.array_distinct(arrays["item_ids"])).alias("item_ids"),
        ((n_hit > 0) & (100 * n_hit >= min_percent * n_words)).alias("contaminated"),
    )
    return with_struct_fields(
        docs.withColumn(scan_col, build_scan_column(last_chunk)), result
    ).drop(scan_col, prior_hits_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    cut_spans: bool = False,
    text: str = "text",
    **options: float,
) -> DataFrame:
    """Drop the documents flagged by :func:`find_contamination`, forwarding ``options`` to it.

    If ``cut_spans`` is set, also remove matched spans from the remaining documents. Null text is left unchanged.
    """
    packed_docs = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    clean_docs = find_contamination(packed_docs, benchmark, **options).filter(
        "NOT contaminated"
    )
    if cut_spans:
        clean_docs = clean_docs.withColumn(
            "row",
            F.col("row").withField(text, replace_spans(F.col("text"), F.col("spans"))),
        )
    return clean_docs.select("row.*")


class WindowIndex:
    """A sorted index of benchmark window hashes, each mapped to its normalized text and source item."""

    def __init__(
        self, items: Sequence[tuple[str | None, bytes]], window_words: int
    ) -> None:
        self._item_ids = [item_id for item_id, _ in items]
        self._plain = bytearray()
        self._widths: set[int] = set()
        hashes = [np.empty(0, np.uint64)]
        entries = [np.empty((0, 3), np.uint32)]
        item_offset = 0
        for batch in batch_texts(bytes(text) for _, text in items):
            words = _TokenizedTexts(batch)
            word_counts = np.diff(words.bounds)
            item_idx = np.repeat(np.arange(len(batch)), word_counts)
            widths = np.minimum(word_counts, window_words)[item_idx]
            first_word = np.flatnonzero(
                np.arange(len(item_idx)) + widths <= words.bounds[item_idx + 1]
            )
            starts = words.starts[first_word]
            ends = words.ends[first_word + widths[first_word] - 1]
            hashes.append(words.hashes(starts, ends))
            entry_columns = [
                len(self._plain) + starts,
                len(self._plain) + ends,
                item_offset + item_idx[first_word],
            ]
            entries.append(np.stack(entry_columns, axis=1).astype(np.uint32))
            self._widths.update(np.unique(widths).tolist())
            self._plain += words.plain
            item_offset += len(batch)
        order = np.argsort(np.concatenate(hashes))
        self._hashes = np.concatenate(hashes)[order]
        self._entries = np.concatenate(entries)[order]
        # A prefilter on the leading hash bits rejects nearly every window before the binary search.
        prefix_bits = min(len(order).bit_length() + 6, 25)
        self._shift = np.uint64(64 - prefix_bits)
        self._present = np.zeros(1 << prefix_bits, bool)
        self._present[self._hashes >> self._shift] = True

    def scan(self, texts: list[bytes]) -> Iterator[tuple]:
        """Yield the word count, matched word spans, matched code point spans and matched item ids for each text."""
        words = _TokenizedTexts(texts)
        is_hit = np.zeros(len(words.starts), bool)
        matched_windows: list[set[bytes]] = [set() for _ in texts]
        ids_by_window: dict[bytes, list[str | None]] = {}
        for width in self._widths:
            for text_idx, first_word, start, end, window_hash in self._candidates(
                words, width
            ):
                window = words.plain[start:end]
                if window not in ids_by_window:
                    ids_by_window[window] = self._items_with(window, window_hash)
                if ids_by_window[window]:
                    is_hit[first_word : first_word + width] = True
                    matched_windows[text_idx].add(window)

        for text_idx, (low, high) in enumerate(zip(words.bounds, words.bounds[1:])):
            if not matched_windows[text_idx]:
                yield high - low, [], [], []
                continue
            starts, ends = find_run_boundaries(is_hit[low:high])
            byte_to_char = lengths_to_offsets(
                np.frombuffer(texts[text_idx], np.uint8) & 0xC0 != 0x80
            )
            char_offsets = byte_to_char[
                np.append(
                    words.raw_starts[low:high] - words.origins[text_idx],
                    len(texts[text_idx]),
                )
            ]
            item_ids = {
                item_id
                for window in matched_windows[text_idx]
                for item_id in ids_by_window[window]
                if item_id is not None
            }
            yield high - low, list(zip(starts, ends)), list(
                zip(char_offsets[starts], char_offsets[ends])
            ), sorted(item_ids)

    def _candidates(
        self, words: _TokenizedTexts, width: int
    ) -> Iterator[tuple[int, int, int, int, np.uint64]]:
        """Find the windows whose hash is in the index.

        Each result holds the text index, the first word index, start and end offsets in ``words.plain``, and the hash.
        """
        ends = words.ends[width - 1 :]
        hashes = words.hashes(words.starts[: len(ends)], ends)
        first_word = np.flatnonzero(self._present[hashes >> self._shift])
        first_word = first_word[
            self._hashes.take(
                self._hashes.searchsorted(hashes[first_word]), mode="clip"
            )
            == hashes[first_word]
        ]
        text_idx = words.bounds.searchsorted(first_word, "right") - 1
        in_bounds = first_word + width <= words.bounds[text_idx + 1]
        first_word = first_word[in_bounds]
        text_idx = text_idx[in_bounds]
        return zip(
            text_idx.tolist(),
            first_word.tolist(),
            words.starts[first_word].tolist(),
            ends[first_word].tolist(),
            hashes[first_word],
        )

    def _items_with(self, window: bytes, window_hash: np.uint64) -> list[str | None]:
        entries = self._entries[
            self._hashes.searchsorted(window_hash) : self._hashes.searchsorted(
                window_hash, "right"
            )
        ]
        return [
            self._item_ids[item_idx]
            for start, end, item_idx in entries.tolist()
            if self._plain[start:end] == window
        ]


class _TokenizedTexts:
    """A batch of texts tokenized into words. ``plain`` holds the lowercased words, each followed by one space."""

    def __init__(self, texts: list[bytes]) -> None:
        normalized = np.frombuffer(
            b" ".join([*texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
        )
        keep_mask = normalized != _SPACE
        self.raw_starts, raw_ends = find_run_boundaries(keep_mask)
        keep_mask[raw_ends] = True
        compacted = normalized[keep_mask]
        self.plain = compacted.tobytes()
        self.hashes = SliceHashes(compacted)
        offsets = lengths_to_offsets(raw_ends - self.raw_starts + 1)
        self.starts = offsets[:-1]
        self.ends = offsets[1:] - 1
        self.origins = lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = self.raw_starts.searchsorted(self.origins)


def _split_for_broadcast(benchmark: DataFrame, broadcast_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and split them into one or more chunks small enough to broadcast."""
    items = (
        benchmark.filter("text <> ''")
        .selectExpr("string(item_id) AS item_id", "binary(text) AS text")
        .distinct()
    )
    item_bytes = F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0))
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= broadcast_bytes:
        return [items]
    with_offsets = materialize(
        with_preceding_sum(
            bucket_by_range(items, items.columns), "before", item_bytes, items.columns
        )
    )
    return [
        with_offsets.filter(
            F.col("before").between(start, start + broadcast_bytes - 1)
        ).select(items.columns)
        for start in range(0, total_bytes, broadcast_bytes)
    ]
