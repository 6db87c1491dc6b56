"""Shard file format for packed token ids. Every value in a shard is a little-endian 64-bit integer:

============== =====================================================================================
words          the token ids of all documents, encoded as Simple-8b blocks
block offsets  the word offset of each block and of the end; then the corresponding token offsets
document index the token offset of each document and of the end; then the document ids; then a null
               mask (1 if the document id is null, else 0)
footer         the word, block and document counts, and the magic number ``S8BIDS01``
============== =====================================================================================
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from coverledger.llm import simple8b
from coverledger.llm.arrays import lengths_to_offsets

_MAGIC_NUMBER = int.from_bytes(b"S8BIDS01", "little")
_FOOTER_FIELD_COUNT = 4
_IDS_PER_BATCH = 1 << 18


class DocumentBatch(NamedTuple):
    """A batch of consecutive documents: their ids, token counts and concatenated token ids."""

    doc_ids: pa.Array
    lengths: np.ndarray
    ids: np.ndarray


def write_shard(
    stream: pa.NativeFile, batches: Iterable[DocumentBatch]
) -> tuple[int, int]:
    """Write one or more document batches as a shard and return the document and token counts."""
    block_word_counts = []
    block_token_counts = []
    lengths = []
    doc_ids = []
    for batch in batches:
        words, block_sizes = simple8b.encode(batch.ids)
        stream.write(words.astype("<u8", copy=False).data)
        block_word_counts.append(block_sizes)
        block_token_counts.append(
            np.diff(
                np.arange(len(block_sizes)) * simple8b.BLOCK_VALUES,
                append=len(batch.ids),
            )
        )
        lengths.append(batch.lengths)
        # Copy the ids, since a slice would keep its whole batch of texts in memory.
        doc_ids.append(pa.concat_arrays([batch.doc_ids]))
    word_offsets, id_offsets, doc_offsets = (
        lengths_to_offsets(np.concatenate(counts))
        for counts in (block_word_counts, block_token_counts, lengths)
    )
    all_doc_ids = pa.concat_arrays(doc_ids)
    footer = [word_offsets[-1], len(word_offsets) - 1, len(all_doc_ids), _MAGIC_NUMBER]
    for section in (
        word_offsets,
        id_offsets,
        doc_offsets,
        all_doc_ids.fill_null(0),
        all_doc_ids.is_null(),
        footer,
    ):
        stream.write(np.asarray(section).astype("<i8").data)
    return len(all_doc_ids), int(doc_offsets[-1])


class ShardReader:
    """Random-access shard reader. Holds only the index in memory and decodes only the blocks each read needs."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        size = file.size() // 8
        if (
            size < _FOOTER_FIELD_COUNT
            or self._numbers(size - 1, size)[0] != _MAGIC_NUMBER
        ):
            raise ValueError("not a complete shard of token ids")
        num_words, num_blocks, num_docs = self._numbers(
            size - _FOOTER_FIELD_COUNT, size - 1
        )
        section_offsets = np.cumsum(
            [num_blocks + 1, num_blocks + 1, num_docs + 1, num_docs]
        )
        index = np.split(
            self._numbers(num_words, size - _FOOTER_FIELD_COUNT), section_offsets
        )
        self._word_offsets, self._id_offsets, self.starts, doc_ids, null_mask = index
        self.doc_ids = pa.array(doc_ids, mask=null_mask == 1)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids in the range ``[start, end)``."""
        start_block = self._id_offsets.searchsorted(start, "right") - 1
        end_block = self._id_offsets.searchsorted(end)
        values = simple8b.decode(
            self._numbers(
                self._word_offsets[start_block], self._word_offsets[end_block]
            ).view("<u8")
        )
        return values[
            start - self._id_offsets[start_block] : end - self._id_offsets[start_block]
        ].astype("<u4")

    def __iter__(self) -> Iterator[DocumentBatch]:
        start = 0
        while start < len(self.doc_ids):
            end = min(
                int(self.starts.searchsorted(self.starts[start] + _IDS_PER_BATCH)),
                len(self.doc_ids),
            )
            offsets = self.starts[start : end + 1]
            yield DocumentBatch(
                self.doc_ids[start:end],
                np.diff(offsets),
                self.ids(offsets[0], offsets[-1]),
            )
            start = end

    def _numbers(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(
            self._file.read_at(8 * int(end - start), 8 * int(start)), "<i8"
        )
