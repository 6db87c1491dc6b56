"""Round-trip tests for the token store: stored token IDs must match the tokenizer output exactly."""

from __future__ import annotations

import os
import random
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coverledger.llm import simple8b, tokenizing
from coverledger.llm.queries import standard_encoder
from coverledger.llm.shards import DocumentBatch, ShardReader, write_shard
from coverledger.llm.token_store import read_tokens, write_tokens
from coverledger.llm.tokenizing import TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, add_conflicting_columns, documents, prose

RUNS = st.lists(st.tuples(st.integers(0, 64), st.integers(1, 700)), max_size=8)
EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\v\f\x1c\x85  ́ͅΣςİaZ1'.",
    "'s",
    "'LL",
    "<|endoftext|>",
    "ᄀ",
    "ᅡ",
    "😀",
]


@pytest.fixture(scope="module")
def encoder() -> TextEncoder:
    return standard_encoder()


@pytest.fixture(scope="module")
def plain_ids(encoder):
    tokenizer = Tokenizer.from_str(encoder.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def read_stored_tokens(spark, path) -> list[tuple]:
    rows = sorted(read_tokens(spark, str(path)).collect(), key=lambda row: row.start)
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows),
    ][:-1]
    return [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@settings(deadline=None)
@given(RUNS, st.integers(0, 1000))
def test_simple8b_round_trips_all_bit_widths_and_decodes_blocks_independently(
    runs, seed
):
    rng = random.Random(seed)
    values = np.array(
        [rng.getrandbits(bits) for bits, length in runs for _ in range(length)],
        np.uint64,
    )
    words, block_sizes = simple8b.encode(values)
    assert simple8b.decode(
        words
    ).tolist() == values.tolist() and block_sizes.sum() == len(words)
    for block_index, block in enumerate(np.split(words, np.cumsum(block_sizes)[:-1])):
        assert (
            simple8b.decode(block).tolist()
            == values[block_index * 1024 :][:1024].tolist()
        )


def test_simple8b_words_match_documented_bit_layout():
    def pack(*values: int) -> list[int]:
        return simple8b.encode(np.array(values, np.uint64))[0].tolist()

    assert pack(*[0] * 120) == [15 << 60]
    assert pack(*[1] * 60) == [(15 << 60) - 1]
    assert pack(1, 2, 3, 32767, 32768) == [
        4 << 60 | 32767 << 45 | 3 << 30 | 2 << 15 | 1,
        1 << 60 | 32768,
    ]
    assert pack(9 << 60 | 5) == [1 << 60 | 5, 9]


def test_shard_reader_supports_range_reads_and_rejects_truncated_shards():
    ids = np.arange(5000, dtype=np.uint32) ** 2
    stream = pa.BufferOutputStream()
    first_batch = DocumentBatch(pa.array([7, None]), np.array([1, 1499]), ids[:1500])
    assert write_shard(
        stream,
        [first_batch, DocumentBatch(pa.array([-1]), np.array([3500]), ids[1500:])],
    ) == (3, 5000)
    content = stream.getvalue()
    shard = ShardReader(pa.BufferReader(content))
    assert shard.doc_ids.to_pylist() == [7, None, -1] and shard.starts.tolist() == [
        0,
        1,
        1500,
        5000,
    ]
    for start, end in [
        (0, 5000),
        (1023, 1025),
        (1024, 1500),
        (1499, 2600),
        (4999, 5000),
        (1024, 1024),
    ]:
        assert shard.ids(start, end).tolist() == ids[start:end].tolist()
    with pytest.raises(ValueError, match="not a complete shard"):
        ShardReader(pa.BufferReader(content[:-8]))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join) | st.text(),
        min_size=1,
        max_size=4,
    )
)
def test_wordwise_encoding_matches_full_text_encoding(encoder, plain_ids, texts):
    lengths, ids = encoder.encode(pa.array(["skipped", *texts])[1:])
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == list(
        map(plain_ids, texts)
    )


def test_word_cache_eviction_does_not_change_token_ids(plain_ids, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", 2000)
    rng = random.Random(0)
    small_cache_encoder = standard_encoder()
    for text in (prose(rng, 300) for _ in range(5)):
        assert small_cache_encoder.encode(pa.array([text]))[1].tolist() == plain_ids(
            text
        )


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder.from_file(path, 50256, wordwise=True)
    _, ids = TextEncoder.from_file(path, 50256).encode(pa.array(["a  b", None]))
    assert ids.tolist() == [
        *Tokenizer.from_file(str(path)).encode("a  b").ids,
        50256,
        50256,
    ]


def test_store_is_ordered_by_doc_id(
    spark, like_a_cluster, encoder, plain_ids, configure, tmp_path
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "4"})
    rng, path = random.Random(1), tmp_path / "a store"
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(prose(rng, rng.randint(1, 300), "cc") for _ in range(100)),
            ],
            -5,
        )
    )
    rows = [rows[0], *rows, (None, "last")]
    docs_df = add_conflicting_columns(
        documents(spark, rng.sample(rows, len(rows))), "origin", "id", "start"
    )
    assert write_tokens(docs_df, str(path), encoder, shard_tokens=2000).count() > 8
    # An orphaned shard from a failed attempt is not in the manifest, so reads must ignore it.
    (path / "shards/000000-0000-lost.s8b").write_bytes(b"half a shard")
    assert read_stored_tokens(spark, path) == [
        (doc_id, plain_ids(text)) for doc_id, text in rows
    ]
    with pytest.raises(FileExistsError):
        write_tokens(docs_df, str(path), encoder)


def test_store_preserves_input_file_order_without_sort_key(spark, encoder, tmp_path):
    doc_ids = random.Random(2).sample(range(300), 300)
    for file_index, part in enumerate([doc_ids[:10], doc_ids[10:250], doc_ids[250:]]):
        df = spark.createDataFrame(
            pa.table({"doc_id": part, "text": [f"text {doc_id}" for doc_id in part]})
        )
        df.coalesce(1).write.parquet(f"{tmp_path}/in/{file_index}")
    write_tokens(
        spark.read.parquet(f"{tmp_path}/in/*"), f"{tmp_path}/out", encoder, order=None
    )
    assert [
        doc_id for doc_id, _ in read_stored_tokens(spark, tmp_path / "out")
    ] == doc_ids


def test_empty_store_round_trips(spark, encoder, tmp_path):
    assert write_tokens(documents(spark, []), f"{tmp_path}/out", encoder).count() == 0
    assert read_stored_tokens(spark, tmp_path / "out") == []


def test_rejects_non_empty_output_directory(spark, encoder, tmp_path):
    (tmp_path / "notes.txt").write_text("not a store")
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), str(tmp_path), encoder)
