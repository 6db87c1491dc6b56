"""Queries that run each operator with its production settings on a directory of ``<name>.parquet`` tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger.llm.decontamination import find_contamination
from coverledger.llm.embedding_dedup import group_embeddings
from coverledger.llm.frames import with_lookup
from coverledger.llm.html_text import extract_main_text
from coverledger.llm.language import fit_language_model, identify_language
from coverledger.llm.line_dedup import remove_repeated_lines
from coverledger.llm.mixing import mix_sources
from coverledger.llm.personal_data import (
    PATTERN_KINDS,
    find_personal_data,
    fit_tagger,
    load_tagger,
)
from coverledger.llm.quality import fit_quality_model, score_quality
from coverledger.llm.simhash import group_near_duplicates
from coverledger.llm.starter_labels import generate_seed_labels
from coverledger.llm.token_store import read_tokens, write_tokens
from coverledger.llm.tokenizing import TextEncoder
from coverledger.llm.vector_codes import encode_vectors, fit_codebooks
from coverledger.llm.vector_search import search_vectors
from coverledger.llm.whole_vectors import is_finite
from coverledger.sources.storage import materialize, resolve_output_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group vectors with cosine similarity of at least 0.93 within each label, and flag one per group to keep."""
    grouped = group_embeddings(
        read_table(spark, sf_dir, "embeddings"), threshold=0.93, within=["label"]
    )
    return grouped.select("vec_id", "n_links", "component_id", "kept")


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document's quality with a model trained without the holdout set's labels."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_quality_model(
        docs, read_table(spark, sf_dir, "labels").filter(~_is_holdout())
    )
    scored = score_quality(docs, model, threshold=0.7)
    return scored.select(
        "doc_id", _is_holdout().alias("held_out"), "score", "predicted"
    )


def deduplicated_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove from each document any passage of three or more lines that occurs earlier in the corpus."""
    cleaned = remove_repeated_lines(
        read_table(spark, sf_dir, "documents"), window_lines=3
    )
    return cleaned.select(
        "doc_id",
        "text",
        "n_lines",
        "n_removed",
        _format_spans("removed", "start", "end").alias("removed"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles are within Hamming distance 2."""
    grouped = group_near_duplicates(
        read_table(spark, sf_dir, "documents"), shingle_words=3, radius=2
    )
    return grouped.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination by word 13-gram overlap."""
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=13, min_percent=5).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(
    spark: SparkSession, sf_dir: str, tagger_dir: str | None = None
) -> DataFrame:
    """Return each document's PII spans and its regex match counts by kind.

    Loads the tagger from ``tagger_dir`` if given, otherwise trains one on the seed labels.
    """
    tagger = (
        load_tagger(spark, tagger_dir)
        if tagger_dir
        else fit_tagger(generate_seed_labels(spark))
    )
    tagged = find_personal_data(read_table(spark, sf_dir, "documents"), tagger)

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("pattern_spans", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return tagged.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(_format_spans("pattern_spans", "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans("spans", "kind", "start", "end").alias("spans"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of every web page, using stop words learned from all pages."""
    return extract_main_text(read_table(spark, sf_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def stored_tokens(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents as packed token ids in ``doc_id`` order, then read them back and return their checksums."""
    path = resolve_output_dir(spark, output_dir)
    write_tokens(
        read_table(spark, sf_dir, "documents"),
        path,
        standard_encoder(tokenizer_dir),
        order=["doc_id"],
    )
    return token_checksums(spark, path)


def mixed_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source by the square root of its size."""
    return mix_sources(read_table(spark, sf_dir, "documents"), exponent=0.5, epochs=1.0)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify every document's language with a model trained without the holdout set."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit_language_model(docs.filter(~_is_holdout()))
    return identify_language(docs, model).select(
        "doc_id", _is_holdout().alias("held_out"), "lang_pred", "score"
    )


def compressed_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantize every finite vector to eight codebook indices, and report the error per vector and per label."""
    vectors = read_table(spark, sf_dir, "embeddings")
    codebooks = fit_codebooks(vectors, parts=8, entries=16, rounds=6, scale=4096)
    encoded = encode_vectors(vectors.filter(is_finite("embedding")), codebooks)
    codes = materialize(encoded.select("vec_id", "label", "code", "error"))
    label_key = F.struct("label")
    label_errors = codes.groupBy(label_key.alias("key")).agg(
        F.sum("error").alias("label_error")
    )
    return with_lookup(
        codes, label_key, materialize(label_errors), ["label_error"]
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.digest()).alias("codebooks_sha256"),
    )


def best_matches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each vector whose id is a multiple of 100, find the top 10 other vectors by inner product."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return search_vectors(vectors, vectors.filter("vec_id % 100 = 0"), k=10, scale=1024)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def standard_encoder(tokenizer_dir: str | None = None) -> TextEncoder:
    """Load the production tokenizer from ``tokenizer_dir``, or else from the ``TOKENIZER_DIR`` environment variable."""
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return TextEncoder.from_file(path, END_ID, wordwise=True)


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Return the start offset, token count and CRC-32 of the token ids for each document in a token store."""
    return read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _is_holdout() -> Column:
    """Return whether a document is in the 25% holdout set excluded from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _format_spans(spans: str, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's fields with colons."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
