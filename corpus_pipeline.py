"""From raw documents to one shuffled epoch of packed token ids.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages but the last
return their input columns unchanged, including any extra columns, regardless of name.
Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverledger.llm.decontamination import decontaminate
from coverledger.llm.language import fit_language_model, filter_by_language
from coverledger.llm.mixing import mix_sources
from coverledger.llm.queries import read_table, standard_encoder, token_checksums
from coverledger.llm.resuming import load_or_compute, compute_input_version
from coverledger.llm.simhash import drop_near_duplicates
from coverledger.llm.token_store import write_tokens
from coverledger.session import build_session
from coverledger.sources.storage import materialize, resolve_output_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on the labelled documents and drop texts that match no known language.

    Null texts and texts without letters are dropped. A null ``lang`` only excludes a document from training,
    and any number of labels is supported. All parts of a very long text are weighted equally.
    """
    return filter_by_language(docs, fit_language_model(docs))


def keep_one_of_each_copy(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, including repeated rows, keeping the lowest id in each group.

    Null texts and texts without words are duplicates of each other. Null ids sort last. Very long texts are
    fingerprinted using all their shingles.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=2)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with passages in the ``benchmark`` table.

    Null texts and texts without words are kept. Very long texts are scanned in full, with the same threshold.
    """
    return decontaminate(
        docs, read_table(spark, sf_dir, "benchmark"), window_words=13, min_percent=5
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, with each source's share of the text proportional to the square root of its size.

    A document may be sampled several times or not at all. A null source is treated as a separate source. Very long
    texts count in full towards their source's size and are repeated whole; null texts have zero weight.
    """
    nested_df = docs.select(F.struct("*").alias("row"))
    mixed_df = mix_sources(
        nested_df,
        exponent=0.5,
        epochs=1.0,
        id_column="row.doc_id",
        text="row.text",
        source="row.source",
    )
    return mixed_df.select("row.*")


def pack_tokens(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    output_dir: str | None = None,
    version: str | None = None,
) -> DataFrame:
    """Write each row's token ids in shuffled order and return per-row checksums read back from the store.

    A null text gets only the end token, and long texts are not truncated. Without ``output_dir``, the store lasts until
    the application ends. An incomplete store in ``output_dir`` is rewritten; a complete one of this ``version`` is reused.
    """
    path = resolve_output_dir(spark, output_dir)
    write_tokens(docs, path, standard_encoder(), order=None, version=version)
    return token_checksums(spark, path)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_copy),
    ("benchmark_decontamination", drop_benchmark_text),
    ("source_mixing", balance_sources),
    ("token_output", pack_tokens),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    work_dir: str | None = None,
) -> DataFrame:
    """Run all stages on the ``documents`` table and write the token store to ``output_dir``.

    Each stage's output is materialized as Parquet in the shared directory and released once the next is written.
    With ``work_dir``, the documents are checkpointed there after each stage instead, and a rerun on the same input
    files skips completed stages. Use a new ``work_dir`` after changing a stage. With or without it, a
    run that failed in any stage can be retried with the same arguments.
    """
    docs = read_table(spark, sf_dir, "documents")
    version = (output_dir or work_dir) and compute_input_version(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    for name, stage in STAGES:
        run_stage = partial(stage, spark, docs, sf_dir)
        if stage is pack_tokens:
            docs = materialize(run_stage(output_dir, version), replacing=docs)
        elif work_dir:
            docs = load_or_compute(spark, f"{work_dir}/{version}/{name}", run_stage)
        else:
            docs = materialize(run_stage(), replacing=docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the stored epoch's document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with the tables documents and benchmark"
    )
    parser.add_argument(
        "--out",
        required=True,
        help="folder for the token store: new, or that of a stopped run",
    )
    parser.add_argument(
        "--work",
        help="folder that keeps each stage's documents, to resume a stopped run from",
    )
    args = parser.parse_args()
    result_df = run(build_session(), args.data, args.out, args.work)
    result_df.selectExpr("count(*) AS documents", "sum(n_tokens) AS tokens").show()


if __name__ == "__main__":
    main()
