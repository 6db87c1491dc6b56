"""Spelling normalization using the canonical forms from :func:`coverledger.llm.spelling.group_spellings`.

The variants table grows with the corpus, so it is joined rather than broadcast. Each document receives only the
variants it contains, so the list is bounded by the length of its text.
"""

from __future__ import annotations

import re
import string
from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.functions.columns import unique_column_name
from coverledger.llm.frames import document_key, with_sparse_lookup
from coverledger.llm.spelling import LATIN_LETTER, split_words
from coverledger.session import add_package_to_worker_path

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_UPPER = str.maketrans(string.ascii_lowercase, string.ascii_uppercase)


def normalize_spelling(
    docs: DataFrame,
    spellings: DataFrame,
    letter: str = LATIN_LETTER,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Replace each ``word`` from ``spellings`` with its ``root``, preserving all caps or an initial capital.

    Words are maximal runs of the character class ``letter``. Separators, null and empty texts, duplicate rows and all
    other columns, regardless of name, are preserved. Long texts are not truncated, and empty input gives empty output.
    """
    add_package_to_worker_path(docs.sparkSession)
    key = document_key(id_column, text)
    fixes_column = unique_column_name("_fixes", docs)
    variants = spellings.filter("word <> root").selectExpr("word AS key", "root")
    words = split_words(
        docs.select(key.alias("key"), F.col(text).alias("text")), letter=letter
    )
    matched = with_sparse_lookup(words, F.col("word"), variants, ["root"]).filter(
        "root IS NOT NULL"
    )
    doc_fixes = matched.groupBy("key").agg(
        F.collect_set(F.array("word", "root")).alias(fixes_column)
    )
    word_re = re.compile(f"{letter}+")

    @F.arrow_udf("string")
    def rewrite(texts: pa.Array, replacements: pa.Array) -> pa.Array:
        rows = ((doc.as_py(), pairs.as_py()) for doc, pairs in zip(texts, replacements))
        return pa.array(
            [doc and _replace_words(doc, word_re, dict(pairs)) for doc, pairs in rows],
            pa.string(),
        )

    rewritten = rewrite(F.when(F.isnotnull(fixes_column), F.col(text)), fixes_column)
    return (
        with_sparse_lookup(docs, key, doc_fixes, [fixes_column])
        .withColumn(text, F.coalesce(rewritten, text))
        .drop(fixes_column)
    )


def _replace_words(
    text: str, word_re: re.Pattern, canonical_forms: Mapping[str, str]
) -> str:
    def canonicalize(match: re.Match) -> str:
        word = match[0]
        if (canonical := canonical_forms.get(word.translate(_LOWER))) is None:
            return word
        n_upper = len(canonical) if word.isupper() else int(word[0].isupper())
        return canonical[:n_upper].translate(_UPPER) + canonical[n_upper:]

    return word_re.sub(canonicalize, text)
