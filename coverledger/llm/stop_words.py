"""Learn per-language stop words from the pages of a crawl."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverledger.llm.html_blocks import replace_overlong_charrefs
from coverledger.operators.joins import skew_join
from coverledger.session import add_package_to_worker_path
from coverledger.sources.storage import materialize

# Thai, Lao, Burmese, Khmer, Japanese and Chinese have no spaces between words, so each character counts as a word.
_UNSPACED_SCRIPTS = r"\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff"
_DIGITS_AND_SYMBOLS = (
    r"\x00-\x40\x5b-\x60\x7b-\xbf\u2000-\u2bff\u3000-\u303f\uff00-\uffef"
)
WORD_RE = re.compile(
    f"[^{_UNSPACED_SCRIPTS}{_DIGITS_AND_SYMBOLS}]+|[{_UNSPACED_SCRIPTS}]"
)

# The most common function words in English, German, French, Spanish and Vietnamese, for crawls too small to learn from.
SEED_STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he in is it not of on or she that the they this to was we were
    which will with you
    als auch auf aus bei das dem den der des die ein eine einer er es für im ist mit nach nicht sich sie und von wird zu
    au aux avec ce dans de du elle en est et il la le les mais ne par pas pour que qui sur un une
    al como con del el las lo los más no para pero por se su una y
    các cho có của đã được không là một này những trong và với
    """.split())

_HTML_LANG_RE = re.compile(r"""(?ai)<html[^<>]*?\slang\s*=\s*["']?([a-z]{2})""")
_INVISIBLE_MARKUP_RE = re.compile(
    r"(?s)<(?i:(script|style)\b.*?(?:</\1|\Z)|!--.*?(?:--(?=>)|\Z))"
)
# The minimum length filters out menu entries, labels and most links.
_PROSE_RE = re.compile(r">([^<>]{70,}+)")
_MAX_STOP_WORD_LENGTH = 5
_MIN_WORD_FREQUENCY = 0.001


def count_stop_words(
    pages: DataFrame, coverage: float = 0.3, min_count: int = 20, html: str = "html"
) -> DataFrame:
    """Return the most frequent short words per ``language``, until their cumulative share of its prose reaches ``coverage``.

    Equal coverage lets all languages use the same density thresholds. Each ``word`` is returned with its ``share``, which
    is at least 0.1%, and must occur at least ``min_count`` times. ``language`` is the page's declared two-letter code, or
    an empty string. Pages are neither truncated nor deduplicated; null pages and empty input produce no rows.
    """
    add_package_to_worker_path(pages.sparkSession)
    partial_counts = pages.select(F.col(html).cast("binary")).mapInArrow(
        _count_words, "language string, word string, count bigint"
    )
    counts = materialize(
        partial_counts.groupBy("language", "word").agg(F.sum("count").alias("count"))
    )

    language_totals = counts.groupBy("language").agg(F.sum("count").alias("size"))
    candidates = counts.filter(F.isnotnull("word") & (F.col("count") >= min_count))
    frequent_words = skew_join(candidates, language_totals, "language").filter(
        F.col("count") >= _MIN_WORD_FREQUENCY * F.col("size")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy("language").orderBy(F.desc("count"), "word")
    )
    ranked = frequent_words.withColumn(
        "before", (cumulative_count - F.col("count")) / F.col("size")
    )
    return ranked.filter(F.col("before") < coverage).selectExpr(
        "language", "word", "count / size AS share"
    )


def learn_stop_words(
    pages: DataFrame, coverage: float = 0.3, html: str = "html"
) -> frozenset[str]:
    """Return the seed stop words plus those collected from :func:`count_stop_words` (at most 1,000 for each of 677 languages)."""
    return SEED_STOP_WORDS | {
        word
        for (word,) in count_stop_words(pages, coverage, html=html)
        .select("word")
        .collect()
    }


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count words per language in each batch. Long words are aggregated under a null key to keep them out of the shuffle."""
    for batch in batches:
        counts: dict[str, Counter[str]] = defaultdict(Counter)
        for page in (
            content.as_py().decode(errors="replace") for content in batch[0].drop_null()
        ):
            language_match = _HTML_LANG_RE.search(page)
            text = " ".join(
                _PROSE_RE.findall(
                    _INVISIBLE_MARKUP_RE.sub(" ", replace_overlong_charrefs(page))
                )
            )
            counts[language_match[1].lower() if language_match else ""].update(
                WORD_RE.findall(unescape(text).lower())
            )
        for language, word_counts in counts.items():
            short_word_counts = {
                word: count
                for word, count in word_counts.items()
                if len(word) <= _MAX_STOP_WORD_LENGTH
            }
            short_word_counts[None] = word_counts.total() - sum(
                short_word_counts.values()
            )
            columns = [
                [language] * len(short_word_counts),
                pa.array(short_word_counts, pa.string()),
                list(short_word_counts.values()),
            ]
            yield pa.record_batch(columns, ["language", "word", "count"])
