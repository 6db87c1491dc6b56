"""Extract the main text of web pages with a two-pass, rule-based block classifier.

The first pass grades each block by its length, link density and stop-word density. The second classifies undecided
blocks from their nearest classified neighbours (Pomikálek, "Removing boilerplate and duplicate content from
web corpora", 2011). Semantic markup is not required, but is used to adjust the grades when present.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate, compress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverledger.llm.frames import make_text_udf
from coverledger.llm.html_blocks import Block, parse_page, spans_to_mask
from coverledger.llm.html_hints import score_markup_hints
from coverledger.llm.html_marks import ElementRole
from coverledger.llm.stop_words import SEED_STOP_WORDS, WORD_RE, learn_stop_words

# Block grades. Those strictly between BAD and GOOD are undecided until the second pass.
BAD, POOR, SHORT, FAIR, GOOD = range(-2, 3)


@dataclass(frozen=True)
class BlockRules:
    """Thresholds for the first pass. Lengths are in characters, and densities are fractions of a block."""

    stop_words: frozenset[str] = SEED_STOP_WORDS
    short_length: int = 70
    long_length: int = 200
    low_stop_words: float = 0.1
    high_stop_words: float = 0.2
    max_link_density: float = 0.5

    def extract(self, pages: Iterable[bytes]) -> Iterator[str]:
        """Yield each page's main content blocks, joined by blank lines."""
        for html in pages:
            page = parse_page(html.decode(errors="replace"))
            grades = self.first_pass(page.blocks)
            adjusted_grades = list(
                map(_apply_hint, page.blocks, grades, score_markup_hints(page, grades))
            )
            yield "\n\n".join(
                block.text
                for block in compress(
                    page.blocks, classify_by_context(page.blocks, adjusted_grades)
                )
            )

    def first_pass(self, blocks: Sequence[Block]) -> list[int]:
        """Grade each block by its own text.

        If the longer blocks have too few stop words overall, the language is treated as unknown and they are graded
        by length alone.
        """
        grades, word_counts = [], {}
        for i, block in enumerate(blocks):
            if block.link_chars > self.max_link_density * len(block.text):
                grades.append(BAD)
            else:
                grades.append(
                    POOR
                    if "©" in block.text and len(block.text) < self.long_length
                    else SHORT
                )
            if grades[i] == SHORT and len(block.text) >= self.short_length:
                words = WORD_RE.findall(block.text.lower())
                word_counts[i] = sum(map(self.stop_words.__contains__, words)), max(
                    len(words), 1
                )
        is_known_language = (
            sum(
                num_stop_words - self.low_stop_words * words
                for num_stop_words, words in word_counts.values()
            )
            >= 0
        )
        for i, (num_stop_words, words) in word_counts.items():
            density = num_stop_words / words if is_known_language else 1.0
            if (
                density >= self.high_stop_words
                and len(blocks[i].text) >= self.long_length
            ):
                grades[i] = GOOD
            else:
                grades[i] = FAIR if density >= self.low_stop_words else POOR
        return grades


def classify_by_context(blocks: Sequence[Block], grades: Sequence[int]) -> list[bool]:
    """Return a mask of good blocks, resolving undecided ones from their context in descending grade order.

    A block gains a point for each of its two nearest classified neighbours that is good, and one for being inside a
    good block's container, unless that is just a page wrapper. It gains another for being related to a good block:
    sharing its tag and container, being its heading, or directly following it if it is a heading. The block is good
    if its total reaches ``GOOD``. If a page has no good block, the best one graded above ``POOR`` is used as the seed.
    """
    num_blocks = len(blocks)
    has_own_container = [
        len(block.box) < num_blocks
        or block.box_mark in (ElementRole.ARTICLE, ElementRole.MAIN)
        for block in blocks
    ]
    labels = [None if BAD < grade < GOOD else grade >= GOOD for grade in grades]
    if POOR < max(grades, default=BAD) < GOOD:
        labels[max(range(num_blocks), key=lambda i: (grades[i], blocks[i].prose))] = (
            True
        )
    for grade in (FAIR, SHORT, POOR):
        if not (
            pending_indices := [
                i for i in range(num_blocks) if grades[i] == grade and labels[i] is None
            ]
        ):
            continue
        good_indices = {i for i, label in enumerate(labels) if label}
        classified_indices = [
            None if label is None else i for i, label in enumerate(labels)
        ]
        prev_classified = _forward_fill(classified_indices)
        next_classified = _forward_fill(classified_indices[::-1])[::-1]
        sibling_keys = {(blocks[i].box, blocks[i].tag) for i in good_indices}
        in_good_container = spans_to_mask(
            (blocks[i].box for i in good_indices if has_own_container[i]), num_blocks
        )
        for i in pending_indices:
            block = blocks[i]
            is_heading_pair = (
                block.heading and next_classified[i] in good_indices
            ) or (i - 1 in good_indices and blocks[i - 1].heading)
            is_related = bool(is_heading_pair) or (block.box, block.tag) in sibling_keys
            labels[i] = (
                grade
                + (prev_classified[i] in good_indices)
                + (next_classified[i] in good_indices)
                + in_good_container[i]
                + is_related
                >= GOOD
            )
    return labels


def extract_main_text(
    pages_df: DataFrame, rules: BlockRules | None = None, html: str = "html"
) -> DataFrame:
    """Add ``text``, each page's main content with boilerplate removed, and ``n_chars``, its length in code points.

    If ``rules`` is omitted, stop words are first learned from all pages. Character references are decoded, whitespace
    within a block is collapsed to one space, and blocks are joined in document order by a blank line.

    Null pages and pages without main content produce an empty string. Malformed markup is parsed on a best-effort
    basis, long pages are not truncated, and duplicate rows get the same text. An empty DataFrame stays empty, and
    existing columns with the output names are overwritten.
    """
    rules = rules or BlockRules(learn_stop_words(pages_df, html=html))
    extract_udf = make_text_udf(pages_df.sparkSession, rules.extract, "string")
    return pages_df.withColumn("text", extract_udf(html)).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def _apply_hint(block: Block, grade: int, hint: int) -> int:
    """Add ``hint`` to ``grade``, first raising an h1 title to at least ``FAIR`` regardless of its length.

    A ``BAD`` block stays ``BAD`` unless it is a linked title with a positive hint.
    """
    if block.heading == 1 and (grade > BAD or hint > 0):
        return max(grade, FAIR) + hint
    return grade + hint if grade > BAD else BAD


def _forward_fill(values: list[int | None]) -> list[int | None]:
    """Replace each None with the last non-None value before it."""
    return list(
        accumulate(values, lambda last, value: last if value is None else value)
    )
