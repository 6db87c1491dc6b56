"""Derive hints from a page's markup: score adjustments added to each block's text-based grade.

Markup is often wrong, so element roles are first validated against the distribution of non-link text on the page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import accumulate, compress

from coverledger.llm.html_blocks import Page, spans_to_mask
from coverledger.llm.html_marks import ElementRole

IN_ARTICLE = 1
OUTSIDE_ARTICLE = -2
ABOVE_TITLE = -1
SUSPECT = -1
# Comments and cookie notices resemble article text, so the boilerplate penalty must outweigh the highest grade.
FURNITURE = -6

# Common headings of comment sections and related-article lists.
_TRAILING_SECTION_RE = re.compile(
    r"(\d+ )?(reader |user )?(comments?|replies|kommentare?|commentaires?|comentarios?|bình luận|комментарии|评论)"
    r"( \(\d+\))?:?|\d+ (responses?|thoughts? on .*)|leave a (comment|reply)|related (articles|posts|stories)",
    re.IGNORECASE,
)


def score_markup_hints(page: Page, grades: Sequence[int]) -> list[int]:
    """Return each block's grade adjustment. Positive ``grades`` indicate prose and negative ones non-prose."""
    blocks, num_blocks = page.blocks, len(page.blocks)
    article_spans = page.marked[ElementRole.ARTICLE]
    main_spans = page.marked[ElementRole.MAIN]
    content_mask = spans_to_mask(article_spans + main_spans, num_blocks)
    boilerplate_mask, suspect_mask = _flag_boilerplate_blocks(
        page, grades, content_mask
    )
    prose_chars = [
        0 if is_boilerplate else block.prose
        for block, is_boilerplate in zip(blocks, boilerplate_mask)
    ]
    title_indices = [
        i
        for i, block in enumerate(blocks)
        if block.heading == 1 and not boilerplate_mask[i]
    ]

    position_hints = [0] * num_blocks
    for mask in (spans_to_mask(article_spans, num_blocks), content_mask):
        if any(mask[i] for i in title_indices):
            position_hints = [
                IN_ARTICLE if in_article else OUTSIDE_ARTICLE for in_article in mask
            ]
            break
        if 3 * sum(compress(prose_chars, mask)) >= max(sum(prose_chars), 1):
            # If the article has no title, fall back to the nearest preceding one.
            title_index = max(
                filter(mask.index(True).__gt__, title_indices), default=None
            )
            position_hints = [
                IN_ARTICLE if in_article or i == title_index else OUTSIDE_ARTICLE
                for i, in_article in enumerate(mask)
            ]
            break
    else:
        if title_indices and 2 * sum(prose_chars[: title_indices[0]]) < sum(
            prose_chars
        ):
            position_hints[: title_indices[0]] = [ABOVE_TITLE] * title_indices[0]
    return [
        hint + FURNITURE * is_boilerplate + SUSPECT * is_suspect
        for hint, is_boilerplate, is_suspect in zip(
            position_hints, boilerplate_mask, suspect_mask
        )
    ]


def _flag_boilerplate_blocks(
    page: Page, grades: Sequence[int], content_mask: Sequence[bool]
) -> tuple[list[bool], list[bool]]:
    """Return block masks for boilerplate and for suspected boilerplate.

    A page-wide form or an unclosed menu can also enclose the article. An element's role is therefore ignored if it
    contains most of the page's non-link text, the first prose block, and an h1, h2 or block marked as main content.
    """
    blocks = page.blocks
    spans_by_role = page.marked
    num_blocks = len(page.blocks)
    cumulative_prose = [0, *accumulate(block.prose for block in blocks)]
    cumulative_signals = [
        0,
        *accumulate(
            block.heading in (1, 2) or in_content
            for block, in_content in zip(blocks, content_mask)
        ),
    ]

    def is_dominant(span: range) -> bool:
        return (
            2 * (cumulative_prose[span.stop] - cumulative_prose[span.start])
            > cumulative_prose[-1]
            and cumulative_signals[span.stop] > cumulative_signals[span.start]
        )

    # A header inside the article contains its title, so it is not boilerplate.
    candidate_spans = (
        spans_by_role[ElementRole.FURNITURE]
        + spans_by_role[ElementRole.ADVERT]
        + [
            span
            for span in spans_by_role[ElementRole.HEADER]
            if not content_mask[span[0]]
        ]
    )
    trailing_spans = list(_find_trailing_sections(page))
    excluded_mask = spans_to_mask(
        trailing_spans + [span for span in candidate_spans if not is_dominant(span)],
        num_blocks,
    )
    first_prose_index = next(
        (
            i
            for i in range(num_blocks)
            if grades[i] + content_mask[i] > 0 and not excluded_mask[i]
        ),
        -1,
    )

    def drop_content_wrappers(spans: list[range]) -> list[range]:
        return [
            span
            for span in spans
            if not (first_prose_index in span and is_dominant(span))
        ]

    return spans_to_mask(
        trailing_spans + drop_content_wrappers(candidate_spans), num_blocks
    ), spans_to_mask(
        drop_content_wrappers(spans_by_role[ElementRole.SUSPECT]), num_blocks
    )


def _find_trailing_sections(page: Page) -> Iterator[range]:
    """Yield the spans of sections identifiable only by their headings: comments and teasers for other articles."""
    blocks = page.blocks
    articles_by_start = {span.start: span for span in page.marked[ElementRole.ARTICLE]}
    has_title, section_end = False, 1
    for i, block in enumerate(blocks):
        has_title |= block.heading == 1
        if block.heading < 2 or i < section_end or blocks[i - 1].heading == 1:
            continue
        if _TRAILING_SECTION_RE.fullmatch(block.text):
            boundaries = (
                j
                for j in range(i + 1, block.box.stop)
                if 0 < blocks[j].heading <= block.heading
            )
            yield range(i, section_end := next(boundaries, block.box.stop))
        elif (
            has_title
            and i in articles_by_start
            and i != next(iter(articles_by_start))
            and block.link_chars > block.prose
        ):
            yield articles_by_start[i]
