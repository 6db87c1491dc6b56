"""Parse an HTML page into text blocks and record the block span of each element that has a role."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import accumulate
from typing import NamedTuple

from coverledger.llm.html_marks import ElementRole, classify_element

# Block-level elements, void elements, and elements whose text is ignored.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table tbody td "
    "tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_TAG_START_RE = re.compile("<[a-zA-Z/!?]")
_OVERLONG_CHARREF_RE = re.compile("&#[0-9]{100,};?")
_IMPLICIT_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
}
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}


@dataclass(slots=True)
class Block:
    """A paragraph, heading, list item or table cell. ``heading`` is the heading level, or 0 for other blocks.

    ``box`` is the block index range of its container, the smallest element holding this block and at least one other.
    ``box_mark`` is the container's role.
    """

    text: str
    link_chars: int = 0
    tag: str = "p"
    heading: int = 0
    box: range = range(0)
    box_mark: ElementRole | None = None

    @property
    def prose(self) -> int:
        """The number of characters outside links."""
        return len(self.text) - self.link_chars


class Page(NamedTuple):
    """A page's visible, non-empty blocks in document order, and its elements' block spans grouped by role."""

    blocks: list[Block]
    marked: dict[ElementRole, list[range]]


class _Element(NamedTuple):
    """An open element, with the index of its first block and the state inherited by its content."""

    tag: str = ""
    mark: ElementRole | None = None
    start: int = 0
    silent: bool = False
    like_link: bool = False
    block_tag: str = ""
    heading: int = 0


def parse_page(html: str) -> Page:
    """Read broken markup as far as it goes. A page cut off within a tag loses that tag."""
    html = replace_overlong_charrefs(html)
    if truncated_tag := _TAG_START_RE.search(html, html.rfind(">") + 1):
        html = html[: truncated_tag.start()]
    return _PageParser().read(html)


def replace_overlong_charrefs(html: str) -> str:
    """Replace overlong numeric character references with U+FFFD, as they may be too long to parse as integers."""
    return _OVERLONG_CHARREF_RE.sub("\N{REPLACEMENT CHARACTER}", html)


def spans_to_mask(spans: Iterable[range], num_blocks: int) -> list[bool]:
    """Return a boolean mask of length ``num_blocks`` that is true for blocks covered by any span."""
    deltas = [0] * (num_blocks + 1)
    for span in spans:
        deltas[span.start] += 1
        deltas[span.stop] -= 1
    return [depth > 0 for depth in accumulate(deltas[:num_blocks])]


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._page = Page([], {role: [] for role in ElementRole})
        self._unboxed: list[int] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = self._after_break = False

    def read(self, html: str) -> Page:
        self.feed(html)
        self.close()
        self._end_block()
        while self._open:
            self._close_element()
        return self._page

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._open[-1].silent:
            self._end_block()
            for end_tag in ("p", *_IMPLICIT_END_TAGS.get(tag, ())):
                if self._open[-1].block_tag == end_tag:
                    self.handle_endtag(end_tag)
        elif tag == "br" and not self._open[-1].silent:
            if self._after_break:
                self._end_block()
            self._pieces.append(" ")
            self._after_break = True
        elif tag == "a":
            # Headings often link to themselves, so their fragment links do not count as links.
            hrefs = (value or "" for name, value in attrs if name == "href")
            self._in_link = any(
                not (self._open[-1].heading and href.startswith("#")) for href in hrefs
            )
        if tag not in _VOID_TAGS:
            self._open.append(
                self._child(tag, {name: value or "" for name, value in attrs})
            )
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._close_element()

    def handle_data(self, data: str) -> None:
        if not self._open[-1].silent:
            self._pieces.append(data)
            self._after_break &= data.isspace()
            if self._in_link or self._open[-1].like_link:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do, where the standard parser would raise."""
        return self.parse_bogus_comment(i, report)

    def _end_block(self) -> None:
        blocks = self._page.blocks
        element = self._open[-1]
        if text := " ".join("".join(self._pieces).split()):
            self._unboxed.append(len(blocks))
            blocks.append(
                Block(text, self._link_chars, element.block_tag, element.heading)
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _close_element(self) -> str:
        if self._open[-1].tag in _BLOCK_TAGS and not self._open[-1].silent:
            self._end_block()
        element = self._open.pop()
        self._open_tags[element.tag] -= 1
        self._in_link &= element.tag != "a"
        span = range(element.start, len(self._page.blocks))
        if span and element.mark:
            self._page.marked[element.mark].append(span)
        while len(span) > 1 and self._unboxed and self._unboxed[-1] in span:
            block = self._page.blocks[self._unboxed.pop()]
            block.box, block.box_mark = span, element.mark
        return element.tag

    def _child(self, tag: str, attributes: dict[str, str]) -> _Element:
        parent = self._open[-1]
        start = len(self._page.blocks)
        if tag in _HEADING_LEVELS:
            # A heading's id is generated from its text, so it says nothing about the heading's role.
            attributes.pop("id", None)
        role = classify_element(tag, attributes)
        is_hidden = (
            tag in _IGNORED_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE_RE.search(attributes.get("style", ""))
        )
        skip_text = parent.silent or bool(is_hidden)
        if tag in _BLOCK_TAGS:
            return _Element(
                tag,
                role,
                start,
                skip_text,
                False,
                tag,
                _HEADING_LEVELS.get(tag, parent.heading),
            )
        # Only ads are removed mid-sentence. Other inline boilerplate counts as link text, except inside <pre>.
        counts_as_link = parent.like_link or (
            role is ElementRole.FURNITURE and not self._open_tags["pre"]
        )
        return _Element(
            tag,
            role,
            start,
            skip_text or role is ElementRole.ADVERT,
            counts_as_link,
            parent.block_tag,
            parent.heading,
        )
