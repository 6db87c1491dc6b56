"""Classify an HTML element's role in a page from its tag and attributes."""

from __future__ import annotations

import re
from collections.abc import Mapping
from enum import Enum, auto

_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
# Keywords in a class, id or role attribute. Ad and strong boilerplate keywords are unambiguous; the rest are not.
_ADVERT_WORDS = frozenset(
    "ad ads adsense advert advertisement adverts promo sponsored".split()
)
_STRONG_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "breadcrumb breadcrumbs contentinfo cookie cookies disqus footer gdpr masthead modal nav navbar newsletter pager "
    "pagination popup sidebar subscribe toolbar topbar".split()
)
_BOILERPLATE_WORDS = _STRONG_BOILERPLATE_WORDS | frozenset(
    "advertising alert banner comment comments complementary consent copyright dialog menu navigation notice related "
    "replies reply respond share sharing social sponsor widget".split()
)
# Words that only describe layout or position, as in "comment-list" or "top-menu".
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box button buttons col container content form global header icons inline "
    "inner item items js left link links list main outer page panel post posts primary reader right section site slot "
    "stories text thread title tools top user wrap wrapper".split()
)
# Exact class, id or role values that identify the main content.
_MAIN_CONTENT_NAMES = frozenset(
    "article article-body article-content article-text entry entry-content main main-content post post-body "
    "post-content story story-body".split()
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's own role.
_MODIFIER_PREFIX_RE = re.compile("(category|has|layout|no|tag|with|without)[-_]")
_NAME_TOKEN_RE = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


class ElementRole(Enum):
    """An element's role: content (ARTICLE, MAIN), possible boilerplate (SUSPECT), or boilerplate (the rest)."""

    ARTICLE = auto()
    MAIN = auto()
    SUSPECT = auto()
    HEADER = auto()
    FURNITURE = auto()
    ADVERT = auto()


def classify_element(tag: str, attributes: Mapping[str, str]) -> ElementRole | None:
    """Return the element's highest-priority role, or None if it has none.

    "comment-list" is clearly boilerplate, whereas "related-work" is only suspect. An id that mixes boilerplate
    keywords with unrecognized words is also only suspect, since ids are often generated from headings.
    """
    if tag in _BOILERPLATE_TAGS or attributes.get("aria-hidden") == "true":
        return ElementRole.FURNITURE
    if tag in ("html", "body"):
        return None
    roles = {
        {
            "article": ElementRole.ARTICLE,
            "main": ElementRole.MAIN,
            "header": ElementRole.HEADER,
        }.get(tag)
    }
    if attributes.get("itemprop") == "articleBody":
        roles.add(ElementRole.MAIN)
    for attribute in attributes.keys() & {"class", "role", "id"}:
        trust_strong_words = attribute != "id" and tag not in ("article", "main")
        roles.update(
            _classify_name(name, trust_strong_words)
            for name in attributes[attribute].split()
        )
    priority_order = (
        ElementRole.ADVERT,
        ElementRole.FURNITURE,
        ElementRole.HEADER,
        ElementRole.ARTICLE,
        ElementRole.MAIN,
        ElementRole.SUSPECT,
    )
    return (
        next(filter(roles.__contains__, priority_order), None) if any(roles) else None
    )


def _classify_name(name: str, trust_strong_words: bool) -> ElementRole | None:
    if _MODIFIER_PREFIX_RE.match(name):
        return None
    if name.lower().replace("_", "-") in _MAIN_CONTENT_NAMES:
        return ElementRole.MAIN
    words = {word.lower() for word in _NAME_TOKEN_RE.findall(name)}
    if not words & _BOILERPLATE_WORDS:
        return ElementRole.HEADER if "header" in words else None
    if words - _BOILERPLATE_WORDS <= _LAYOUT_WORDS or (
        trust_strong_words and words & _STRONG_BOILERPLATE_WORDS
    ):
        return ElementRole.ADVERT if words & _ADVERT_WORDS else ElementRole.FURNITURE
    return ElementRole.SUSPECT
