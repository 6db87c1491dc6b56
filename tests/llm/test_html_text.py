"""Test main-text extraction on synthetic HTML pages."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverledger.llm.html_text import BlockRules, extract_main_text
from coverledger.llm.stop_words import SEED_STOP_WORDS, count_stop_words
from tests.llm.corpus import (
    conflicting_columns_preserved,
    add_conflicting_columns,
    to_row_multiset,
    get_physical_plan,
    prose,
    table,
)

ARTICLE_TEXT = (
    "It was late in the year when the river rose, and the people of the town had to leave their homes. "
    * 3
)
ARTICLE_TEXT = ARTICLE_TEXT.strip()
OTHER_ARTICLE_TEXT = ARTICLE_TEXT.replace("river", "price")
KEYWORDS = "cheap flights hotels cars cruises tickets deals offers vouchers discounts bargains coupons sales"
NAV_LINKS_HTML = '<div><a href="/">Home</a> | <a href="/n">News</a></div>'
RUSSIAN = "Осенью река вышла из берегов, и жители города были вынуждены уехать в соседние сёла на время паводка."
CHINESE = "那年深秋，河水上涨，镇上的人们不得不离开自己的家园。" * 3
TAGS = [
    "<article>",
    "</p>",
    "<li>",
    "<form>",
    "<h1>",
    "<h2>",
    "<h2>Comments</h2>",
    "<a href>",
    "<i class=ad>",
]
PAGES = {
    "semantic markup": (
        f"""<html><head><title>T</title><style>p {{}}</style><script>x = "</p>"</script></head><body>
        <header><h1>Site</h1></header><nav>Menu</nav><div>{OTHER_ARTICLE_TEXT}</div>
        <main><article><header><h1><a href="/t">Flood</a></h1></header><p>{ARTICLE_TEXT}</p><div class="ad-slot">{OTHER_ARTICLE_TEXT}</div>
        <p>Short.</p><form><label>Mail</label></form><p>{KEYWORDS}</p>{NAV_LINKS_HTML}<footer>Filed under</footer></article>
        <section id="comments"><article><p>{OTHER_ARTICLE_TEXT}</p></article></section></main>
        <aside>{OTHER_ARTICLE_TEXT}</aside><footer>© us</footer>""",
        ["Flood", ARTICLE_TEXT, "Short.", KEYWORDS],
    ),
    "class names": (
        f"""<body class="sidebar"><div id="siteHeader">Site</div><div class="cookie_notice">{OTHER_ARTICLE_TEXT}</div>
        <div class="wrap has-sidebar"><div class="post"><h2 id="share-prices">Title</h2><p>One.<p>Two.</div>
        <div class="sidebar"><p>{OTHER_ARTICLE_TEXT}</p></div><div class="comment-list"><p>{OTHER_ARTICLE_TEXT}</p></div></div>""",
        ["Title", "One.", "Two."],
    ),
    "no hints at all": (
        f"""<div>Welcome</div>{NAV_LINKS_HTML}<div><h1>Flood</h1><p>{ARTICLE_TEXT}</p><center>Between.</center><p>{OTHER_ARTICLE_TEXT}</p>
        <p>The end.</p></div><div>Print</div><div>{KEYWORDS}</div><div>Alone</div>{NAV_LINKS_HTML}<div>© 2020 all of us</div>""",
        ["Flood", ARTICLE_TEXT, "Between.", OTHER_ARTICLE_TEXT, "The end."],
    ),
    "a teaser beside the story": (
        f"<article>Read on</article>{NAV_LINKS_HTML}<div><p>{ARTICLE_TEXT}</p></div>",
        [ARTICLE_TEXT],
    ),
    "a title above the marked text": (
        f'{NAV_LINKS_HTML}<h1>Flood</h1><div class="entry-content"><p>Wet.</div>',
        ["Flood", "Wet."],
    ),
    "references and white space": (
        "<article><p> a &amp;lt; b&nbsp;&#x1F600;\n\t<b>bo</b>ld<br>next<br> <br>new &eacute;</p><p> </p></article>",
        ["a &lt; b 😀 bold next", "new é"],
    ),
    "hidden parts": (
        """<article><p>a<span hidden><p>x</p></span> b<!-- x --><script>x</script><svg><text>x</text></svg>
        <i style="display: none">x</i><span class="ad">x</span> c</p><pre>d <span class="comment">e</span></pre>""",
        ["a b c", "d e"],
    ),
    "broken markup": (
        '</div><![odd]><article><p class="promo">x<p><b>1 < 2<ul><li class="ad">x<li>item</ul><p>cut <a href="',
        ["1 < 2", "item", "cut"],
    ),
    "a page within a form": (
        "<form><div>Search</div><main><p>Text.</p></main></form>",
        ["Text."],
    ),
    "wrappers named like furniture": (
        f"""<form><div class="nav-closed"><div class="content-sidebar-wrap"><div id="menu">Home</div>
        <article class="comments-open"><h1>Flood</h1><p>{ARTICLE_TEXT}</p><p class="ad">Buy.</p><p>{ARTICLE_TEXT}</p></article>
        <aside><h1>About</h1>{OTHER_ARTICLE_TEXT}</aside></div></div></form>""",
        ["Flood", ARTICLE_TEXT, ARTICLE_TEXT],
    ),
    "an unclosed header": (
        f"<header>{NAV_LINKS_HTML}<div><h1>Flood</h1><p>{ARTICLE_TEXT}</p></div>",
        ["Flood", ARTICLE_TEXT],
    ),
    "more comments than text": (
        f'<article><h2>Flood</h2><p>Wet.</p></article><div id="comments"><h1>Talk</h1><p>{OTHER_ARTICLE_TEXT}</p></div>',
        ["Flood", "Wet."],
    ),
    "comments that only their heading gives away": (
        f"""<div><h1>Flood</h1><p>{ARTICLE_TEXT}</p><h2>Comments on the law</h2><p>{ARTICLE_TEXT}</p></div>
        <div><h3>2 Comments</h3><h4>Ann</h4><p>{OTHER_ARTICLE_TEXT}</p><article><h4>Bo</h4><p>{OTHER_ARTICLE_TEXT}</p></article></div>""",
        ["Flood", ARTICLE_TEXT, "Comments on the law", ARTICLE_TEXT],
    ),
    "comments in the container of the story": (
        f"<div><h1>Flood</h1><p>{ARTICLE_TEXT}</p><h2>Comments</h2><p>{OTHER_ARTICLE_TEXT}</p><h3>Ann</h3><p>{OTHER_ARTICLE_TEXT}</p></div>",
        ["Flood", ARTICLE_TEXT],
    ),
    "comments nested in the article": (
        f"<article><h1>Flood</h1><p>{ARTICLE_TEXT}</p><section><h2>Comments</h2><div><p>{OTHER_ARTICLE_TEXT}</p></div></section></article>",
        ["Flood", ARTICLE_TEXT],
    ),
    "further reading in the middle of the story": (
        f"<div><p>{ARTICLE_TEXT}</p><div><h3>Related stories</h3><p>{OTHER_ARTICLE_TEXT}</p></div><p>{ARTICLE_TEXT}</p><p>Dry.</p></div>{NAV_LINKS_HTML}",
        [ARTICLE_TEXT, ARTICLE_TEXT, "Dry."],
    ),
    "languages without known stop words": (
        f"{NAV_LINKS_HTML}<div><h2>Паводок</h2><p>{RUSSIAN}</p><p>{CHINESE}</p><p>完。</p></div><div>Печать</div>{NAV_LINKS_HTML}",
        ["Паводок", RUSSIAN, CHINESE, "完。"],
    ),
    "an unknown language under a notice in a known one": (
        f'<div class="cookies">{ARTICLE_TEXT[:98]}</div><div>{f"<p>{RUSSIAN}</p>" * 8}</div>{NAV_LINKS_HTML}',
        [RUSSIAN] * 8,
    ),
    "a heading and a short paragraph": (
        f"{NAV_LINKS_HTML}<h2>Closed</h2><p>Back soon.</p>{NAV_LINKS_HTML}",
        ["Closed", "Back soon."],
    ),
    "a state among the classes of the article": (
        f'<main><a href="/">Home</a><article class="post comments-open"><h1>Flood</h1><p>{ARTICLE_TEXT}</p></article></main>',
        ["Flood", ARTICLE_TEXT],
    ),
    "a form around a page with a lesser title": (
        f"<form>{NAV_LINKS_HTML}<div><h2>Flood</h2><p>{ARTICLE_TEXT}</p></div><footer>{OTHER_ARTICLE_TEXT}</footer></form>",
        ["Flood", ARTICLE_TEXT],
    ),
    "sections named after their subject": (
        f"""<article><h1>Flood</h1><p>{ARTICLE_TEXT}</p>
        <section id="related-work"><h2>Related work</h2><p>{OTHER_ARTICLE_TEXT}</p></section>
        <section id="social-impact"><h2>Social impact</h2><p>Grave.</p></section></article>{NAV_LINKS_HTML}""",
        [
            "Flood",
            ARTICLE_TEXT,
            "Related work",
            OTHER_ARTICLE_TEXT,
            "Social impact",
            "Grave.",
        ],
    ),
    "names within a sentence": (
        """<article><p>It closed at <span class="share-price">41 dollars</span> on <b class="alert">Monday</b>.</p>
        <p><span class="share">Tell a friend</span></p></article>""",
        ["It closed at 41 dollars on Monday."],
    ),
    "short lines between adverts and links": (
        f'<article><p>One.</p><p class="ad">Buy.</p><p>Two.</p>{NAV_LINKS_HTML}<ul><li>Three.</ul></article>{NAV_LINKS_HTML}',
        ["One.", "Two.", "Three."],
    ),
    "keywords as long as prose": (
        f"<div>{KEYWORDS * 3}</div><div><p>{ARTICLE_TEXT}</p><p>{OTHER_ARTICLE_TEXT}</p></div><div>{KEYWORDS * 3}</div>",
        [ARTICLE_TEXT, OTHER_ARTICLE_TEXT],
    ),
    "teasers below the story": (
        f"""<main><article><h1>Flood</h1><p>{ARTICLE_TEXT}</p><section><h2><a href="#on">Later</a></h2><p>Dry.</p></section>
        <p aria-hidden="true">Dry.</p></article><article><h3><a href="/p">Prices</a></h3><p>{OTHER_ARTICLE_TEXT}</p></article>""",
        ["Flood", ARTICLE_TEXT, "Later", "Dry."],
    ),
    "only furniture": (f"<nav>{ARTICLE_TEXT}</nav>{NAV_LINKS_HTML}", []),
}


def main_text(html: str, stop_words: frozenset[str] = SEED_STOP_WORDS) -> str:
    return next(BlockRules(stop_words).extract([html.encode()]))


def reference_block_filter(containers: list[list[tuple[str, str, bool]]]) -> list[str]:
    """Run both classification passes by brute force on containers of two or more (tag, text, is_link) blocks."""
    blocks = [
        (container_id, *block)
        for container_id, children in enumerate(containers)
        for block in children
    ]

    def stop_word_density(text: str) -> float:
        words = re.findall(r"\w+", text.lower())
        return sum(word in SEED_STOP_WORDS for word in words) / max(len(words), 1)

    def score_block(text: str, is_link: bool) -> int:
        if is_link or len(text) < 70:
            return -2 if is_link else 0
        is_known_language = (
            stop_word_density(
                " ".join(
                    other for *_, other, link in blocks if len(other) >= 70 and not link
                )
            )
            >= 0.1
        )
        if is_known_language and stop_word_density(text) < 0.1:
            return -1
        return (
            2
            if len(text) >= 200
            and (stop_word_density(text) >= 0.2 or not is_known_language)
            else 1
        )

    scores = [score_block(text, is_link) for *_, text, is_link in blocks]
    labels = {i: scores[i] > 0 for i in range(len(blocks)) if abs(scores[i]) == 2}
    if max(scores) in (0, 1):
        labels[
            max(range(len(blocks)), key=lambda i: (scores[i], len(blocks[i][2])))
        ] = True
    for score in (1, 0, -1):
        prior_labels = dict(labels)
        content_indices = [i for i in prior_labels if prior_labels[i]]
        for i, (container_id, tag, *_) in enumerate(blocks):
            if scores[i] == score and i not in prior_labels:
                prev_is_content = (
                    max((j for j in prior_labels if j < i), default=None)
                    in content_indices
                )
                next_is_content = (
                    min((j for j in prior_labels if j > i), default=None)
                    in content_indices
                )
                has_content_sibling = len(containers) > 1 and any(
                    blocks[j][0] == container_id for j in content_indices
                )
                in_heading_pair = (tag == "h2" and next_is_content) or (
                    i - 1 in content_indices and blocks[i - 1][1] == "h2"
                )
                is_structural_match = in_heading_pair or any(
                    blocks[j][:2] == (container_id, tag) for j in content_indices
                )
                labels[i] = (
                    score
                    + prev_is_content
                    + next_is_content
                    + has_content_sibling
                    + is_structural_match
                    >= 2
                )
    return [blocks[i][2] for i in range(len(blocks)) if labels[i]]


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text_from_each_layout(name):
    html, expected_blocks = PAGES[name]
    assert main_text(html) == "\n\n".join(expected_blocks)


def test_keyword_lists_are_retained_without_stop_words():
    html, content_blocks = PAGES["keywords as long as prose"]
    assert main_text(html, frozenset()).split("\n\n") == [
        KEYWORDS * 3,
        *content_blocks,
        KEYWORDS * 3,
    ]


def test_block_classification_matches_reference_on_random_pages():
    rng = random.Random(5)
    texts = [
        ARTICLE_TEXT,
        ARTICLE_TEXT[:97],
        KEYWORDS,
        KEYWORDS * 3,
        RUSSIAN,
        "Short.",
        "Rather short.",
    ]
    for _ in range(3000):
        containers = [
            [
                (rng.choice(["p", "h2", "div"]), rng.choice(texts), rng.random() < 0.2)
                for _ in range(size)
            ]
            for size in rng.choices(range(2, 5), k=rng.randint(1, 4))
        ]
        fragments = (
            "".join(
                f"<{tag}>{f'<a href=/>{text}</a>' if is_link else text}</{tag}>"
                for tag, text, is_link in children
            )
            for children in containers
        )
        assert main_text(
            "".join(f"<div>{fragment}</div>" for fragment in fragments)
        ) == "\n\n".join(reference_block_filter(containers))


def test_stop_words_match_reference_counts_per_language(spark):
    rng = random.Random(2)
    texts = [
        (lang, prose(rng, 80, lang))
        for lang, num_pages in (("aa", 300), ("bb", 30))
        for _ in range(num_pages)
    ]
    texts += [("", CHINESE)] * 10
    ignored_html = f"<script>{'var ' * 40}</script><!-- {'old ' * 40} --><li>home"
    rows = [
        (
            f"<html LANG='{lang and f'{lang}-XX'}'>{ignored_html}<p>{text.title()}&nbsp;</p>",
        )
        for lang, text in texts
    ]
    expected = {}
    for language in ("aa", "bb", ""):
        pattern = r"\w+" if language else r"\w"
        counts = Counter(
            word
            for lang, text in texts
            if lang == language
            for word in re.findall(pattern, text)
        )
        cumulative_count = 0
        for word, count in sorted(counts.items(), key=lambda item: (-item[1], item[0])):
            if (
                len(word) <= 5
                and count >= max(20, counts.total() / 1000)
                and cumulative_count < 0.3 * counts.total()
            ):
                expected[language, word] = count / counts.total()
                cumulative_count += count
    actual = count_stop_words(table(spark, "html string", [*rows, (None,)])).collect()
    assert {(row.language, row.word): row.share for row in actual} == expected
    assert {language for language, _ in expected} == {"aa", "bb", ""}


def test_stop_words_learned_from_corpus_filter_out_keyword_lists(spark):
    rng = random.Random(3)
    articles = [prose(rng, 200) for _ in range(30)]
    pages = [
        f"<html lang=aa>{NAV_LINKS_HTML}<div><p>{article}</p><p>Ka.</p></div>"
        for article in articles
    ]
    pages[0] += f"<div>{KEYWORDS * 3}</div>"
    assert KEYWORDS in main_text(pages[0])
    actual = extract_main_text(table(spark, "html string", zip(pages))).collect()
    assert {row.text for row in actual} == {f"{article}\n\nKa." for article in articles}


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.sampled_from([*'<>/&#;!-[]?"= xpa\x00', "script", *TAGS, "&#" + "9" * 5000])
    )
)
def test_handles_malformed_markup(fragments):
    assert "\n\n\n" not in main_text("".join(fragments))


def test_handles_edge_case_rows_and_very_long_pages(spark):
    long_html = "<article>" + "<div><p>Line.</p>" * 20_000
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", PAGES["class names"][0]),
        (4, "u", long_html),
        (4, "u", long_html),
    ]
    pages_df = add_conflicting_columns(
        table(spark, "page_id bigint, url string, html string", rows), "text", "n_chars"
    )
    result_df = extract_main_text(pages_df)
    assert get_physical_plan(result_df).count(
        "over_texts"
    ) == 1 and conflicting_columns_preserved(actual := result_df.collect())
    assert to_row_multiset(actual, "page_id n_chars") == {
        (1, 0): 1,
        (2, 0): 1,
        (None, 17): 1,
        (4, 7 * 20_000 - 2): 2,
    }
    assert extract_main_text(pages_df.limit(0)).collect() == []
