"""Tests for HTML main text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from captionmill.llm.html_text import extract_main_text, extract_page_text
from captionmill.llm.queries import page_texts
from tests.comparing import assert_rows
from tests.llm.corpora import (
    assert_columns_preserved,
    read_column_by_key,
    with_conflicting_columns,
)
from tests.tables import create_df

FIRST = "The river rose overnight. " * 9 + "End."
SECOND = "By noon the bridge was closed. " * 8 + "End."
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST}</p><p>Oh.</p><p>{SECOND}</p><p>Bye.</p>"
ARTICLE_TEXT = f"Flood\n{FIRST}\nOh.\n{SECOND}\nBye."
MENU_LINKS_HTML = "".join(
    f'<li><a href="/{n}">A rather long entry of the menu, number {n}</a></li>'
    for n in range(12)
)
BODY_HTML = f"<p>{FIRST}</p><p>{SECOND}</p>"
SOURCE_LINKS_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{name}">{name}</a></li>' for name in "ABC")
    + "</ul>"
)
LONG_COMMENT = "I have a very long opinion about this. " * 30


@pytest.mark.parametrize(
    "page",
    [
        f"<header>Site</header><nav>{MENU_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{LONG_COMMENT}</aside><footer>(c)",
        f'<div id="cookie-bar">{LONG_COMMENT}</div><div>{ARTICLE_HTML}</div><section class="user_comments"><p>{LONG_COMMENT}</section>',
        f"<div><ul>{MENU_LINKS_HTML}</ul></div><div>Buy now!</div><div>{ARTICLE_HTML}</div><div><p>Imprint</p><p>Since 1999</p></div>",
        f"<table><tr><td>{MENU_LINKS_HTML}<td>{ARTICLE_HTML}<td>Today: sunny<br>Tomorrow: rain</table>",
        f"<main>{ARTICLE_HTML}<ul>{MENU_LINKS_HTML}</ul><form><label>{LONG_COMMENT}</label><button>Send</button></form></main><p>{FIRST}</p>",
        f'<body class="sidebar"><form><main><div class="has-sidebar">{ARTICLE_HTML}</div></main></form><p hidden>{LONG_COMMENT}',
        "<article>"
        + ARTICLE_HTML.replace(
            "<p>Oh", f'<div class="ad-slot">{LONG_COMMENT}</div><p>Oh'
        )
        + "</article>",
        "<article>"
        + ARTICLE_HTML.replace(
            "<h1>Flood</h1>", "<header><h1><a href=/>Flood</a></h1></header>"
        ),
        f'<title>{LONG_COMMENT}</title><script>x = "<p>{LONG_COMMENT}"</script><!-- <p>{LONG_COMMENT} --><style>p {{}}</style>{ARTICLE_HTML}',
    ],
    ids="tags names density table trailing-links wrapped inline-advert own-header scripts".split(),
)
def test_extracts_full_article_without_boilerplate(page):
    assert extract_page_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize(
    ("page", "lines"),
    [
        (
            f"<article>{BODY_HTML}{SOURCE_LINKS_HTML}<p>Bye.</p></article><p>Imprint</p>",
            [FIRST, SECOND, *"ABC", "Bye."],
        ),
        (
            f"<p>Site</p><article><p>See:</p>{SOURCE_LINKS_HTML}{BODY_HTML}</article>",
            ["See:", *"ABC", FIRST, SECOND],
        ),
        (f"<div><h1>Flood</h1><div>{BODY_HTML}</div></div>", ["Flood", FIRST, SECOND]),
        (
            f"<div><p>Site</p><h1>Flood</h1><p>Today</p><div>{BODY_HTML}</div></div>",
            ["Flood", "Today", FIRST, SECOND],
        ),
        (
            f"<h2>Flood</h2><h3>Day one</h3><article>{BODY_HTML}</article>",
            ["Flood", "Day one", FIRST, SECOND],
        ),
        (
            f"<div>{BODY_HTML}</div><p>Oh.</p>{SOURCE_LINKS_HTML}<div>{BODY_HTML}</div>",
            [FIRST, SECOND, "Oh.", *"ABC", FIRST, SECOND],
        ),
        (f"<h1>Site</h1><div>{ARTICLE_HTML}</div>", ARTICLE_TEXT.splitlines()),
        (
            f"<h1>Site</h1><ul>{MENU_LINKS_HTML}</ul><div>{BODY_HTML}</div>",
            [FIRST, SECOND],
        ),
    ],
    ids="closing opening headline dateline subheading middle site-name site-name-and-menu".split(),
)
def test_keeps_short_blocks_that_belong_to_article(page, lines):
    assert extract_page_text(page).splitlines() == lines


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<P>a&amp;b &lt;i&gt; &#233;&#x41;&nbsp;\n\tz </P>", "a&b <i> \xe9A z"),
        ("<p>un<b>bro</b>ken<br>next <a title='a > b'>line</a>", "unbroken\nnext line"),
        ("1 < 2 and 3 > 2", "1 < 2 and 3 > 2"),
        ("<p>cut off<a href='", "cut off"),
        ("<p>kept<script>never closed", "kept"),
        ("&#" + "9" * 5000 + ";", "\N{REPLACEMENT CHARACTER}"),
        (f"<nav>{LONG_COMMENT}</nav><ul>{MENU_LINKS_HTML}</ul>", ""),
    ],
    ids="references inline brackets open-tag open-script huge-reference no-prose".split(),
)
def test_markup_is_stripped(page, text):
    assert extract_page_text(page) == text


@given(
    st.lists(
        st.sampled_from(
            [*"<>/\"'= ax&", *"<div> </div> <p> <td> <article> </article> <!--".split()]
        )
    )
)
def test_malformed_html_yields_trimmed_nonempty_lines(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<p>a"),
        (3, "<p>b"),
        (3, "<p>b"),
        (4, "<div>" * 50_000 + "<p>word " * 100_000),
    ]
    pages_df = create_df(spark, "page_id bigint, html string", rows).selectExpr(
        "*", "7 AS text"
    )
    expected_texts = ["", "", "a", "b", "b", "\n".join(["word"] * 100_000)]
    assert_rows(
        extract_main_text(pages_df).drop("html"),
        [(row[0], text) for row, text in zip(rows, expected_texts)],
    )
    assert_columns_preserved(
        extract_main_text(with_conflicting_columns(pages_df.limit(1)))
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


def test_extracts_article_blocks_from_sample_pages(spark, sample_dir):
    expected = []
    for page_id, page in read_column_by_key(sample_dir, "pages", "html").items():
        article = "".join(re.findall("(?s)<article>(.*)</article>", page)).replace(
            "<b>", ""
        )
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, text, len(text)))
    assert_rows(page_texts(spark, sample_dir).drop("url"), expected)
