"""Main content extraction from web pages, based on line-block text density.

Stripping the markup leaves one line per text block and blank lines at layout breaks. Summing the line lengths over a
sliding window gives a density profile that rises sharply where prose begins and drops to zero where it ends.
"""

from __future__ import annotations

import functools
import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from captionmill.llm.arrays import find_true_runs
from captionmill.llm.stages import add_columns, sanitize_text
from captionmill.operators.sizing import use_all_cores

# HTML elements, grouped by their effect on the extracted text. All others are treated as inline.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_ARTICLE_TAGS = frozenset("article main".split())
_CONTAINER_TAGS = _ARTICLE_TAGS | frozenset("center div section td".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_CONTROL_TAGS = frozenset("audio button canvas object select svg video".split())
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote body br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr html legend "
    "li ol p pre summary table th tr ul".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | _BOILERPLATE_TAGS | _TEXT_BLOCK_TAGS
_IMPLICITLY_CLOSED_TAGS = frozenset("a dd dt li td th tr".split())
# Headings use levels 1 to 6; body text ranks below all of them.
_BODY_LEVEL = 7
_HEADING_LEVELS = {f"h{level}": level for level in range(1, _BODY_LEVEL)}

# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disclaimer discussion foot footer gdpr header "
    "login masthead menu modal nav navbar navigation newsletter notice notification pager pagination popup promo "
    "recommended related replies reply search share sharing side sidebar signup social sponsor sponsored subscribe "
    "toolbar topbar widget".split()
)
_IGNORED_CLASS_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")

# Each alternative also terminates at the end of the input, so unclosed markup is scanned only once.
_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
        |(iframe|noscript|script|style|template|textarea|title)(?=[\s>]).*?(?:</\1\s*>|\Z)
        |(?P<closing>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
        |[!?/][^>]*(?:>|\Z))""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")

# Density weight of text outside the article, on pages with explicit article markup.
_OUTSIDE_WEIGHT = 1 / 16


def extract_main_text(
    pages: DataFrame, window: int = 3, threshold_chars: int = 240
) -> DataFrame:
    """Extract the article in ``html`` to ``text``: one line per block, entities decoded and whitespace collapsed.

    A region is dense if ``window`` lines contain ``threshold_chars`` non-link characters, or half the page's peak
    density, so that short articles are also found. An explicitly marked article is kept from its first line of prose
    to its last; otherwise the article spans the first dense region to the last. The preceding heading is included.

    Rows are processed independently and in full, including duplicates, with no shuffle. Null or empty html, or a page
    without prose, yields an empty string. Unclosed elements end with their parent. An existing ``text`` column is
    overwritten; other columns pass through unchanged, including nulls. Empty input returns an empty DataFrame.
    """

    def extract_batch(batch: pa.Array) -> list[list[str]]:
        return [
            [
                extract_page_text(page, window, threshold_chars)
                for page in batch.to_pylist()
            ]
        ]

    return add_columns(
        use_all_cores(pages), [sanitize_text("html")], "text string", extract_batch
    )


def extract_page_text(page: str, window: int = 3, threshold_chars: int = 240) -> str:
    """Return the article text of a single HTML page."""
    lines = _LayoutParser(page).lines
    if not any(line.prose_chars for line in lines):
        return ""
    positions = np.cumsum([1 + window * line.after_break for line in lines])
    marked_articles = _find_marked_articles(lines)
    outside_weight = _OUTSIDE_WEIGHT if marked_articles else 1
    lengths = np.zeros(positions[-1] + 1)
    lengths[positions] = [
        line.prose_chars * (1 if line.in_article else outside_weight) for line in lines
    ]
    # density[i] sums the window ending at line i, so it stays positive for window - 1 lines after the prose ends.
    density = np.convolve(lengths, np.ones(window))
    threshold = min(threshold_chars, density.max() / 2)
    is_dense = np.zeros(len(density), bool)
    for start, stop in zip(*find_true_runs(density > 0)):
        is_dense[start : stop - window + 1] = density[start:stop].max() >= threshold
    content_mask = is_dense[positions]
    for article in marked_articles or [np.flatnonzero(content_mask)]:
        content_mask[
            _find_article_start(lines, article[0], window) : article[-1] + 1
        ] = True
    return "\n".join(
        line.text for line, is_content in zip(lines, content_mask) if is_content
    )


def _find_marked_articles(lines: list[_Line]) -> list[list[int]]:
    """Return the indices of the prose lines in each explicitly marked article."""
    articles = [[]]
    for i, line in enumerate(lines):
        if articles[-1] and (line.after_break or not line.in_article):
            articles.append([])
        if line.in_article and line.prose_chars:
            articles[-1].append(i)
    return list(filter(None, articles))


def _find_article_start(lines: list[_Line], body_start: int, window: int) -> int:
    """Return the article's first line index, extending back from ``body_start`` over headings of increasing rank.

    A byline may separate an ``h1`` from the body, but a layout break or a menu of ``window`` links ends the search.
    """
    start, n_link_lines = body_start, 0
    for i in reversed(range(body_start)):
        line = lines[i]
        if line.level < lines[start].level and (i == start - 1 or line.level == 1):
            start = i
        n_link_lines += not line.prose_chars
        if line.after_break or n_link_lines >= window:
            break
    return start


@dataclass
class _Line:
    text: str
    prose_chars: int
    in_article: bool
    after_break: bool
    level: int


class _Element(NamedTuple):
    name: str
    first_line: int = 0
    furniture: bool = False
    in_article: bool = False
    in_link: bool = False
    level: int = _BODY_LEVEL


@dataclass
class _LayoutParser:
    """Parses a page into text ``lines``, skipping elements whose tag or attributes mark them as boilerplate."""

    page: str
    lines: list[_Line] = field(default_factory=list)

    def __post_init__(self) -> None:
        self._open, self._open_names = [_Element("")], Counter()
        self._pieces, self._prose_chars, self._after_break = [], 0, False
        position = 0
        for markup in _MARKUP_PATTERN.finditer(self.page):
            self._add_text(self.page[position : markup.start()])
            position = markup.end()
            if markup["closing"]:
                self._end(markup["name"].lower())
            elif markup["name"]:
                self._start(markup["name"].lower(), markup["attributes"])
        self._add_text(self.page[position:])
        self._end_line()
        while len(self._open) > 1:
            self._pop()

    def _add_text(self, raw: str) -> None:
        if raw and not self._open[-1].furniture:
            text = (
                html.unescape(_OVERLONG_CHARREF_PATTERN.sub("�", raw))
                if "&" in raw
                else raw
            )
            self._pieces.append(text)
            # Neither link text nor the separators between links, such as pipes and dots, count as prose.
            if not self._open[-1].in_link and (
                len(self._pieces) == 1 or any(map(str.isalnum, text))
            ):
                self._prose_chars += len(text.strip())

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                n_chars = min(self._prose_chars, len(text))
                element = self._open[-1]
                self.lines.append(
                    _Line(
                        text,
                        n_chars,
                        element.in_article,
                        self._after_break,
                        element.level,
                    )
                )
                self._after_break = False
            self._pieces, self._prose_chars = [], 0

    def _start(self, name: str, attributes: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_line()
            if name != "br" and self._open_names["p"]:
                self._end("p")
        if name in _IMPLICITLY_CLOSED_TAGS and self._open[-1].name == name:
            self._pop()
        if name in _VOID_TAGS or (name != "a" and attributes.endswith("/")):
            return
        parent = self._open[-1]
        role = _classify_element(name, attributes, parent.in_article)
        # <main> does not inherit this flag: some sites wrap the page in a form or an element named after its sidebar.
        is_boilerplate = role == "furniture" or (parent.furniture and name != "main")
        in_link = parent.in_link or (name == "a" and parent.name != "h1")
        in_article = parent.in_article or role == "article"
        level = _HEADING_LEVELS.get(name, parent.level)
        self._open.append(
            _Element(name, len(self.lines), is_boilerplate, in_article, in_link, level)
        )
        self._open_names[name] += 1

    def _end(self, name: str) -> None:
        if name in _BLOCK_TAGS:
            self._end_line()
        if self._open_names[name]:
            while self._pop() != name:
                pass

    def _pop(self) -> str:
        """Close the innermost element. Outside articles, add layout breaks around multi-line containers."""
        element = self._open.pop()
        self._open_names[element.name] -= 1
        has_enough_lines = len(self.lines) - element.first_line >= (
            1 if element.in_article else 2
        )
        if (
            element.name in _CONTAINER_TAGS
            and has_enough_lines
            and not self._open[-1].in_article
        ):
            self.lines[element.first_line].after_break = self._after_break = True
        return element.name


@functools.lru_cache(maxsize=1024)
def _classify_element(name: str, attributes: str, in_article: bool) -> str | None:
    """Return ``furniture`` (boilerplate), ``article`` or None. An article's header holds its title, so it is kept."""
    if name in ("html", "body"):
        return None
    attrs = {
        key: value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role")).split()
    label_text = " ".join(
        label for label in labels if not label.startswith(_IGNORED_CLASS_PREFIXES)
    )
    boilerplate_markers = (
        _BOILERPLATE_NAMES & set(re.findall("[a-z]+", label_text))
    ) | ({name} & (_BOILERPLATE_TAGS | _CONTROL_TAGS))
    is_hidden = "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
        " ", ""
    )
    if is_hidden or (
        name != "main" and boilerplate_markers - ({"header"} if in_article else set())
    ):
        return "furniture"
    if (
        name in _ARTICLE_TAGS
        or attrs.get("role") in _ARTICLE_TAGS
        or attrs.get("itemprop") == "articlebody"
    ):
        return "article"
    return None
