"""Main text of web pages by composite text density.

Every element gets a density: characters per tag, lowered where much of the text
or many of the tags are links. The element whose children have the largest sum
of densities holds the article. The lowest density on its path up to the body is
the threshold for other elements: those at least as dense belong to the article
too, and so do headings beside that path.

Elements that are never part of an article (menus, page headers and footers,
sidebars, notices, adverts, forms, scripts, reader comments) are left out before
densities are computed, by their tag or by a word in their class, id or role. Such
a word, or a form, doesn't count where the element encloses the article itself.

Defined cases: a NULL or empty page gives an empty text; unclosed, misnested and
unknown tags are closed by their surroundings; a page without markup is its own
text; character references are decoded; a block's white space becomes single
spaces, and blocks are joined by line breaks in page order.
"""

from __future__ import annotations

import math
import re
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from caseflow.llm import words as w
from caseflow.sources.tables import read_table

MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<closes>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>\"']++|\"[^\"]*\"|'[^']*')*+|[^>]*)>"
    r"|<[!?/][^>]*>", re.DOTALL)
LABELS = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
LABEL_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Their content isn't markup; it ends at their own closing tag.
RAW = frozenset("script style textarea title noscript template iframe xmp noembed noframes svg".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr".split())
#: An opening tag of the key ends an open element of the value, unless one of BARRIERS lies between.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
        "option": {"option"}}
BARRIERS = frozenset("ul ol dl table body article section div main aside".split())

NEVER_ARTICLE = frozenset("head nav footer aside button select option menu dialog object canvas audio video".split()) | RAW
NOISE_WORDS = frozenset(
    "ad ads advert adverts advertisement sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert "
    "popup modal overlay sidebar menu nav navbar navigation breadcrumb breadcrumbs pagination footer comment comments disqus "
    "replies newsletter subscribe subscription signup login share sharing social related recommended widget toolbar masthead "
    "search complementary contentinfo".split())
HOLDS_ARTICLE = frozenset(("html", "body", "article", "main"))


def _is_surrounding(tag: str, in_article: bool) -> bool:
    return tag in NEVER_ARTICLE or tag == "header" and not in_article


def _is_labelled(tag: str, attributes: str, in_article: bool) -> bool:
    """Whether a form, or a label that surroundings have; elements around the article can have one too."""
    if tag in HOLDS_ARTICLE or "=" not in attributes:
        return tag == "form"
    words = {word.lower() for label in LABELS.findall(attributes) for word in LABEL_WORD.findall(label)}
    return tag == "form" or bool(words & NOISE_WORDS) or "header" in words and not in_article


class Page:
    """Elements in page order as parallel lists, and the text pieces between them.

    ``pieces`` holds texts and, for every start or end of a block, None; element i
    spans ``pieces[begin[i]:end[i]]``. ``left_out`` marks elements in surroundings
    by their tag, ``labelled`` those that a label makes likely surroundings.
    """

    def __init__(self, html: str):
        self.tag, self.parent, self.begin, self.end = ["#root"], [0], [0], [0]
        self.chars, self.link_chars = [0], [0]
        self.left_out, self.labelled = [False], [False]
        self.pieces: list[str | None] = []
        self._read(html)

    def _read(self, html: str) -> None:
        stack, links, articles, at = [0], 0, 0, 0
        while True:
            found = MARKUP.search(html, at)
            text = html[at:found.start() if found else len(html)]
            if text:
                text = unescape(text) if "&" in text else text
                self.pieces.append(text)
                length = len("".join(text.split()))
                self.chars[stack[-1]] += length
                self.link_chars[stack[-1]] += length * (links > 0)
            if not found:
                break
            at = found.end()
            tag = (found["tag"] or "").lower()
            if not tag:
                continue
            if found["closes"]:
                if any(self.tag[i] == tag for i in stack):
                    while True:
                        last = self._close(stack)
                        links -= last == "a"
                        articles -= last in ("article", "main")
                        if last == tag:
                            break
                continue
            if tag in RAW:
                close = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.IGNORECASE).search(html, at)
                at = close.end() if close else len(html)
                continue
            if tag in VOID:
                self.pieces.append(None if tag == "hr" else " ")
                continue
            ends = {"head"} | (ENDS.get(tag, set()) if tag in INLINE or tag in ENDS else {"p"})
            for depth in range(len(stack) - 1, 0, -1):
                name = self.tag[stack[depth]]
                if name in ends:
                    while len(stack) > depth:
                        links -= self._close(stack) == "a"
                    break
                if name in BARRIERS:
                    break
            if tag not in INLINE:
                self.pieces.append(None)
            for column, value in ((self.tag, tag), (self.parent, stack[-1]), (self.begin, len(self.pieces)),
                                  (self.end, 0), (self.chars, 0), (self.link_chars, 0),
                                  (self.left_out, self.left_out[stack[-1]] or _is_surrounding(tag, articles > 0)),
                                  (self.labelled, _is_labelled(tag, found["attributes"], articles > 0))):
                column.append(value)
            stack.append(len(self.tag) - 1)
            links += tag == "a"
            articles += tag in ("article", "main")
        while stack:
            self._close(stack)

    def _close(self, stack: list[int]) -> str:
        element = stack.pop()
        self.end[element] = len(self.pieces)
        if self.tag[element] not in INLINE:
            self.pieces.append(None)
        return self.tag[element]

    def leave_out(self) -> None:
        """Take surroundings out of the page, once it is known which labelled elements enclose the article."""
        if any(self.labelled):
            self._judge_labels()
        for i, out in enumerate(self.left_out):
            if out and not self.left_out[self.parent[i]]:
                self.pieces[self.begin[i]:self.end[i]] = [" " if self.tag[i] in INLINE else None] * (self.end[i] - self.begin[i])

    def _judge_labels(self) -> None:
        n = len(self.tag)
        chars, link_chars, holds = self.chars[:], self.link_chars[:], [tag in ("article", "main") for tag in self.tag]
        inside = [False] * n
        for i in range(1, n):
            inside[i] = self.labelled[i] or inside[self.parent[i]]
        elsewhere = any(holds[i] and not inside[i] and not self.left_out[i] for i in range(n))
        for i in range(n - 1, 0, -1):
            if not self.left_out[i]:
                chars[self.parent[i]] += chars[i]
                link_chars[self.parent[i]] += link_chars[i]
                holds[self.parent[i]] |= holds[i]
        around, at = set(), _densest(self, _densities(self))
        while at:
            around.add(at)
            at = self.parent[at]
        for i in range(1, n):
            large = i in around or 2 * chars[i] >= chars[0]
            article = holds[i] and (large or not elsewhere) or large and not elsewhere and not any(holds) and 2 * link_chars[i] < chars[i]
            self.left_out[i] = self.left_out[i] or self.left_out[self.parent[i]] or self.labelled[i] and not article


def _densities(page: Page) -> list[float]:
    """Characters per tag of every element, times the logarithm of how little of it is links."""
    n = len(page.tag)
    chars, link_chars = page.chars[:], page.link_chars[:]
    tags, link_tags = [0] * n, [int(tag == "a") for tag in page.tag]
    for i in range(n - 1, 0, -1):
        up = page.parent[i]
        if page.left_out[i]:
            chars[i] = 0
            continue
        chars[up] += chars[i]
        link_chars[up] += link_chars[i]
        tags[up] += tags[i] + 1
        link_tags[up] += link_tags[i]
    overall = link_chars[0] / max(chars[0], 1)
    found = []
    for c, lc, t, lt in zip(chars, link_chars, tags, link_tags, strict=True):
        base = math.log(c / max(c - lc, 1) * lc + overall * c + math.e)
        share = c / max(lc, 1) * max(t, 1) / max(lt, 1)
        found.append(c / max(t, 1) * math.log(max(share, 1)) / math.log(base + 1) if c else 0.0)
    return found


def _densest(page: Page, density: list[float]) -> int:
    """The element whose children have the largest sum of densities."""
    sums = [0.0] * len(density)
    for i in range(1, len(density)):
        sums[page.parent[i]] += density[i]
    return max(range(len(sums)), key=sums.__getitem__)


def _article_spans(page: Page) -> list[tuple[int, int]]:
    density = _densities(page)
    best = _densest(page, density)
    path = [best]
    while path[-1]:
        path.append(page.parent[path[-1]])
    threshold = min(density[i] for i in path if page.tag[i] not in ("#root", "html")) if len(path) > 1 else 0.0
    spans, covered = [], 0
    inside = set(path)
    for i in range(len(density)):
        if page.left_out[i] or page.begin[i] < covered or i in inside and i != best:
            continue
        heads = page.tag[i] in ("h1", "h2") and page.parent[i] in inside
        if i == best or heads or density[i] >= threshold and page.tag[i] not in INLINE:
            spans.append((page.begin[i], page.end[i]))
            covered = page.end[i]
    return spans


def extract_main_text(html: str | None) -> str:
    page = Page(html or "")
    page.leave_out()
    blocks = []
    for begin, end in _article_spans(page):
        block: list[str] = []
        for piece in [*page.pieces[begin:end], None]:
            if piece is not None:
                block.append(piece)
            elif block:
                if line := " ".join("".join(block).split()):
                    blocks.append(line)
                block = []
    return "\n".join(blocks)


@F.arrow_udf(StringType())
def main_text(html: pa.Array) -> pa.Array:
    """The article of each page; see the module's description."""
    return pa.array([extract_main_text(page) for page in html.to_pylist()], pa.string())


def extract_pages(pages: DataFrame) -> DataFrame:
    """``pages`` with ``html`` replaced by ``text``; an input column named ``text`` gives way."""
    pages = w.in_small_batches(pages)
    return pages.select(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in ("html", "text")], main_text("html").alias("text"))


def page_text_job(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page and its length."""
    return extract_pages(read_table(spark, root, "pages").select("page_id", "url", "html")).withColumn("n_chars", F.length("text").cast("bigint"))
