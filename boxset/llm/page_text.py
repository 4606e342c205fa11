"""Main text of web pages by the distribution of text over their lines.

A page is stripped to lines, one per block element. The text lengths of a
sliding window of lines rise steeply where the article begins (the surge) and
fall where it ends (the dive). The stretch between the two is then widened to
the article that holds it, or else to the element around its long lines and
the text beside them, so that short headings and closing lines are not lost.
Page furniture inside is left out.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boxset.session import read_table

SPACE = re.compile(r"[\x20\x09-\x0D]+")
#: Elements that start a new line.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split())
#: Block elements that hold other blocks; the others end where the next block begins.
HOLDERS = BLOCKS - frozenset("address caption dd dt h1 h2 h3 h4 h5 h6 hr legend li p pre".split())
#: Elements that never hold text of the article.
FURNITURE = frozenset("aside button canvas dialog form head iframe menu nav noscript object option "
                      "script select style svg template textarea title".split())
SHORT = BLOCKS - HOLDERS
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Words in an element's class, id or role that mark page furniture, unless they say what it has.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?<!\bwithout[_-])(?:ad|ads|advert|adverts|advertisement|alert|banner|breadcrumbs?|byline-bar"
    r"|comments?|commentlist|complementary|consent|contentinfo|cookies?|disqus|footer|gdpr"
    r"|header|login|masthead|menu|modal|nav|navbar|navigation|newsletter|notice|pager|pagination"
    r"|popup|promo|promoted|related|replies|respond|search|share|sharing|sidebar|social|sponsor"
    r"|sponsored|subscribe|toolbar|widget)(?:$|[\s_-])", re.I)
#: The head of an article, not of the page.
ARTICLE_HEAD = re.compile(r"(?:^|[\s_-])(?:article|content|entry|post|story)[_-]header(?:$|[\s_-])", re.I)
HIDDEN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
#: Elements that are the article or surround it, whatever their names say.
CONTENT = frozenset("html body main article".split())


@dataclass
class _Line:
    text: str
    linked: int
    holder: int
    mark: int


@dataclass
class _Open:
    tag: str
    number: int
    furniture: bool = False
    in_article: bool = False
    holder: int = 0
    mark: int = 0


class _Lines(HTMLParser):
    """Splits a page into lines, each with the innermost block that holds it.

    Elements are numbered in page order, so those inside an element follow it up
    to its ``end``. An element that looks like furniture may still turn out to hold
    the article, so its lines are kept under its number as their mark."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.stack: list[_Open] = []
        self.page = _Open("", 0)
        self.end, self.holder_above, self.mark_above = [0], [0], [0]
        self.articles: set[int] = set()
        self.wrappers: set[int] = {0}
        self.parts: list[str] = []
        self.linked = 0
        self.link_depth: int | None = None

    def parse_marked_section(self, i, report=1):
        try:
            return super().parse_marked_section(i, report)
        except AssertionError:  # no known kind of section: browsers take it as a comment
            return self.parse_bogus_comment(i)

    def end_line(self) -> None:
        text = SPACE.sub(" ", "".join(self.parts)).strip(" ")
        if text:
            top = self.stack[-1] if self.stack else self.page
            self.lines.append(_Line(text, self.linked, top.holder, top.mark))
        self.parts, self.linked = [], 0

    def close_from(self, depth: int) -> None:
        """Close all open elements from a depth on, and a link that was opened in them."""
        for x in self.stack[depth:]:
            self.end[x.number] = len(self.end) - 1
        del self.stack[depth:]
        if self.link_depth is not None and self.link_depth > depth:
            self.link_depth = None

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.parts.append(" ")
        if tag in BLOCKS:
            self.end_line()
            while self.stack and self.stack[-1].tag in SHORT:
                self.close_from(len(self.stack) - 1)  # an open paragraph ends here
        if tag in VOID:
            return
        if tag == "a":
            self.link_depth = len(self.stack)
        if tag in BLOCKS or tag in FURNITURE or tag in ("span", "section"):
            self.open_element(tag, dict(attrs))

    def open_element(self, tag: str, attrs: dict) -> None:
        above, number = self.stack[-1] if self.stack else self.page, len(self.end)
        names = " ".join(attrs.get(k) or "" for k in ("class", "id", "role"))
        head = bool(ARTICLE_HEAD.search(names))
        named = bool(names.strip() and not head and FURNITURE_NAMES.search(names))
        new = _Open(tag, number, above.furniture, above.in_article or tag == "article", above.holder, above.mark)
        if tag in ("article", "main"):
            self.articles.add(number)
            mark = above.mark
            while mark not in self.wrappers and (tag == "main" or not named):  # a comment can be an article, too
                self.wrappers.add(mark)
                mark = self.mark_above[mark]
        elif tag not in CONTENT:
            looks = named or tag in ("footer", "form") or (tag == "header" and not above.in_article and not head)
            new.furniture |= (tag in FURNITURE - {"form"} or "hidden" in attrs
                              or bool(HIDDEN.search(attrs.get("style") or ""))
                              or (looks and tag not in HOLDERS))
            if looks:
                new.mark = number
        if tag in HOLDERS:
            new.holder = number
        self.end.append(number)
        self.holder_above.append(above.holder)
        self.mark_above.append(above.mark)
        self.stack.append(new)

    def text_lines(self) -> list[_Line]:
        """All lines outside of furniture."""
        if not self.articles:  # a name says little about an element that holds most of the page
            held = self.summed(((x.mark, len(x.text) - x.linked) for x in self.lines), self.mark_above)
            self.wrappers |= {k for k, n in enumerate(held) if 4 * n > 3 * held[0]}
        kept = [True]
        for number, above in enumerate(self.mark_above[1:], 1):
            kept.append(kept[above] and (number in self.wrappers))
        return [x for x in self.lines if kept[x.mark]]

    @staticmethod
    def summed(amounts, above: list[int]) -> list[int]:
        """Per element what it and all elements inside hold; the first is the whole page."""
        total = [0] * len(above)
        for number, n in amounts:
            total[number] += n
        for number in range(len(above) - 1, 0, -1):
            total[above[number]] += total[number]
        return total

    def handle_endtag(self, tag):
        if tag == "a":
            self.link_depth = None
        if tag in BLOCKS:
            self.end_line()
        for i in range(len(self.stack) - 1, -1, -1):
            if self.stack[i].tag == tag:
                self.close_from(i)
                break
            if self.stack[i].tag in HOLDERS and tag not in HOLDERS:
                break  # a stray end tag closes nothing outside its holder

    def handle_data(self, data):
        if not (self.stack and self.stack[-1].furniture):
            self.parts.append(data)
            if self.link_depth is not None:
                self.linked += len(data)

    def finish(self) -> None:
        self.close()
        self.end_line()
        self.close_from(0)


def _main_stretch(lengths: list[int], window: int) -> tuple[int, int]:
    """First and last line between the surge and the dive around the densest window."""
    n = len(lengths)
    sums = [sum(lengths[i : i + window]) for i in range(n)]
    peak = max(range(n), key=sums.__getitem__)
    floor = sums[peak] / 8
    first = last = peak
    while first > 0 and sums[first - 1] > floor:
        first -= 1
    while last + 1 < n and sums[last + 1] > floor:
        last += 1
    while first < last and lengths[first] == 0:
        first += 1
    return first, last


def main_text(html: str | None, window: int = 3) -> str:
    """The article of one page; empty if it has none."""
    parser = _Lines()
    parser.feed(html or "")
    parser.finish()
    lines = parser.text_lines()
    if not lines:
        return ""
    prose = [len(x.text) if 2 * x.linked < len(x.text) else 0 for x in lines]
    first, last = _main_stretch(prose, window)
    inner = _whole_element(parser, lines, prose, first, last, window)
    inside = [x for x in lines if inner <= x.holder <= parser.end[inner]] if inner else lines
    menus = set() if inner in parser.articles else _menus(inside)
    return "\n".join(x.text for x in inside if x.holder not in menus)


def _whole_element(parser: _Lines, lines: list[_Line], prose: list[int], first: int, last: int,
                   window: int) -> int:
    """The element that holds the whole text of which the stretch is a part; 0 for the page."""
    stretch = range(first, last + 1)
    weight = parser.summed(((lines[i].holder, prose[i]) for i in stretch), parser.holder_above)
    most = [k for k, n in enumerate(weight) if k and n and 10 * n >= 9 * weight[0]]
    if around := [k for k in most if k in parser.articles]:
        return max(around)
    # lines at the edges of the stretch may belong to the page; long ones do not
    floor = max(sum(prose[i : i + window]) for i in stretch) / 8
    long = [lines[i].holder for i in stretch if prose[i] > floor] or [0]
    shared = [k for k in most if k <= min(long) and max(long) <= parser.end[k]]
    if not shared:
        return 0
    # text that stands beside the element, in no element of its own, belongs to it
    beside = {x.holder for x, n in zip(lines, prose, strict=True) if n}
    return next((k for k in shared if k in beside), max(shared))


def _menus(lines: list[_Line]) -> set[int]:
    """Elements with three or more lines that are nearly all link text."""
    total: dict[int, list[int]] = {}
    for x in lines:
        t = total.setdefault(x.holder, [0, 0, 0])
        t[0] += len(x.text)
        t[1] += x.linked
        t[2] += 1
    return {holder for holder, (n, linked, count) in total.items() if count >= 3 and 10 * linked >= 9 * n}


def extract_text(pages: DataFrame, html: str = "html", window: int = 3) -> DataFrame:
    """Add the main text of every page.

    Returns ``doc`` (the input row) and ``main_text``. Null or empty HTML and
    pages without text give an empty string. Repeated rows give equal texts.
    """
    columns = [F.col(f"`{c}`") for c in pages.columns]
    texts = F.pandas_udf(lambda s: pd.Series([main_text(x, window) for x in s], dtype=object),
                         "string")
    return pages.select(F.struct(*columns).alias("doc"), texts(F.col(f"`{html}`")).alias("main_text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every crawled page."""
    pages = extract_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("doc.page_id", "doc.url", F.col("main_text").alias("text"),
                        F.length("main_text").cast("long").alias("n_chars"))
