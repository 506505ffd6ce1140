"""Main text of web pages, without what a site repeats around it.

Page furniture is found in two ways. Elements that say what they are (navigation,
footers, forms, adverts, comments and so on) are left out, but a class or id does not
discard an element that holds the article or most of the text. Every other block
element that is not plain article text is hashed with all it contains; Spark
counts on how many different pages of its host each hash occurs, and elements that recur
across several of them are site template and go too. Paragraphs and headings within the
article are never judged by repetition, so an article that a site shows twice keeps its text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser
from itertools import accumulate

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.session import ship_package, stored
from pricelens.sources.tables import read_table

#: A hash is site template from so many different pages of a host on.
TEMPLATE_PAGES = 5

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
TEXT = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre table thead tbody tfoot tr td th figure figcaption caption".split())
FURNITURE = frozenset(
    "head title script style noscript template nav header footer aside form button select textarea fieldset iframe object "
    "svg canvas menu dialog audio video".split()
)
ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
#: Words in an element's class or id that mark it as furniture.
NAMED = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:ads?|adverts?|advertisements?|advertising|sponsor(?:ed)?|promo(?:tion)?|banner|nav(?:bar|igation)?|menu|"
    r"breadcrumbs?|header|masthead|footer|sidebar|aside|widget|cookies?|consent|gdpr|notice|alert|popup|modal|overlay|"
    r"comments?|disqus|replies|respond|share|sharing|social|related|recommended|newsletter|subscribe|signup|login|search|pagination|pager)"
    r"(?=$|[\s_-])",
    re.I,
)


class Element:
    """An open or closed element: its place among its ancestors and the text pieces it spans."""

    __slots__ = ("article", "attributes", "end", "furniture", "headline", "named", "parent", "start", "tag")

    def __init__(self, tag: str, attributes: str, parent: Element | None, furniture: bool, named: bool, start: int):
        self.tag, self.attributes, self.parent, self.furniture, self.named = tag, attributes, parent, furniture, named
        self.start, self.end, self.headline = start, -1, False
        self.article = parent is not None and (parent.article or parent.tag in ("article", "main"))


class Page(HTMLParser):
    """Reads a page into text pieces and the elements around them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.pieces: list[str] = []
        self.owners: list[Element | None] = []
        self.open: list[Element] = []
        self.elements: list[Element] = []
        self.feed(html)
        self.close()
        self.leave(0)

    def add(self, text: str) -> None:
        self.pieces.append(text)
        self.owners.append(self.open[-1] if self.open else None)

    def leave(self, depth: int) -> None:
        for element in self.open[depth:]:
            element.end = len(self.pieces)
        del self.open[depth:]

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.add(" ")
        if tag in VOID:
            return
        if tag in ("article", "main", "body"):  # furniture that was never closed ends here
            self.leave(next((i for i, e in enumerate(self.open) if e.tag in FURNITURE and e.tag != "aside"), len(self.open)))
        if tag == "p" and self.open and self.open[-1].tag == "p":
            self.leave(len(self.open) - 1)
        values = dict(attrs)
        name = f"{values.get('class') or ''} {values.get('id') or ''}".strip()
        furniture = tag in FURNITURE or values.get("role") in ROLES or "hidden" in values
        named = bool(name and tag not in ("html", "body", "main") and NAMED.search(name))
        element = Element(tag, name, self.open[-1] if self.open else None, furniture, named, len(self.pieces))
        if tag == "h1":
            for e in self.open:
                e.headline = True
        self.open.append(element)
        self.elements.append(element)

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in VOID and tag in ("svg", "path"):
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i].tag == tag:
                self.leave(i)
                break
        if tag not in INLINE:
            self.add(" ")

    def handle_data(self, data: str) -> None:
        self.add(data)


def tidy(text: str) -> str:
    """White space runs as one space, none at the ends."""
    return " ".join(text.split())


def hash_of(element: Element, page: Page) -> int:
    """A hash of an element with all it contains."""
    text = tidy("".join(page.pieces[element.start : element.end]))
    return xxhash.xxh64_intdigest(f"{element.tag}|{element.attributes}|{text}") - (1 << 63)


def left_out(page: Page) -> dict[int, bool]:
    """Which elements are furniture or within it.

    The name of an element does not count if its text is four times what would be left
    without it, or if an article in it is longer than that.
    """

    def within(marked: Callable[[Element], bool]) -> tuple[dict[int, bool], list[int]]:
        gone: dict[int, bool] = {}
        for e in page.elements:  # parents come before children
            gone[id(e)] = marked(e) or (e.parent is not None and gone[id(e.parent)])
        sizes = (0 if o and gone[id(o)] else len(p.strip()) for p, o in zip(page.pieces, page.owners, strict=True))
        return gone, list(accumulate(sizes, initial=0))

    plain = lambda e: e.furniture and not (e.tag == "header" and e.article and e.headline)
    held = lambda e, sizes: sizes[e.end] - sizes[e.start]
    named = [e for e in page.elements if e.named]
    gone, whole = within(plain)
    if not named:
        return gone
    articles = [e for e in page.elements if e.tag in ("article", "main") and not gone[id(e)]]
    kept: set[int] = set()
    while True:
        gone, left = within(lambda e: plain(e) or (e.named and id(e) not in kept))
        for e in named:
            if id(e) in kept or (e.parent and gone[id(e.parent)]) or 4 * left[-1] >= held(e, whole) and left[-1] >= max((held(a, whole) for a in articles if e.start <= a.start and a.end <= e.end), default=0):
                continue
            if held(e, whole):
                kept.add(id(e))
                break
        else:
            return gone


def read_page(html: str) -> tuple[list[tuple[str, list[int]]], list[int]]:
    """The main text in segments, each with the hashes of the elements around it that
    may be template, and the hashes of all such elements of the page."""
    page = Page(html)
    gone = left_out(page)
    mains = [e for e in page.elements if e.tag in ("article", "main") and not gone[id(e)]]
    covered, end = [not mains] * len(page.pieces), 0
    for e in mains:  # in order of their starts
        covered[max(e.start, end) : max(e.end, end)] = [True] * (max(e.end, end) - max(e.start, end))
        end = max(end, e.end)
    judged: dict[int, int] = {}
    for e in page.elements:
        plain = e.tag in TEXT and not e.attributes and mains and e.end > e.start and covered[e.start] and covered[e.end - 1]
        if e.end > e.start and e.tag not in INLINE and e.tag not in ("html", "body", "head", "main", "article") and not plain:
            if not (e.parent and gone[id(e.parent)]):  # what is gone anyway is hashed once, as a whole
                judged[id(e)] = hash_of(e, page)
    segments: list[tuple[list[str], list[int]]] = []
    around: dict[int, list[int]] = {}
    for e in page.elements:
        above = around[id(e.parent)] if e.parent else []
        around[id(e)] = [*above, judged[id(e)]] if id(e) in judged and not gone[id(e)] else above
    for piece, owner, main in zip(page.pieces, page.owners, covered, strict=True):
        if not main or (owner is not None and gone[id(owner)]):
            continue
        hashes = around[id(owner)] if owner else []
        if not segments or segments[-1][1] != hashes:
            segments.append(([], hashes))
        segments[-1][0].append(piece)
    texts = [(tidy("".join(pieces)), hashes) for pieces, hashes in segments]
    return [(t, h) for t, h in texts if t], sorted(set(judged.values()))


def main_text(pages: DataFrame, template_pages: int = TEMPLATE_PAGES) -> DataFrame:
    """(page_id, url, text) for every row of ``pages`` (page_id, url, html).

    Null, empty and text-free pages have an empty text. Pages without a host in
    their url form one site. Other columns are not looked at.
    """
    ship_package(pages.sparkSession)
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//([^/?#]*)", 1))
    source = pages.select("page_id", "url", host.alias("host"), F.coalesce("html", F.lit("")).alias("html"))

    @F.pandas_udf("array<bigint>")
    def parts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([read_page(h)[1] for h in html], dtype=object)

    @F.pandas_udf("array<struct<text:string,around:array<bigint>>>")
    def segments(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for html in batches:
            yield pd.Series([[{"text": t, "around": a} for t, a in read_page(h)[0]] for h in html], dtype=object)

    # Copies of a page count once.
    found = stored(source.select("page_id", "host", F.xxhash64("html").alias("copy"), parts("html").alias("parts")))
    templates = (
        found.select("host", "copy", F.explode("parts").alias("part")).distinct()
        .groupBy("host", "part").agg(F.count("*").alias("pages"))
        .where(F.col("pages") >= template_pages)
        .select("host", "part")
    )
    of_page = (
        found.select("page_id", "host", F.explode("parts").alias("part")).join(stored(templates), ["host", "part"])
        .groupBy("page_id").agg(F.collect_set("part").alias("template"))
    )
    read = source.select("page_id", "url", segments("html").alias("segments"))
    doubtful = F.exists("segments", lambda s: F.size(s["around"]) > 0)
    text = lambda kept: F.concat_ws(" ", F.transform(kept, lambda s: s["text"]))
    clear = read.where(~doubtful).select("page_id", "url", text(F.col("segments")).alias("text"))
    no_template = F.coalesce("template", F.array().cast("array<bigint>"))
    judged = (
        read.where(doubtful).join(of_page, "page_id", "left")
        .withColumn("template", no_template)
        .select("page_id", "url", text(F.filter("segments", lambda s: ~F.arrays_overlap(s["around"], F.col("template")))).alias("text"))
    )
    return clear.unionByName(judged)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    return main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
