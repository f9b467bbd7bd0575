"""The main text of web pages, without the parts that the pages of a site have in common.

Each page is parsed into a tree. Elements that say what they are (menus, footers, forms, adverts and
the like, by tag, class, id or role) are left out. Site templates also use plain elements, so the
subtrees of every page are hashed and counted per host, and those found on most pages of a host are
deleted. No more than two pages' worth of subtrees can each be on half of a host's pages, so what a
page has to be compared with stays small.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinstream.llm import work
from coinstream.tasks import ship_module

MIN_PAGES = 10
MIN_SHARE = 0.5

ship_module(__name__)

_LEFT_OUT = frozenset("head script style noscript template nav header footer aside form button select textarea iframe svg object dialog".split())
_NAMES_LEFT_OUT = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "disclaimer footer form header menu modal nav navbar navigation newsletter notice notices popup promo promoted related search "
    "share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Words that may stand beside these in a class or id, as in "site-footer"; others make it a name of its own.
_NAMES_BESIDE = frozenset(
    "area articles bar block bottom box buttons column container content global inner items left links list main outer page pages posts primary "
    "right secondary section site slot text top unit wrapper".split())
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var img wbr br".split())
#: An element of the first kind ends when one of the others begins inside it.
_ENDED_BY = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "option": {"option"}}


def _left_out(tag: str, attrs: list[tuple[str, str | None]]) -> bool:
    """Whether an element says by its tag, or by a whole class, id or role, that it is no part of an article."""
    if tag in _LEFT_OUT:
        return True
    if not attrs or tag in ("html", "body", "main"):
        return False
    names = [set(re.split(r"[-_]+", name)) for key, value in attrs if key in ("class", "id", "role") for name in (value or "").lower().split()]
    return any(name & _NAMES_LEFT_OUT and name <= _NAMES_LEFT_OUT | _NAMES_BESIDE for name in names)


class _Element:
    __slots__ = ("tag", "out", "parts", "print")

    def __init__(self, tag: str, out: bool) -> None:
        self.tag, self.out, self.parts, self.print = tag, out, [], 0


class _Tree(HTMLParser):
    """Builds the element tree; ``parts`` of an element are texts and elements in page order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = _Element("", False)
        self.open = [self.root]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        top = self.open[-1].tag
        if tag in _ENDED_BY.get(top, ()):
            self.open.pop()
        elif tag not in _INLINE and any(e.tag == "p" for e in self.open):
            self.handle_endtag("p")
        element = _Element(tag, _left_out(tag, attrs))
        self.open[-1].parts.append(element)
        if tag not in _VOID:
            self.open.append(element)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at].tag == tag:
                del self.open[at:]
                return

    def handle_data(self, data: str) -> None:
        self.open[-1].parts.append(data)


def _content(html: str) -> list[_Element]:
    """The elements that hold the page's content: its articles, else its main part, else all of it."""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    found: dict[str, list[_Element]] = {"article": [], "main": []}
    waiting = [tree.root]
    while waiting:
        element = waiting.pop()
        if element.tag in found and not element.out:
            found[element.tag].append(element)
        if not element.out and element.tag != "article":
            waiting += [part for part in reversed(element.parts) if isinstance(part, _Element)]
    return found["article"] or found["main"][:1] or [tree.root]


def _walk(element: _Element, enter: Callable[[_Element], bool], text: Callable[[str], None], leave: Callable[[_Element], None]) -> None:
    """Visit an element's parts in page order without recursion, as pages can be nested deeply."""
    waiting: list[tuple[_Element, Iterator]] = [(element, iter(element.parts))]
    while waiting:
        current, parts = waiting[-1]
        for part in parts:
            if isinstance(part, str):
                text(part)
            elif not part.out and enter(part):
                waiting.append((part, iter(part.parts)))
                break
        else:
            waiting.pop()
            leave(current)


def _hash_subtrees(element: _Element) -> Iterator[int]:
    """Give each block element below this one a hash of its tags and texts; yields the hashes."""
    prints: list[int] = []
    open_hashes = [xxhash.xxh3_64()]

    def enter(part: _Element) -> bool:
        open_hashes.append(xxhash.xxh3_64(part.tag))
        return True

    def leave(part: _Element) -> None:
        value = open_hashes.pop().intdigest()
        part.print = value - (1 << 63)
        if open_hashes:
            open_hashes[-1].update(value.to_bytes(8))
            if part.tag not in _INLINE:
                prints.append(part.print)

    _walk(element, enter, lambda t: open_hashes[-1].update(" ".join(t.split())), leave)
    return iter(prints)


def _text(element: _Element, templates: set[int]) -> Iterator[str]:
    """The texts of the blocks below an element, without templates and with single spaces."""
    blocks, current = [], []

    def end() -> None:
        if block := " ".join("".join(current).split()):
            blocks.append(block)
        current.clear()

    def enter(part: _Element) -> bool:
        if part.tag == "br":
            current.append(" ")
        elif part.tag not in _INLINE:
            end()
            return part.print not in templates
        return True

    _walk(element, enter, current.append, lambda part: None if part.tag in _INLINE else end())
    return iter(blocks)


def _subtrees(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents, prints = [], []
        for html in batch.column("html").to_pylist():
            elements = _content(html or "")
            prints.append(list({p for e in elements for p in _hash_subtrees(e)}))
            contents.append(xxhash.xxh3_64(repr([e.print for e in elements])).intdigest() - (1 << 63))
        yield pa.RecordBatch.from_arrays(
            [batch.column("host"), pa.array(contents, pa.int64()), pa.array(prints, pa.list_(pa.int64()))], names=["host", "content", "subtrees"])


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for html, templates in zip(batch.column("html"), batch.column("templates")):
            elements, found = _content(html.as_py() or ""), set(templates.as_py() or ())
            if found:
                for element in elements:
                    _hash_subtrees(element)
            texts.append("\n".join(block for e in elements for block in _text(e, found)))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def site_templates(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Per host the hashes of the subtrees that are on at least this many, and this share, of its pages.

    Pages of equal content count as one, else an article copied often enough would pass for a template.
    """
    parsed = pages.select(host(F.col("url")).alias("host"), "html").mapInArrow(
        _subtrees, "host string, content long, subtrees array<long>").dropDuplicates(["host", "content"])
    # A null stands for the page itself, so one count gives both the pages and the subtrees of a host.
    counts = work.stored(parsed.select("host", F.explode(F.array_append("subtrees", F.lit(None).cast("long"))).alias("subtree"))
                         .groupBy("host", "subtree").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages))
    sizes = counts.where("subtree is null").select("host", F.col("n").alias("pages"))
    return (counts.where("subtree is not null").join(sizes, "host").where(F.col("n") >= min_share * F.col("pages"))
            .groupBy("host").agg(F.collect_list("subtree").alias("templates")))


def extract(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """Per page page_id, url and text: one line for each block of its main text, in page order.

    A page without content, or with null html, has an empty text; pages without a url are taken as
    one host. Repeated rows give a row each. Only page_id, url and html are read.
    """
    templates = work.stored(site_templates(pages, min_pages, min_share))
    joined = pages.select("page_id", "url", "html", host(F.col("url")).alias("host")).join(templates, "host", "left")
    return joined.select("page_id", "url", "html", "templates").mapInArrow(_extract, "page_id long, url string, text string")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return extract(work.read(spark, root, "pages")).withColumn("n_chars", F.length("text").cast("long"))
