"""Extract the main text of web pages, without what a site repeats on its pages.

Every element's subtree is hashed in two ways: by its content, and by its place, which is
the tags and names from the top of the page down to it.  Spark counts on how many pages of
its host each hash occurs, and what recurs on most of them belongs to the site's template.
Subtrees with recurring content are deleted wherever they stand.  A recurring place alone
shows menus and notices whose words differ from page to page; it only counts for small parts
beside the main text.  Pages with the same text count once, so an article with many copies is
no template.

The main text is what the page marks as its article.  Where several elements are marked, those
inside comments, sidebars or lists of related pages give way to the others.  Without such a mark
it is the innermost element that holds most of the page's text.  Structure decides first: the
name of an element around the main text never matters, and within it only names that clearly say
"advert" or "comments" do.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.llm.frames import broadcast_if_small, spare_name
from salesmart.sources.tables import checkpoint_root

# Elements without text for readers.
_SILENT = set("head title script style noscript template iframe svg canvas object button select textarea dialog".split())
# Elements beside a page's own text.
_BESIDE = set("nav header footer aside form menu".split())
_BESIDE_ROLES = set("navigation banner contentinfo complementary search form dialog alert alertdialog".split())
# Words in a class or id that mark an element as something else than the article.
_BESIDE_NAMES = set("""ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner cookie
cookies consent gdpr notice notices newsletter subscribe sidebar menu nav navbar navigation breadcrumb breadcrumbs
header footer masthead comment comments reply replies disqus social share sharing related teaser popup modal""".split())
# Those that mean the same within an article.
_CLEAR_NAMES = _BESIDE_NAMES - set("banner notice notices header masthead menu promotion".split())
# Words that name a part of a page without saying what it is about.
_PART_NAMES = _BESIDE_NAMES | set("""area bar block body bottom box buttons container form global icons item left links list
page posts primary right secondary section site slot thread top widget wrap wrapper""".split())
# Elements within a line of text; all others begin and end a block.
_INLINE = set("""a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q rp rt ruby s
samp small span strike strong sub sup time tt u var wbr""".split())
# Blocks of running text, which a recurring place says nothing about.
_TEXT_BLOCKS = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th figure figcaption".split())
_VOID = set("area base br col embed hr img input link meta param source track wbr".split())
_CLOSED_BY_NEXT = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                   "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_PARAGRAPH_ENDS = set("""address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr
main nav ol p pre section table ul""".split())
_CUT_TAG = re.compile(r"<[a-zA-Z/!][^<>]*\Z")
_NAME = re.compile("[a-z0-9]+")


class _Element:
    """An element with its texts and child elements in page order."""

    __slots__ = ("tag", "parent", "names", "beside", "place", "parts", "content", "size", "titled")

    def __init__(self, tag: str, parent: _Element | None, names: str = "", role: str = ""):
        self.tag, self.parent, self.names = tag, parent, names
        # How many elements from the top down to this one are beside the page's own text, by what they say.
        self.beside = (parent.beside if parent else 0) + (tag not in ("html", "body", "main") and (
            tag in _BESIDE or role in _BESIDE_ROLES or _named(names, False)))
        self.place = _hash(f"{parent.place if parent else ''} {tag} {names}")
        self.parts: list[str | _Element] = []
        self.content: int | None = None
        self.size = 0
        self.titled = tag == "h1"


@lru_cache(1 << 14)
def _named(names: str, clearly: bool) -> bool:
    """Whether a class or id says that an element is beside the main text; "has-sidebar" or "related-work" don't."""
    marks = _CLEAR_NAMES if clearly else _BESIDE_NAMES
    return any(not marks.isdisjoint(words) and _PART_NAMES.issuperset(words) for words in map(_NAME.findall, names.split()))


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text.encode()) >> 1


class _Page(HTMLParser):
    """The elements of a page that hold text for readers."""

    def __init__(self, html: str | None):
        super().__init__(convert_charrefs=True)
        self.top = self.at = _Element("", None)
        self.elements = [self.top]
        self.silent: list[str] = []
        self.feed(_CUT_TAG.sub("", html or ""))
        self.close()

    def handle_starttag(self, tag, attrs):
        if self.silent:
            if tag not in _VOID:
                self.silent.append(tag)
            return
        if tag in _PARAGRAPH_ENDS and self.at.tag == "p" or self.at.tag in _CLOSED_BY_NEXT.get(tag, ()):
            self.at = self.at.parent
        if tag in _VOID:
            if tag not in _INLINE:
                self.at.parts.append(" ")
            return
        named = dict(attrs) if attrs else {}
        if tag in _SILENT or "hidden" in named:
            self.silent.append(tag)
            return
        names = f"{named.get('class') or ''} {named.get('id') or ''}".strip().lower() if named else ""
        element = _Element(tag, self.at, names, (named.get("role") or "").lower())
        self.at.parts.append(element)
        self.elements.append(element)
        self.at = element

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if self.silent:
            if tag in self.silent:
                while self.silent.pop() != tag:
                    pass
            return
        element = self.at
        while element and element.tag != tag:
            element = element.parent
        if element and element.parent:
            self.at = element.parent

    def handle_data(self, data):
        if not self.silent:
            self.at.parts.append(data)

    def measure(self, recurring: frozenset[int]) -> None:
        """Hash and measure every subtree from the innermost outwards, and empty those with recurring content."""
        for element in reversed(self.elements):
            content = []
            for part in element.parts:
                if isinstance(part, str):
                    if words := " ".join(part.split()):
                        element.size += len(words)
                        content.append(_hash(words))
                elif part.size:
                    element.size += part.size
                    element.titled |= part.titled
                    content += part.content if part.tag in _INLINE else [part.content]
            if element.tag in _INLINE:
                element.content = content  # part of a sentence, never a template of its own
            elif content:
                element.content = _hash(f"{element.tag} {content}")
                if element.content in recurring and element.tag not in ("article", "main"):
                    element.parts, element.size = [], 0

    def main_elements(self, recurring: frozenset[int]) -> tuple[list[_Element], set[int]]:
        """The elements to read, where what lies beside the main text is emptied, and the ids of those around it."""
        marked = [e for e in self.elements if e.tag in ("article", "main") and e.size]
        if marked:
            least = min(e.beside for e in marked)
            chosen = {id(e) for e in marked if e.beside == least}
            return [e for e in marked if id(e) in chosen and not _within(e, chosen)], chosen
        element, places, around = self.top, Counter(e.place for e in self.elements if e.size), set()
        while True:
            around.add(id(element))
            inner = [part for part in element.parts if isinstance(part, _Element) and part.size]
            most = max(inner, key=lambda e: e.size, default=None)
            if most and (most.tag in _TEXT_BLOCKS or most.tag in _INLINE or 5 * most.size <= 3 * element.size):
                most = None
            # The innermost element's own parts are its text, except where it is the whole page.
            if most or element.tag in ("", "html", "body"):
                for part in inner:
                    small = 4 * part.size <= element.size and places[part.place] == 1
                    if part is not most and (part.beside > element.beside or part.place in recurring and small and not (
                            part.titled or part.tag in _TEXT_BLOCKS or part.tag in _INLINE)):
                        part.parts = []
            if not most:
                return [self.top], around
            element = most

    def text(self, recurring: frozenset[int] = frozenset()) -> str:
        """The main text with white space made single spaces."""
        self.measure(recurring)
        pieces: list[str] = []
        ahead: list[str | _Element]
        ahead, around = self.main_elements(recurring)
        ahead.reverse()
        while ahead:
            part = ahead.pop()
            if isinstance(part, str):
                pieces.append(part)
            elif part.tag in _INLINE:
                ahead += part.parts[::-1]
            else:
                pieces.append(" ")
                if id(part) in around or not _clutter(part):
                    ahead.append(" ")
                    ahead += part.parts[::-1]
        return " ".join("".join(pieces).split())


def _within(element: _Element, chosen: set[int]) -> bool:
    while element := element.parent:
        if id(element) in chosen:
            return True
    return False


def _clutter(element: _Element) -> bool:
    """Whether a block inside the main text is clearly no part of it."""
    if element.tag in _BESIDE and element.tag != "header":
        return True
    return element.tag not in _TEXT_BLOCKS and _named(element.names, True)


def page_text(html: str | None, recurring: frozenset[int] = frozenset()) -> str:
    """Main text of one page with white space made single spaces; empty for a null page."""
    return _Page(html).text(recurring)


def text_blocks(html: str | None) -> tuple[int, list[int]]:
    """Hash of the text that ``page_text`` keeps, and hashes of its blocks' contents and places, each once."""
    page = _Page(html)
    text = page.text()
    blocks = [e for e in page.elements if e.size and e.parent and e.tag not in _INLINE and e.tag not in ("html", "body", "article", "main")]
    return _hash(text), sorted({e.content for e in blocks} | {e.place for e in blocks if e.tag not in _TEXT_BLOCKS})


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; null if it has none."""
    return F.nullif(F.regexp_extract(F.lower(url), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1), F.lit(""))


def site_templates(pages: DataFrame, min_pages: int = 10, min_share: float = 0.5, url: str = "url",
                   html: str = "html") -> DataFrame:
    """``(host, recurring)``: hashes of contents and places on at least ``min_pages`` pages and ``min_share`` of the host's.

    Pages of a host with the same text are one page here, however many copies there are.
    The share bounds the list: a host has at most ``1 / min_share`` times as many
    such subtrees as an average page has elements.
    """
    @F.arrow_udf("struct<content:long,subtrees:array<long>>")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([dict(zip(("content", "subtrees"), text_blocks(t))) for t in texts.to_pylist()],
                        pa.struct([("content", pa.int64()), ("subtrees", pa.list_(pa.int64()))]))

    # The whole page counts under hash -1, so that one aggregation finds both numbers.
    different = pages.select(host_of(F.col(url)).alias("host"), hashed(html).alias("page")).where(
        "host IS NOT NULL").groupBy("host", "page.content").agg(F.max("page.subtrees").alias("subtrees"))
    counted = different.select("host", F.explode(F.concat("subtrees", F.array(F.lit(-1).cast("long")))).alias("subtree"))
    counts = counted.groupBy("host", "subtree").agg(F.count(F.lit(1)).alias("pages")).where(
        F.col("pages") >= min_pages).checkpoint()
    sizes = counts.where("subtree = -1").select("host", F.col("pages").alias("all_pages"))
    return counts.where("subtree <> -1").join(sizes, "host").where(
        F.col("pages") >= min_share * F.col("all_pages")).groupBy("host").agg(F.collect_list("subtree").alias("recurring"))


def with_page_text(pages: DataFrame, min_pages: int = 10, min_share: float = 0.5, url: str = "url",
                   html: str = "html", column: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``column``, which replaces a column of that name.

    Null and empty pages have an empty text.  Pages without a host are read
    without looking for recurring parts.
    """
    checkpoint_root(pages.sparkSession)
    host, found, recurring = (spare_name(pages, name) for name in ("_host", "_found", "_recurring"))
    templates = site_templates(pages, min_pages, min_share, url, html).select(
        F.col("host").alias(found), F.col("recurring").alias(recurring)).checkpoint()

    @F.arrow_udf("string")
    def extracted(texts: pa.Array, known: pa.Array) -> pa.Array:
        return pa.array([page_text(t, frozenset(k or ())) for t, k in zip(texts.to_pylist(), known.to_pylist())], pa.string())

    joined = pages.withColumn(host, host_of(F.col(url))).join(
        broadcast_if_small(templates), F.col(host) == F.col(found), "left")
    return joined.select(*[F.col(f"`{c}`") for c in pages.columns if c.lower() != column.lower()],
                         extracted(html, recurring).alias(column))
