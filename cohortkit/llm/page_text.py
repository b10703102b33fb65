"""Main text of web pages: what is left when a site's template is taken away.

Subtrees of block elements are hashed on every page and counted for each host. Those that recur on a share of ``SHARE``
of a host's different pages, and on ``MIN_PAGES`` at least, are template (menus, notices, footers) and are deleted from its
pages. Subtrees inside an ``article`` or ``main`` element, and those around one, are never template, because articles quote
each other. Elements whose tag or class says that they are no text of the page (scripts, forms, adverts, comments) go on
every page; the class doesn't count for elements around an ``article`` or ``main``, which it describes as a layout. If
``article`` and ``main`` elements hold most of a page's text, what stands beside them goes as well.

The text keeps all else: references are decoded, white space within a block becomes one space, and blocks are joined by
line feeds. Null, empty and text-free pages have an empty text. Copies of a page count as one page, so they can't make
it template. Pages without a host are a host of their own.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import saved
from cohortkit.llm.text import annotate

SHARE, MIN_PAGES = 0.3, 3

MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|</(?![a-zA-Z])[^>]*>|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""", re.S)
NAMES = re.compile(r"""(?<![\w-])(?:class|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements whose content is no markup.
RAW = {"script", "style", "textarea", "title", "noscript", "iframe", "template", "svg", "xmp"}
EMPTY = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins",
          "kbd", "label", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u",
          "var", "wbr"}
#: Elements and words in class or role that mark what isn't the page's text; the second pair only outside articles. Inside
#: them, a class counts only if it is such a word as a whole.
NEVER_TEXT = {"head", "nav", "aside", "form", "button", "select", "dialog", "menu", "footer"} | RAW
NEVER_WORDS = {"ad", "ads", "advert", "adverts", "advertisement", "sponsored", "promo", "comment", "comments", "disqus", "menu",
               "nav", "navbar", "navigation", "sidebar", "cookie", "cookies", "consent", "notice", "popup", "newsletter",
               "subscribe", "share", "social", "related", "breadcrumb", "breadcrumbs", "pagination", "footer"}
FRAME, FRAME_WORDS = {"header"}, {"header", "banner", "masthead", "toolbar", "widget"}
CONTENT = {"article", "main"}
#: An open element of the first kind ends where one of the second begins.
ENDS = {"p": {"p", "div", "ul", "ol", "dl", "table", "h1", "h2", "h3", "h4", "h5", "h6", "section", "article", "aside", "nav",
              "header", "footer", "form", "pre", "blockquote", "hr", "main", "figure", "address", "li"},
        "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
        "th": {"td", "th", "tr"}}


class Element:
    __slots__ = ("tag", "start", "end", "parent", "unwanted", "named", "inside", "around")

    def __init__(self, tag: str, start: int, parent: Element | None, attributes: str):
        self.tag, self.start, self.end, self.parent = tag, start, -1, parent
        self.inside = tag in CONTENT or bool(parent and parent.inside)
        self.around = False
        apart = r"\s+" if self.inside else r"[^a-z]+"
        words = {w for m in NAMES.finditer(attributes) for w in re.split(apart, (m[1] or m[2] or m[3] or "").lower())} \
            if "=" in attributes and tag not in ("html", "body") else set()
        self.unwanted = tag in NEVER_TEXT or not self.inside and tag in FRAME
        self.named = not words.isdisjoint(NEVER_WORDS) or not self.inside and not words.isdisjoint(FRAME_WORDS)

    def may_be_template(self) -> bool:
        return not (self.inside or self.around or self.tag in ("html", "body", "head") or self.tag in RAW or self.tag in INLINE)


def parts_of(page: str) -> tuple[list[Element], list[tuple[Element, int, int, bool]]]:
    """The elements of a page, and its stretches of text: element, start, end, and whether a new block begins."""
    root = Element("", 0, None, "")
    at, here, elements, texts, new_block = 0, root, [], [], True
    last, is_open = page.rfind(">") + 1, Counter()  # no tag ends after the last bracket
    while found := MARKUP.search(page, at, last):
        if found.start() > at:
            texts.append((here, at, found.start(), new_block))
            new_block = False
        at, tag = found.end(), (found[2] or "").lower()
        if not tag:
            if page.startswith("<!--", found.start()) and not found[0].endswith("-->"):
                at = len(page)
                break
            continue
        new_block |= tag not in INLINE
        if found[1]:
            element = here if is_open[tag] else root
            while element is not root and element.tag != tag:
                element = element.parent
            while element is not root and here is not element.parent:
                is_open[here.tag] -= 1
                here.end, here = at if here is element else found.start(), here.parent
            continue
        while here.tag in ENDS and tag in ENDS[here.tag]:
            is_open[here.tag] -= 1
            here.end, here = found.start(), here.parent
        if tag == "br":
            texts.append((here, at, at, False))
        if tag in EMPTY or found[3].endswith("/"):
            continue
        element = Element(tag, found.start(), here, found[3])
        elements.append(element)
        if tag in RAW:
            close = re.compile(rf"</{tag}\s*>", re.I).search(page, at)
            at = element.end = close.end() if close else len(page)
            continue
        if tag in CONTENT:
            up = here
            while up is not None and not up.around:
                up.around, up = True, up.parent
        is_open[tag] += 1
        here = element
    if at < len(page):
        texts.append((here, at, len(page), new_block))
    while here is not root:
        here.end, here = len(page), here.parent
    return elements, texts


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def subtrees(page: str) -> Iterator[tuple[Element, int]]:
    """Elements that could be template, with the hash of their source."""
    for element in parts_of(page)[0]:
        if element.may_be_template():
            yield element, _hash(page[element.start:element.end])


def main_text(page: str, template: set[int]) -> str:
    """The text of a page without unwanted elements and those whose hash is in ``template``."""
    elements, texts = parts_of(page)
    for element in elements:  # parents come first
        element.unwanted |= element.parent.unwanted or element.named and not element.around or (
            bool(template) and element.may_be_template() and _hash(page[element.start:element.end]) in template)
    wanted = [(element.inside, end - start) for element, start, end, _ in texts if not element.unwanted]
    only_inside = 2 * sum(size for inside, size in wanted if inside) > sum(size for _, size in wanted)
    blocks = [[]]
    for element, start, end, new_block in texts:
        if new_block:
            blocks.append([])
        if not element.unwanted and (element.inside or not only_inside):
            blocks[-1].append(html.unescape(page[start:end]) if end > start else " ")
    lines = (" ".join("".join(block).split()) for block in blocks)
    return "\n".join(line for line in lines if line)


def host_of(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/@?#]*@)?([^/:?#]*)", 1))


def template_subtrees(pages: DataFrame, url: str = "url", page: str = "html", min_pages: int = MIN_PAGES, share: float = SHARE) -> DataFrame:
    """``host`` and ``template``, the hashes of subtrees that recur on its pages."""

    def listed(texts: pa.Array) -> list[pa.Array]:
        pages = [t or "" for t in texts.to_pylist()]
        return [pa.array([_hash(p) for p in pages]), pa.array([[None, *{h for _, h in subtrees(p)}] for p in pages], pa.list_(pa.int64()))]

    found = annotate(pages, page, [url], lambda: listed, "page bigint, subtrees array<bigint>")
    counts = saved(found.select(F.coalesce(host_of(F.col(f"kept.{url}")), F.lit("")).alias("host"), "page", F.explode("subtrees").alias("subtree"))
                   .groupBy("host", "subtree").agg(F.count_distinct("page").alias("n")).where(F.col("n") >= min_pages), "subtree-counts")
    hosts = counts.where("subtree IS NULL").select("host", F.col("n").alias("pages"))  # every page has the null subtree
    return (counts.where("subtree IS NOT NULL").join(hosts, "host").where(F.col("n") >= share * F.col("pages"))
            .groupBy("host").agg(F.collect_list("subtree").alias("template")))


def extract_text(pages: DataFrame, keep: list[str], url: str = "url", page: str = "html", min_pages: int = MIN_PAGES,
                 share: float = SHARE) -> DataFrame:
    """``kept`` (the columns ``keep``) and ``text``, the main text of each page."""
    template = saved(template_subtrees(pages, url, page, min_pages, share), "site-templates")
    rows = pages.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"), F.col(page).alias("page"),
                        F.coalesce(host_of(F.col(url)), F.lit("")).alias("host")).join(template, "host", "left")

    def extract(texts: pa.Array, template: pa.Array) -> list[pa.Array]:
        return [pa.array([main_text(t or "", set(h or ())) for t, h in zip(texts.to_pylist(), template.to_pylist())], pa.string())]

    return annotate(rows, "page", ["row"], lambda: extract, "text string", ("template",)).select(F.col("kept.row").alias("kept"), "text")
