"""The main text of web pages, without what a site repeats on its pages.

Each element subtree is hashed. Spark counts, for every host, beside how many different running
texts a subtree occurs. A block that recurs beside different texts is the site's template and is
deleted, inside articles too. A copied article recurs as well, but has the same text beside each of
its parts, so it stays, and copies of a page count as one. Single paragraphs, headings and list
items of a marked article are never template: articles may share a sentence. What names itself as
a menu, footer, advert, comment and so on is deleted wherever it stands, and so is everything
outside the article where a page marks one.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskpulse.session import shared_dir

#: A subtree belongs to the template if it stands beside this many different texts of a host.
LEAST_TEXTS = 5
#: A block is running text in these elements, and anywhere but in headings if it ends a sentence.
_PARAGRAPHS, _HEADINGS = {"p", "blockquote", "pre"}, {"h1", "h2", "h3", "h4", "h5", "h6"}
_SENTENCE_END = re.compile(r"[.!?\u2026\u3002](?:\s|$)")

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']++|"[^"]*"|'[^']*'|["'])*+)>|<[!?/][^>]*>""", re.S)
_NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
#: Elements that are text of an article, not blocks put into it.
_PROSE = _INLINE | _PARAGRAPHS | _HEADINGS | {"li", "dt", "dd", "thead", "tbody", "tfoot", "tr", "td", "th", "caption", "figcaption"}
#: Elements that are never part of an article.
_ASIDE = {"nav", "footer", "aside", "form", "head", "template", "noscript", "svg", "button", "select", "dialog", "menu", "object", "canvas"}
#: The same for names in an element's class, id or role: one of these words, alone or with words for a place or shape.
_ASIDE_WORDS = set("""ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments contentinfo cookie cookies
    consent disqus footer menu modal nav navbar navigation newsletter notice notices popup promo promotion related respond share sharing
    sidebar signup social sponsor sponsored subscribe widget complementary""".split())
_HEADER_WORDS = {"header", "masthead", "topbar"}
_PLACE_WORDS = set("""site main page post posts entry top bottom left right primary secondary global list area box container wrapper inner section
    block bar links buttons article articles story stories reader readers user users thread slot unit zone form wrap holder item items""".split())
#: What readers wrote about an article, even if it is marked as an article of its own.
_REPLY_WORDS = {"comment", "comments", "disqus", "respond"}
#: An element of the first kind ends an open one of the second, unless one of the third lies between.
_CLOSES = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "option": ({"option"}, {"select"}),
           "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}


@dataclass
class Element:
    tag: str
    begin: int
    parent: Element | None
    words: set[str]
    link: bool
    content: xxhash.xxh64
    end: int = 0
    digest: int = 0
    aside: bool = False
    article: bool = False
    inside: bool = False
    reply: bool = False
    holds_article: bool = False


def _name_words(attributes: str) -> set[str]:
    """Words of those names in class, id and role that say what the whole element is."""
    found: set[str] = set()
    for name in " ".join("".join(m) for m in _NAMED.findall(attributes)).split():
        words = set(re.split(r"[-_]+", _CAMEL.sub("-", name).lower())) - {""}
        if words <= _ASIDE_WORDS | _HEADER_WORDS | _PLACE_WORDS:
            found |= words - _PLACE_WORDS
    return found


def _covered(length: int, elements: Iterable[Element]) -> np.ndarray:
    """Which of a page's pieces lie in one of the elements."""
    change = np.zeros(length + 1, np.int64)
    for element in elements:
        change[element.begin] += 1
        change[element.end] -= 1
    return np.cumsum(change)[:length] > 0


def _classify(pieces: list[str | None], elements: list[Element]) -> None:
    """Find articles and what is none; ``elements`` are in the order in which they begin.

    A name does not make an aside of an element that holds all paragraphs of the page.
    """
    paragraphs = np.array([bool(p and p.strip()) for p in pieces], bool)
    paragraphs &= _covered(len(pieces), (e for e in elements if e.tag in _PARAGRAPHS))
    paragraphs &= ~_covered(len(pieces), (e for e in elements if e.link or e.tag in _ASIDE - {"form"}))
    before = np.append(0, np.cumsum(paragraphs))
    for element in elements:
        outer = element.parent
        whole = before[-1] > 0 and before[element.end] - before[element.begin] == before[-1]
        marked = element.tag in ("article", "main")
        element.inside = outer is not None and (outer.inside or outer.article)
        reply = bool(element.words & _REPLY_WORDS) and not (marked and whole)
        element.reply = reply or outer is not None and outer.reply
        named = not marked and not (whole and not element.inside) and bool(
            element.words & (_ASIDE_WORDS if element.inside else _ASIDE_WORDS | _HEADER_WORDS))
        element.aside = element.tag not in ("html", "body") and (
            element.tag in _ASIDE or reply or named or element.tag == "header" and not element.inside)
        if marked and not element.reply:
            element.article = True
            while outer and not outer.holds_article:
                outer.holds_article = True
                outer = outer.parent


def parse(source: str) -> tuple[list[str | None], list[Element]]:
    """The texts of a page, with None at borders of blocks, and its elements as ranges of them."""
    pieces: list[str | None] = []
    elements: list[Element] = []
    stack: list[Element] = []
    open_tags: Counter[str] = Counter()

    def add(text: str) -> None:
        pieces.append(text)
        if stack:
            stack[-1].content.update(text.encode("utf-8", "replace"))

    def close(at: int) -> None:
        element = stack.pop(at)
        open_tags[element.tag] -= 1
        element.end = len(pieces)
        element.digest = element.content.intdigest() >> 1
        if at:
            stack[at - 1].content.update(element.content.digest())
        if element.tag not in _INLINE:
            pieces.append(None)

    def close_open(tags: set[str], limits: set[str]) -> None:
        if not any(open_tags[tag] for tag in tags):
            return
        for i in range(len(stack) - 1, -1, -1):
            if stack[i].tag in limits:
                return
            if stack[i].tag in tags:
                while len(stack) > i:
                    close(len(stack) - 1)
                return

    at = 0
    while token := _TOKEN.search(source, at):
        begin, text_from, at = token.start(), at, token.end()
        if begin > text_from:
            add(source[text_from:begin])
        ending, tag, attributes = token.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if ending:
            if tag in _INLINE:
                if open_tags[tag]:
                    close(next(i for i in range(len(stack) - 1, -1, -1) if stack[i].tag == tag))
            else:
                close_open({tag}, set())
            continue
        if tag in _RAW:
            end = re.compile(rf"</{tag}[^>]*>", re.I).search(source, at)
            at = end.end() if end else len(source)
            continue
        if tag not in _INLINE:
            close_open({"p"}, {"article", "main", "section", "div", "td", "th", "li", "table", "button", "blockquote"})
            if tag in _CLOSES:
                close_open(*_CLOSES[tag])
            pieces.append(None)
        elif tag == "br":
            pieces.append(" ")
        if tag in _VOID:
            continue
        words = _name_words(attributes) if "=" in attributes else set()
        content = xxhash.xxh64(token.group().encode("utf-8", "replace"))
        element = Element(tag, len(pieces), stack[-1] if stack else None, words, tag == "a" and "href" in attributes.lower(), content)
        elements.append(element)
        stack.append(element)
        open_tags[tag] += 1
    if at < len(source):
        add(source[at:])
    while stack:
        close(len(stack) - 1)
    _classify(pieces, elements)
    return pieces, elements


def _candidates(elements: list[Element]) -> list[Element]:
    """Subtrees that a template may explain: neither the article's frame nor single pieces of its
    text, nor words marked up within a sentence."""
    return [e for e in elements if e.end > e.begin and not e.aside and not e.article and not e.holds_article
            and e.tag not in _INLINE | {"html", "body"} and not (e.inside and e.tag in _PROSE)]


def _marked_text(pieces: list[str | None], elements: list[Element]) -> np.ndarray:
    """Which pieces stay by the page's own marks."""
    keep = np.ones(len(pieces), bool)
    for tag in ("article", "main"):
        found = [e for e in elements if e.article and e.tag == tag]
        if found:
            keep = _covered(len(pieces), found)
            break
    return keep & ~_covered(len(pieces), (e for e in elements if e.aside and not e.holds_article))


def recurring_parts(source: str) -> list[tuple[int, int]]:
    """Digests of the subtrees whose text stays unless they are template, each with a digest of
    the running text beside it."""
    pieces, elements = parse(source)
    keep = _marked_text(pieces, elements)
    kept = np.append(0, np.cumsum(keep)).tolist()
    candidates = [e for e in _candidates(elements) if kept[e.end] > kept[e.begin]]
    if not candidates:
        return []
    paragraphs = _covered(len(pieces), (e for e in elements if e.tag in _PARAGRAPHS))
    headings = _covered(len(pieces), (e for e in elements if e.tag in _HEADINGS))
    marks, shown = np.zeros(len(pieces) + 1, np.uint64), np.zeros(len(pieces) + 1, np.int64)
    for first, text in _blocks(pieces, keep):
        shown[first + 1] = 1
        if not headings[first] and (paragraphs[first] or _SENTENCE_END.search(text)):
            marks[first + 1] = xxhash.xxh64_intdigest(text.encode("utf-8", "replace"))
    marks, shown = np.cumsum(marks), np.cumsum(shown)  # sums of digests wrap around
    beside = marks[-1] - (marks[[e.end for e in candidates]] - marks[[e.begin for e in candidates]])
    return sorted({(e.digest, int(b) >> 1) for e, b in zip(candidates, beside, strict=True) if shown[e.end] > shown[e.begin]})


def main_text(source: str, template: set[int]) -> str:
    """The blocks of a page's article, one to a line."""
    pieces, elements = parse(source)
    keep = _marked_text(pieces, elements)
    if template:
        keep &= ~_covered(len(pieces), (e for e in _candidates(elements) if e.digest in template))
    return "\n".join(text for _, text in _blocks(pieces, keep))


def _blocks(pieces: list[str | None], keep: np.ndarray) -> Iterator[tuple[int, str]]:
    """The texts of blocks that are not empty, each with the number of its first piece that is kept."""
    parts: list[str] = []
    first = 0
    for i, (piece, kept) in enumerate(zip([*pieces, None], [*keep.tolist(), True], strict=True)):
        if piece is None:
            if text := " ".join(html.unescape("".join(parts)).split()):
                yield first, text
            parts = []
        elif kept:
            first = first if parts else i
            parts.append(piece)


def _parts(source: Column) -> Column:
    def found(pages: pa.Array) -> pa.Array:
        rows = [[{"digest": d, "beside": b} for d, b in recurring_parts(p or "")] for p in pages.to_pylist()]
        return pa.array(rows, pa.list_(pa.struct([("digest", pa.int64()), ("beside", pa.int64())])))

    return F.arrow_udf(found, "array<struct<digest: long, beside: long>>")(source)


def extract(source: Column, template: Column) -> Column:
    def texts(pages: pa.Array, templates: pa.Array) -> pa.Array:
        return pa.array([main_text(p or "", set(t or ())) for p, t in zip(pages.to_pylist(), templates.to_pylist(), strict=True)], pa.string())

    return F.arrow_udf(texts, "string")(source, template)


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every row of ``pages`` (``page_id``, ``url``, ``html``), and its length.

    Null or empty html gives an empty text. Pages whose url names no host have no template.
    Character references are decoded, white space in a block becomes one space, and blocks are
    joined by line ends. Other columns are ignored. Subtrees are looked up by host and digest, so
    neither a host's pages nor its template have to fit one task.
    """
    host = F.nullif(F.lower(F.regexp_extract("url", r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit(""))
    pages = pages.select("page_id", "url", "html", host.alias("host"))
    pages = pages.withColumn("page", F.md5(F.concat(F.coalesce("host", F.lit("")), F.lit(" "), F.coalesce("html", F.lit("")))))
    sites = pages.where("host is not null and html <> ''")
    parts = sites.select("page", "host", F.explode(_parts(F.col("html"))).alias("part"))
    parts = parts.select("page", F.xxhash64("host", "part.digest").alias("subtree"), "part.digest", "part.beside")
    shared_dir(pages.sparkSession)
    parts = parts.checkpoint()  # read twice below; made by parsing every page
    template = parts.groupBy("subtree").agg(F.count_distinct("beside").alias("texts")).where(F.col("texts") >= LEAST_TEXTS).select("subtree")
    known = parts.join(template, "subtree").groupBy("page").agg(F.collect_set("digest").alias("template"))
    found = pages.join(known, "page", "left").select("page_id", "url", extract(F.col("html"), F.col("template")).alias("text"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def extract_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of the pages table."""
    return extract_articles(spark.read.parquet(f"{sf_dir}/pages.parquet"))
