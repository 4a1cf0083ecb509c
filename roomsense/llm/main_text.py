"""The main text of web pages, found by tag-path ratios.

Text nodes of one kind, such as the paragraphs of an article or the entries of a menu, share
the path of tags that leads to them from the root.  Per path, the text length and the number
of punctuation marks are divided by the number of nodes: running text has long nodes with
many marks, menus and notices have short ones with few.  Both ratios are smoothed with those
of the enclosing element, multiplied, and held against the page's best path.  What the
elements themselves declare to be no content, such as menus, forms and scripts, never counts.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A path is content if its score is at least this share of the page's best score.
LEAST_SHARE = 0.05
#: How much of a path's ratio comes from the element around it.
SMOOTHING = 0.5

# Elements whose content is text only, up to their end tag, and is never shown.
RAW = {"script", "style", "noscript", "template", "iframe", "noembed", "noframes", "xmp", "title", "textarea"}
# Elements that hold no part of an article.
ASIDE = {"head", "nav", "footer", "aside", "form", "button", "select", "dialog", "menu", "svg", "canvas", "object"} | RAW
# Roles, and words in classes and ids, that mark the same.
ASIDE_ROLES = {"navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert", "alertdialog", "menu", "menubar", "form"}
ASIDE_WORDS = re.compile(
    r"(?:^|(?<!\bhas)(?<!\bwith)(?<!\bno)[^a-z])(?:ads?|adverts?|advertisements?|advertising|banners?|breadcrumbs?|comments?|consent|cookies?|disqus|footer"
    r"|gdpr|menus?|modal|nav|navbar|navigation|newsletter|notices?|pagination|popup|promos?|promoted|related|replies"
    r"|share|sharing|sidebars?|social|sponsor(?:ed|s)?|subscribe|teasers?|toolbar|widgets?)(?![a-z])"
)
# Elements inside a line of text; all others start a new block.
INLINE = set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small"
    " span strike strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# What a start tag ends: elements of the same kind that were left open.
CLOSED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"},
    "option": {"option"}, "tbody": {"tr", "td", "th", "thead", "tbody"}, "tfoot": {"tr", "td", "th", "tbody"},
}
# These stay open when an element inside them is closed implicitly.
SCOPES = {"table", "ul", "ol", "dl", "td", "th", "div", "article", "section", "main", "body", "html", "blockquote"}

_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|<[/a-zA-Z][^<>]*\Z", re.S)
_ATTRIBUTE = re.compile(r"([^\s=/\"'<>]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?")
_CAMEL = re.compile(r"(?<=[a-z])(?=[A-Z])")
_MARKS = re.compile(r"[.,;:!?¡¿…،。，、！？；：]")


@dataclass
class Element:
    """An open element: its tag, its path's name, and whether it is inside an article or holds no content."""

    tag: str
    path: str
    inside: bool = False
    aside: bool = False


@dataclass
class Block:
    """A run of text between block boundaries."""

    path: str
    around: tuple[str, ...]
    inside: bool
    parts: list[str] = field(default_factory=list)


def declared_aside(tag: str, attributes: str, inside: bool) -> bool:
    """Whether an element declares that it holds no part of the article.  The header of an
    article itself, with its title, is a part."""
    if tag in ASIDE or (tag == "header" and not inside):
        return True
    if not attributes or tag in ("html", "body", "main", "article"):
        return False
    for name, *values in _ATTRIBUTE.findall(attributes):
        value, name = "".join(values), name.lower()
        if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in ASIDE_ROLES):
            return True
        if name in ("class", "id") and ASIDE_WORDS.search(_CAMEL.sub("-", value).lower()):
            return True
    return False


def text_blocks(html: str) -> list[Block]:
    """The blocks of text in ``html``, in page order, without those declared aside.

    Tags that were not closed end with the element around them; text outside a tag at the
    end of a page that was cut off counts, half a tag does not."""
    stack = [Element("", "")]
    blocks: list[Block] = []
    current: Block | None = None
    place = 0
    while place < len(html):
        found = _MARKUP.search(html, place)
        text = html[place : found.start() if found else len(html)]
        top = stack[-1]
        if text and not top.aside:
            if current is None and not text.isspace():
                holders = [e for e in stack if e.tag not in INLINE]
                around = tuple(e.path for e in holders[1:-1] if e.tag not in ("html", "body"))[-2:]
                current = Block(holders[-1].path, around, top.inside)
                blocks.append(current)
            if current is not None:
                current.parts.append(text)
        if not found:
            break
        place = found.end()
        closing, tag, attributes = found.group(1), (found.group(2) or "").lower(), found.group(3) or ""
        if not tag:
            continue
        if tag not in INLINE:
            current = None
        elif tag == "br" and current is not None:
            current.parts.append(" ")
        if closing:
            _close(stack, {tag}, set())
        elif tag in RAW:
            end = re.compile(rf"</{tag}[\s/>]", re.I).search(html, place)
            place = end.start() if end else len(html)
            stack.append(Element(tag, "", aside=True))
        elif tag not in VOID and not attributes.endswith("/"):
            if tag not in INLINE:
                _close(stack, {"p"}, SCOPES)
                _close(stack, CLOSED_BY.get(tag, set()), {"table", "ul", "ol", "dl"} - CLOSED_BY.get(tag, set()))
            top = stack[-1]
            aside = top.aside or declared_aside(tag, attributes, top.inside)
            inside = top.inside or tag in ("article", "main")
            stack.append(Element(tag, top.path if tag in INLINE else f"{top.path}/{tag}", inside, aside))
    return blocks


def _close(stack: list[Element], tags: set[str], scopes: set[str]) -> None:
    """Closes the innermost open element of ``tags``, with all in it, unless it lies outside
    an element of ``scopes``."""
    for k in range(len(stack) - 1, 0, -1):
        if stack[k].tag in tags:
            del stack[k:]
            return
        if stack[k].tag in scopes:
            return


def content_paths(texts: list[tuple[Block, str]]) -> set[str]:
    """The paths of content nodes among blocks and their clean texts."""
    length: dict[str, int] = defaultdict(int)
    marks: dict[str, int] = defaultdict(int)
    nodes: dict[str, int] = defaultdict(int)
    around: dict[str, tuple[str, ...]] = {}
    for block, text in texts:
        size, found = len(text), len(_MARKS.findall(text))
        around[block.path] = block.around
        for path in {block.path, *(f"{a}//" for a in block.around)}:
            length[path] += size
            marks[path] += found
            nodes[path] += 1

    def smoothed(path: str, total: dict[str, int]) -> float:
        own = total[path] / nodes[path]
        holders = [total[f"{a}//"] / nodes[f"{a}//"] for a in around[path]]
        return (1 - SMOOTHING) * own + SMOOTHING * max([own, *holders])

    scores = {path: smoothed(path, length) * (1 + smoothed(path, marks)) for path in around}
    best = max(scores.values(), default=0)
    return {path for path, score in scores.items() if score >= LEAST_SHARE * best}


def main_text(html: str | None) -> str:
    """The main text of a page, one block on a line; empty if it has none.

    Where the page marks an article, only text in it counts."""
    cleaned = [(block, " ".join(unescape("".join(block.parts)).split())) for block in text_blocks(html or "")]
    texts = [(block, text) for block, text in cleaned if text]
    if any(block.inside for block, _ in texts):
        texts = [(block, text) for block, text in texts if block.inside]
    content = content_paths(texts)
    return "\n".join(text for block, text in texts if block.path in content)


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` with the column ``html`` replaced by ``text``: each page's main text.

    Null and empty pages have an empty text; repeated rows are kept.  ``pages`` may have any
    other columns, but a column ``text`` of its own is replaced."""
    others = [c for c in pages.columns if c not in (html, "text")]
    rows = pages.select(*others, F.col(html).alias("text"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(page) for page in batch.column("text").to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], texts], names=batch.schema.names)

    return rows.mapInArrow(extract, rows.schema)


def main_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every row of ``pages``, with its length in characters."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.char_length("text").cast("long"))
