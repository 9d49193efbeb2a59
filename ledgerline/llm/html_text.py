"""Extract the main text of web pages by what the pages of a host have in common.

Every page names the lowest container that holds nearly all of its running text,
with the heading above it. The pages of a host vote with these on generalised
paths (the last few tags with their classes, digits removed), and each page is
then read again at the path that won, so a page with little text of its own is
read as its neighbours are.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.tables import read_table

#: Levels of a generalised path.
PATH_LEVELS = 3
#: Share of a page's running text that its main container holds at least.
NEARLY_ALL = 0.9
#: Parts that the pages of one host are dealt into, so a large host takes many tasks.
HOST_PARTS = 32

_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|textarea|title|xmp)\b[^>]*>.*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)((?:[^>"']++|"[^"]*+"|'[^']*+')*+|[^>]*+)>|<[!?/][^>]*+(?:>|\Z)|<[a-zA-Z][^<>]*\Z""",
    re.S | re.I,
)
_CLASS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_SPACE = re.compile(r"\s+")
#: Elements that begin and end a block of text.
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
#: Elements that can hold a whole article; others hold a paragraph, a list or a table.
CONTAINERS = frozenset("article center div main section td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that never hold an article's text.
LEFT_OUT = frozenset("aside button dialog footer form head iframe menu nav noscript object select svg template video audio".split())
#: Words in a class, id or role that mark what surrounds an article.
SURROUNDINGS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer menu modal "
    "nav navbar navigation newsletter notice notices pagination popup promo promoted related replies search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar widget".split()
)
#: Words among them that also name parts of articles. What they mark is left out only if most of its text is links.
DOUBTFUL = frozenset("related search social".split())
#: An element that closes an open one of the same group, within the nearest list or table.
_SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th")}
_LISTS = frozenset(("ul", "ol", "dl", "table"))


class Element(NamedTuple):
    """An open or closed container; ``parent`` is its place in the page's list."""

    tag: str
    parent: int
    path: str
    outside: bool
    doubtful: bool = False


class Block(NamedTuple):
    """A run of text between block tags, within the element at ``place``."""

    place: int
    text: str
    link_chars: int


def _label(tag: str, classes: set[str]) -> str:
    return ".".join([tag, *sorted(re.sub(r"\d+", "", c) for c in classes)])


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Containers and blocks of text of one page, in page order; broken markup is read as far as it goes."""
    elements, blocks = [Element("", -1, "", False)], []
    stack, text, links, link = [0], [], 0, False

    def flush() -> None:
        nonlocal links
        found = _SPACE.sub(" ", unescape("".join(text))).strip()
        if found:
            blocks.append(Block(stack[-1], found, links))
        text.clear()
        links = 0

    def close(upto: int) -> None:
        flush()
        del stack[upto:]

    def add(part: str) -> None:
        nonlocal links
        if part:
            text.append(part)
            links += len(part) * link

    at = 0
    for m in _TOKEN.finditer(html):
        add(html[at : m.start()])
        at = m.end()
        if m[3] is None:
            continue
        tag, ends = m[3].lower(), bool(m[2])
        if tag == "a":
            link = not ends
        elif tag == "br":
            text.append(" ")
        if tag not in BLOCKS and tag not in LEFT_OUT:
            continue
        if ends:
            for i in range(len(stack) - 1, 0, -1):
                if elements[stack[i]].tag == tag:
                    close(i)
                    break
            else:
                flush()
            continue
        flush()
        link = False
        if tag in BLOCKS and elements[stack[-1]].tag == "p":
            stack.pop()
        for i in range(len(stack) - 1, 0, -1):
            if tag not in _SIBLINGS or elements[stack[i]].tag in _LISTS:
                break
            if elements[stack[i]].tag in _SIBLINGS[tag]:
                del stack[i:]
                break
        if tag == "hr":
            continue
        named = {c for found in _CLASS.findall(m[4] or "") for c in "".join(found).lower().split()}
        parent = elements[stack[-1]]
        # Pages may leave out the tags html and body, so they are in no path.
        above = parent.path.split("/")[1 - PATH_LEVELS :] if parent.path else []
        path = parent.path if tag in ("html", "body") else "/".join([*above, _label(tag, named)])
        marks = {w for c in named for w in re.split(r"[-_]+", c)} & SURROUNDINGS if tag not in ("html", "body", "main", "article") else set()
        outside = (
            parent.outside or tag in LEFT_OUT or tag == "header" and not re.search(r"\b(article|main)\b", parent.path) or bool(marks - DOUBTFUL)
        )
        elements.append(Element(tag, stack[-1], path, outside, bool(marks)))
        stack.append(len(elements) - 1)
    add(html[at:])
    flush()
    return _settled(elements, blocks), blocks


def _settled(elements: list[Element], blocks: list[Block]) -> list[Element]:
    """Decide on doubtful elements by the share of link text below them."""
    if not any(e.doubtful and not e.outside for e in elements):
        return elements
    chars, links = [0] * len(elements), [0] * len(elements)
    for block in blocks:
        chars[block.place] += len(block.text)
        links[block.place] += block.link_chars
    for i in range(len(elements) - 1, 0, -1):
        chars[elements[i].parent] += chars[i]
        links[elements[i].parent] += links[i]
    out: list[Element] = []
    for i, e in enumerate(elements):
        outside = e.outside or e.parent >= 0 and out[e.parent].outside or e.doubtful and 2 * links[i] > chars[i]
        out.append(e._replace(outside=outside))
    return out


def main_path(elements: list[Element], blocks: list[Block]) -> str | None:
    """Path of the lowest container that holds nearly all of the page's running text, less what is link text.

    A container within an article stands for the whole article, and one below
    the page's main heading for what holds both, so that headings and leads in
    containers of their own belong to it. None if the page has no such text.
    """
    weights, headings = [0] * len(elements), []
    for block in blocks:
        holder, weight = elements[block.place], len(block.text) - 2 * block.link_chars
        if weight > 0 and not holder.outside:
            weights[block.place] += weight
            if holder.tag in HEADINGS:
                headings.append((holder.tag, block.place))
    for i in range(len(elements) - 1, 0, -1):
        weights[elements[i].parent] += weights[i]
    if not weights[0]:
        return None

    def upwards(place: int) -> list[int]:
        found = [place]
        while found[-1]:
            found.append(elements[found[-1]].parent)
        return found

    # Containers with more than half of the text lie within each other, the lowest last.
    best = max(i for i, e in enumerate(elements) if weights[i] >= NEARLY_ALL * weights[0] and (not i or e.tag in CONTAINERS))
    if headings and min(headings)[1] < best:
        beside = set(upwards(min(headings)[1]))
        best = next(i for i in upwards(best) if i in beside)
    return elements[next((i for i in upwards(best) if elements[i].tag == "article"), best)].path


def text_at(elements: list[Element], blocks: list[Block], path: str | None) -> str:
    """Text below the containers at ``path``, an empty line between blocks; without
    such a container, below the page's own best one."""
    if not any(e.path == path and not e.outside for e in elements):
        path = main_path(elements, blocks)
    inside = []
    for element in elements:
        inside.append(not element.outside and (element.path == path or element.parent >= 0 and inside[element.parent]))
    return "\n\n".join(b.text for b in blocks if inside[b.place])


def _vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        votes: dict[tuple[str, str], int] = {}
        for host, html in zip(batch.column("host").to_pylist(), batch.column("html").to_pylist(), strict=True):
            path = main_path(*parse(html or ""))
            if path is not None:
                votes[host, path] = votes.get((host, path), 0) + 1
        yield pa.record_batch(
            [pa.array([k[0] for k in votes], pa.string()), pa.array([k[1] for k in votes], pa.string()), pa.array(votes.values(), pa.int64())],
            ["host", "path", "votes"],
        )


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [text_at(*parse(h or ""), p) for h, p in zip(batch.column("html").to_pylist(), batch.column("path").to_pylist(), strict=True)]
        yield pa.record_batch([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], ["page_id", "url", "text"])


def main_text(pages: DataFrame) -> DataFrame:
    """Extract the article of every page.

    ``pages`` has page_id, url and html; other columns are ignored. Returns a
    row per row, repeated ones too: page_id, url, text (empty if there is none)
    and n_chars. Pages with a null or odd url vote as one host; a null html is
    empty. An empty table gives an empty result.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("url").cast("string"), F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    read = pages.select("page_id", "url", F.col("html").cast("string").alias("html"), host.alias("host"))
    votes = read.select("host", "html").mapInArrow(_vote, "host string, path string, votes bigint")
    winners = (
        votes.groupBy("host", "path").agg(F.sum("votes").alias("votes"))
        .groupBy("host").agg(F.max_by("path", F.struct("votes", "path")).alias("path"))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(HOST_PARTS - 1))))
    )
    dealt = read.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(HOST_PARTS)).cast("int"))
    types = read.schema
    out = dealt.join(winners, ["host", "part"], "left").select("page_id", "url", "html", "path").mapInArrow(
        _extract, f"page_id {types['page_id'].dataType.simpleString()}, url {types['url'].dataType.simpleString()}, text string"
    )
    return out.withColumn("n_chars", F.length("text").cast("long"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the article of every page of the pages table."""
    return main_text(read_table(spark, folder, "pages", "page_id", "url", "html"))
