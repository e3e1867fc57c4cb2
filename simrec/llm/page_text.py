"""Main text of web pages by differencing each page with its nearest neighbour.

Pages of one site share their template, so lines that a page has in common with the page next to it
are template, and what is left is its own text.  Within a host, pages are ordered by URL path; a page
is compared with the neighbour whose path agrees with its own for longer.  Their text lines are
aligned by longest common subsequence, and the shared ones are deleted.

Markup settles what differencing can't: an article that two neighbours share is still their text, so
the headings and paragraphs that a page marks as its article stay, and menus, forms, comments and the like
go even if they differ from page to page.  Differencing decides on all else, such as unnamed boxes inside
an article.

Pages are read twice: first for the hashes of their lines, which are all that differencing needs, and
then for the text, so that no text is stored or ranked.
"""

from __future__ import annotations

import html
import itertools
import re
from collections.abc import Iterator
from urllib.parse import urlsplit

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from simrec.operators.ordering import running_total

ARTICLE, OPEN, DROPPED = 0, 1, 2
#: While a page is read: dropped only for its name, and an article inside such an element.
NAMED, HELD = 3, 4
#: Text inside an article, but in a box of its own and not in a paragraph or heading.
BOXED = 5
RAW = {"script", "style", "noscript", "template", "textarea", "iframe", "title"}
DROPPED_TAGS = {"nav", "aside", "footer", "form", "head", "button", "select", "svg", "dialog"}
ARTICLE_TAGS = {"article", "main"}
#: Elements whose end is tracked, as what they hold may be kept or dropped together.
CONTAINERS = DROPPED_TAGS | ARTICLE_TAGS | {"header", "div", "section", "ul", "ol", "table", "figure"}
BLOCKS = CONTAINERS | {"p", "br", "hr", "li", "tr", "td", "th", "dl", "dt", "dd", "pre", "blockquote",
                       "figcaption", "body", "html", "h1", "h2", "h3", "h4", "h5", "h6", "address"}
#: Classes, ids and roles that mark an element as no part of the article.  Only whole names count, as
#: has-sidebar or with-nav describe a page's layout.
DROPPED_NAMES = {
    "ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
    "consent", "cookie", "cookies", "footer", "menu", "modal", "nav", "navbar", "navigation", "newsletter",
    "notice", "pagination", "popup", "promo", "related", "share", "sidebar", "social", "sponsor",
    "sponsored", "subscribe", "widget", "comment-list", "comments-area", "cookie-banner", "cookie-notice",
    "main-menu", "nav-menu", "related-articles", "related-posts", "share-buttons", "site-footer", "site-nav",
    "social-share",
}
#: Inside an article, a part of a name is enough, as in comment-body or ad_slot.
DROPPED_PARTS = DROPPED_NAMES | {"disqus"}
PROSE = {"p", "pre", "blockquote", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6"}
#: A quote opens a value only after an equals sign; any other one is a character of the tag.
_MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/<>]*+)"
                     r"((?:[^<>=]+|=\s*(?:\"[^\"]*\"|'[^']*')?)*+)>", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", re.I)
_KEYS = pa.schema([("page_id", pa.int64()), ("digest", pa.int64()), ("host", pa.string()), ("path", pa.string()),
                   ("lines", pa.list_(pa.int64()))])
_KEYS_DDL = "page_id long, digest long, host string, path string, lines array<long>"
_TEXTS = pa.schema([("page_id", pa.int64()), ("digest", pa.int64()), ("url", pa.string()), ("texts", pa.list_(pa.string())),
                    ("kinds", pa.list_(pa.int32()))])
_TEXTS_DDL = "page_id long, digest long, url string, texts array<string>, kinds array<int>"
#: Pages in URL order that one window holds.
RUN = 4096


def _named(attributes: str, inside: bool) -> bool:
    """Whether class, id or role say that an element, ``inside`` an article or not, is no part of it."""
    names = [name for value in _NAMES.findall(attributes) for name in value.strip("\"'").lower().split()]
    return any(name in DROPPED_NAMES or inside and not DROPPED_PARTS.isdisjoint(re.split("[-_]+", name))
               for name in names)


def page_lines(source: str) -> list[tuple[str, int]]:
    """The text blocks of a page in order, each with ARTICLE, BOXED, OPEN or DROPPED.

    An article inside an element that is dropped only for its name is open if the page has no other."""
    lines: list[tuple[str, int]] = []
    parts: list[str] = []
    stack: list[tuple[str, int]] = []
    at, kind = 0, OPEN
    block, unwanted = "", False

    def end_line() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            boxed = kind == ARTICLE and stack[-1][0] not in ARTICLE_TAGS and block not in PROSE
            lines.append((text, DROPPED if unwanted else BOXED if boxed else kind))
        parts.clear()

    while match := _MARKUP.search(source, at):
        parts.append(source[at:match.start()])
        at = match.end()
        closing, tag, attributes = match[1], (match[2] or "").lower(), match[3] or ""
        if tag in BLOCKS:
            end_line()
            if tag not in ("br", "hr"):
                block = "" if closing else tag
                unwanted = not closing and tag not in CONTAINERS and _named(attributes, kind in (ARTICLE, HELD))
        if tag in RAW and not closing:
            end = re.compile(rf"</{tag}\s*>", re.I).search(source, at)
            at = end.end() if end else len(source)
        elif tag in CONTAINERS and closing:
            if any(name == tag for name, _ in stack):
                while stack.pop()[0] != tag:
                    pass
            kind = stack[-1][1] if stack else OPEN
        elif tag in CONTAINERS and not attributes.endswith("/"):
            if tag in DROPPED_TAGS or tag == "header" and kind not in (ARTICLE, HELD):
                kind = DROPPED
            elif _named(attributes, kind in (ARTICLE, HELD)):
                kind = NAMED if kind in (OPEN, NAMED) else DROPPED
            elif tag in ARTICLE_TAGS:
                kind = {OPEN: ARTICLE, NAMED: HELD}.get(kind, kind)
            stack.append((tag, kind))
    parts.append(source[at:])
    end_line()
    held = DROPPED if any(k == ARTICLE for _, k in lines) else OPEN
    return [(text, {NAMED: DROPPED, HELD: held}.get(k, k)) for text, k in lines]


def shared_lines(own: list[int], other: list[int]) -> list[bool]:
    """Which lines of ``own`` are in a longest common subsequence with ``other``.

    One integer holds a row of the alignment, a bit for each line of ``other``."""
    first = 0
    while first < min(len(own), len(other)) and own[first] == other[first]:
        first += 1
    last = 0
    while last < min(len(own), len(other)) - first and own[-1 - last] == other[-1 - last]:
        last += 1
    middle, against = own[first:len(own) - last], other[first:len(other) - last]
    where: dict[int, int] = {}
    for j, line in enumerate(against):
        where[line] = where.get(line, 0) | 1 << j
    full = (1 << len(against)) - 1
    rows = [full]
    for line in middle:
        row, hits = rows[-1], where.get(line, 0)
        rows.append(((row + (row & hits)) | (row & ~hits)) & full)
    shared, j = [False] * len(middle), len(against)
    for i in range(len(middle), 0, -1):
        length = lambda row: j - (row & ((1 << j) - 1)).bit_count()
        if length(rows[i]) > length(rows[i - 1]):
            shared[i - 1] = True
            now = length(rows[i])
            while j - (rows[i] & ((1 << j) - 1)).bit_count() >= now:
                j -= 1
    return [True] * first + shared + [True] * last


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in itertools.batched(rows, 256):
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*some), schema)], schema=schema)


def _wanted_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int, str, list[tuple[str, int]]]]:
    for batch in batches:
        for page_id, digest, url, source in zip(*(c.to_pylist() for c in batch.columns)):
            yield page_id, digest, url, [line for line in page_lines(source or "") if line[1] != DROPPED]


def _line_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for page_id, digest, url, lines in _wanted_lines(batches):
            try:
                parts = urlsplit(url or "")
                host, path = (parts.hostname or "").lower(), parts.path
            except ValueError:
                host, path = "", url
            yield page_id, digest, host, path, [xxhash.xxh64_intdigest(t) - (1 << 63) for t, _ in lines]
    return _batches(rows(), _KEYS)


def _line_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches(((page_id, digest, url, [t for t, _ in lines], [k for _, k in lines])
                     for page_id, digest, url, lines in _wanted_lines(batches)), _TEXTS)


def _agreement(a: str, b: str) -> int:
    return next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


@F.pandas_udf(ArrayType(BooleanType()))
def _template(path: pd.Series, lines: pd.Series, before: pd.DataFrame, after: pd.DataFrame) -> pd.Series:
    """Which lines of a page its nearest neighbour on the host shares."""
    out = []
    for own_path, own, *sides in zip(path, lines, before["path"], before["lines"], after["path"], after["lines"]):
        near = [(_agreement(own_path, p), -i, x) for i, (p, x) in enumerate([sides[:2], sides[2:]]) if x is not None]
        other = max(near, key=lambda n: n[:2])[2] if near else []
        out.append(shared_lines(list(own), list(other)))
    return pd.Series(out)


def _template_lines(keys: DataFrame) -> DataFrame:
    """page_id, digest and which lines of the page its nearest neighbour shares.

    Runs of pages in URL order are windows, and the pages at their edges belong to both runs, so a host
    with most of the pages is spread over many tasks."""
    position = F.col("position")
    run = F.floor(position / RUN)
    runs = F.array_distinct(F.array(run, F.floor((position - 1) / RUN), F.floor((position + 1) / RUN)))
    order = Window.partitionBy("run").orderBy("position")
    page = F.struct("host", "path", "lines")
    near = lambda other: F.when(other["host"] == F.col("host"), F.struct(other["path"].alias("path"), other["lines"].alias("lines")))
    return (
        running_total(keys, ["host", "path", "page_id", "digest"], name="position")
        .withColumn("run", F.explode(runs))
        .withColumn("before", F.lag(page).over(order)).withColumn("after", F.lead(page).over(order))
        .where(F.col("run") == run)
        .select(F.col("page_id").alias("of_page"), F.col("digest").alias("of_digest"),
                _template("path", "lines", near(F.col("before")).alias("before"), near(F.col("after")).alias("after"))
                .alias("template"))
    )


def main_text(pages: DataFrame) -> DataFrame:
    """page_id, url, text and n_chars of every row of ``pages`` (page_id, url, html).

    Text blocks are joined by one space in page order; white space inside them becomes one space and
    character references are decoded.  Headings and paragraphs in an article or main element stay, and so
    do its boxes unless the nearest page by URL path has them too; if that page has all of the article, it
    is a copy, and they stay.  On pages without an article, lines that the nearest page doesn't share stay.
    A null or empty page has an empty text, and a page alone on its host keeps all its open lines.  A null
    URL is a host of its own.  Rows that repeat a page_id are treated as separate pages, but equal rows as
    one.  Other columns are ignored."""
    source = pages.select(F.col("page_id").cast("long").alias("page_id"), F.xxhash64("url", "html").alias("digest"),
                          "url", "html")
    keys = source.mapInArrow(_line_hashes, _KEYS_DDL).dropDuplicates(["page_id", "digest"])
    texts = source.mapInArrow(_line_texts, _TEXTS_DDL)
    inside = lambda k: k.isin(ARTICLE, BOXED)
    article = F.exists("kinds", inside)
    copied = F.forall(F.arrays_zip("kinds", "template"), lambda x: ~inside(x["kinds"]) | x["template"])
    wanted = lambda t, i: F.when(article, (F.get("kinds", i) == ARTICLE) | (
        (F.get("kinds", i) == BOXED) & (copied | ~F.get("template", i)))).otherwise(~F.get("template", i))
    return texts.join(
        _template_lines(keys), F.col("page_id").eqNullSafe(F.col("of_page")) & (F.col("digest") == F.col("of_digest"))
    ).select("page_id", "url", F.array_join(F.filter("texts", wanted), " ").alias("text")
    ).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
