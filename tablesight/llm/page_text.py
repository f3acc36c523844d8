"""Main text of web pages, by what neighbouring pages of a site share and by markup.

Each page's lines are aligned with those of the page with the nearest URL on its host that is not a copy, by
longest common subsequence, and shared lines go, as they belong to the site. Lines that markup assigns to the
article stay and are not aligned, so that they can't take the place of the site's. Text in menus, adverts and
the like goes in any case.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable
from html.parser import HTMLParser
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablesight.llm.common import written
from tablesight.sources.tables import read_table

#: Lines of the article, of menus and the like, and those of which markup says neither.
MAIN, SITE, OTHER = "main", "site", "other"
_MAIN_TAGS = {"article", "main"}
_DROPPED_TAGS = {"nav", "footer", "aside", "form", "script", "style", "noscript", "template", "head", "title", "button", "select", "textarea", "iframe", "object", "svg", "dialog", "menu"}
_UNSEEN_TAGS = {"script", "style", "noscript", "template", "head", "title", "select", "textarea", "iframe", "object", "svg"}
_INLINE_TAGS = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "picture", "source"}
_BLOCK_TAGS = {"address", "article", "aside", "blockquote", "details", "div", "dl", "fieldset", "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav", "ol", "p", "pre", "section", "table", "ul"}
#: Elements whose end tag may be left out, and the tags that end them.
_ENDED_BY = {"p": _BLOCK_TAGS, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}}
_VOID_TAGS = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Words in the class or id of an element that is not part of the article.
_DROPPED_NAMES = re.compile(r"(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|nav\w*|menu|breadcrumbs?|sidebar|footer|comments?|replies|disqus|share|social|related|login|search)(?:$|[\s_-])", re.I)


class _Blocks(HTMLParser):
    """Visible text blocks of a page, each with the part of the page it lies in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[str, str]] = []
        self.text: list[str] = []
        self.site: list[str] = []
        self.open: list[tuple[str, bool, bool, bool]] = []  # tag, unseen, dropped, in the article

    def _flush(self) -> None:
        if line := " ".join("".join(self.text).split()):
            self.blocks.append((MAIN if self.open and self.open[-1][3] else OTHER, line))
        if line := " ".join("".join(self.site).split()):
            self.blocks.append((SITE, line))
        self.text, self.site = [], []

    def _end_open(self, tag: str) -> None:
        """End elements left open that can't hold ``tag``, with unclosed inline ones in them."""
        while True:
            at = len(self.open) - 1
            while at >= 0 and self.open[at][0] in _INLINE_TAGS:
                at -= 1
            if at < 0 or tag not in _ENDED_BY.get(self.open[at][0], ()):
                return
            del self.open[at:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        if tag not in _INLINE_TAGS:
            self._flush()
            self._end_open(tag)
        if tag in _VOID_TAGS:
            return
        _, unseen, dropped, main = self.open[-1] if self.open else ("", False, False, False)
        names = " ".join(v or "" for k, v in attrs if k in ("class", "id", "role"))
        hidden = any(k == "hidden" or (k == "aria-hidden" and v == "true") for k, v in attrs)
        site_header = tag == "header" and not main
        out = tag in _DROPPED_TAGS or site_header or hidden or (tag not in _MAIN_TAGS and tag not in ("html", "body") and bool(_DROPPED_NAMES.search(names)))
        self.open.append((tag, unseen or hidden or tag in _UNSEEN_TAGS, dropped or out, main or tag in _MAIN_TAGS))

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        _, unseen, dropped, _ = self.open[-1] if self.open else ("", False, False, False)
        if not unseen:
            (self.site if dropped else self.text).append(data)


def text_blocks(html: str) -> list[tuple[str, str]]:
    """(MAIN, SITE or OTHER, line) for each block of visible text."""
    page = _Blocks()
    page.feed(html)
    page.close()
    page._flush()
    return page.blocks


def shared_lines(lines: list, others: list) -> set[int]:
    """Places in ``lines`` of a longest common subsequence with ``others``.

    Whole rows of the usual table are computed at once as the bits of a number, in which a 0 marks where the length grows.
    """
    both = set(lines) & set(others)
    mine, theirs = [i for i, x in enumerate(lines) if x in both], [x for x in others if x in both]
    places: dict = defaultdict(int)
    for j, x in enumerate(theirs):
        places[x] |= 1 << j
    every = (1 << len(theirs)) - 1
    now, rows = every, []
    for i in mine:
        hit = now & places[lines[i]]
        now = ((now + hit) | (now - hit)) & every
        rows.append(now)
    found, row, at = set(), len(mine), len(theirs)
    while row and at:
        if rows[row - 1] >> (at - 1) & 1:
            at -= 1
            continue
        row -= 1
        if not row or rows[row - 1] >> (at - 1) & 1:
            at -= 1
            found.add(mine[row])
    return found


class _Page(NamedTuple):
    host: str
    path: str
    key: int
    body: int
    lines: list[int]


#: The last page passed, and the last one before it on its host that is not a copy of it.
_Passed = tuple[_Page | None, _Page | None]


def _others(pages: Iterable[_Page | None], passed: _Passed = (None, None)) -> tuple[list[_Page | None], _Passed]:
    """For each page the closest one before it on its host that is not a copy, and what was passed at the end."""
    out, (last, other) = [], passed
    for page in filter(None, pages):
        if last and last.host != page.host:
            last = other = None
        copy = last is not None and last.body == page.body
        out.append(other if copy else last)
        last, other = page, other if copy else last
    return out, (last, other)


def _pages(table: pa.Table) -> list[_Page]:
    rows = table.sort_by([(c, "ascending") for c in ("host", "path", "id", "key")])
    return [_Page(*r) for r in zip(*(rows[c].to_pylist() for c in _Page._fields), strict=True)]


def _site_lines(pages: DataFrame) -> DataFrame:
    """(key, gone): places, among a page's lines outside the article, of those the nearest page has too; pages without one are left out.

    Pages are dealt out by ranges of their URLs, as line hashes only. What lies next to each range is found first, from the two
    outermost pages at either end of each that are no copies of each other.
    """

    @F.arrow_udf("body long, lines array<long>")
    def hashed(column: pa.Array) -> pa.Array:
        def number(text: str) -> int:
            return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)

        found = [text_blocks(html) for html in column.to_pylist()]
        bodies = [number("\n".join(line for kind, line in blocks if kind != SITE)) for blocks in found]
        return pa.StructArray.from_arrays([pa.array(bodies, pa.int64()), pa.array([[number(line) for kind, line in blocks if kind != MAIN] for blocks in found], pa.list_(pa.int64()))], ["body", "lines"])

    lines = written(pages.select("host", "path", "id", "key", hashed("html").alias("h")).select("host", "path", "id", "key", "h.*"), "page-lines")
    dealt = written(lines.where(F.size("lines") > 0).repartitionByRange("host", "path", "id", "key").withColumn("part", F.spark_partition_id()), "page-ranges")

    def ends(table: pa.Table) -> pa.Table:
        own = _pages(table)
        first, last = _others(reversed(own))[1], _others(own)[1]
        kept = [(side, at, p) for side, passed in enumerate((first, last)) for at, p in enumerate(passed) if p]
        return pa.Table.from_pylist([{"part": table["part"][0].as_py(), "side": side, "at": at, **p._asdict()} for side, at, p in kept], outer)

    outer = pa.schema([("part", pa.int32()), ("side", pa.int32()), ("at", pa.int32()), ("host", pa.string()), ("path", pa.string()), ("key", pa.int64()), ("body", pa.int64()), ("lines", pa.list_(pa.int64()))])
    edges = {(r.part, r.side, r["at"]): _Page(r.host, r.path, r.key, r.body, r.lines) for r in dealt.groupBy("part").applyInArrow(ends, "part int, side int, at int, host string, path string, key long, body long, lines array<long>").collect()}
    parts = sorted({part for part, _, _ in edges})
    around: dict[tuple[int, int], _Passed] = {}
    for side, order in ((1, parts), (0, parts[::-1])):
        passed: _Passed = (None, None)
        for part in order:
            around[part, side] = passed
            passed = _others([edges.get((part, side, 1)), edges.get((part, side, 0))], passed)[1]

    def compare(table: pa.Table) -> pa.Table:
        own, part = _pages(table), table["part"][0].as_py()
        before, after = _others(own, around[part, 1])[0], _others(reversed(own), around[part, 0])[0][::-1]
        keys, gone = [], []
        for page, *near in zip(own, before, after, strict=True):
            if near := [p for p in near if p]:
                nearest = max(near, key=lambda p: len(commonprefix([p.path, page.path])))
                keys.append(page.key)
                gone.append(sorted(shared_lines(page.lines, nearest.lines)))
        return pa.table({"key": pa.array(keys, pa.int64()), "gone": pa.array(gone, pa.list_(pa.int32()))})

    return written(dealt.groupBy("part").applyInArrow(compare, "key long, gone array<int>").dropDuplicates(["key"]), "site-lines")


def _main_text(blocks: list[tuple[str, str]], gone: list[int] | None) -> str:
    shared, out, at = set(gone or ()), [], 0
    for kind, line in blocks:
        if kind == MAIN or (kind == OTHER and at not in shared):
            out.append(line)
        at += kind != MAIN
    return "\n".join(out)


def main_texts(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(``id_col``, ``url_col``, ``text``, ``n_chars``) for each page: the article's blocks, one a line.

    Null or empty html gives an empty text. A page that has no other to compare with on its host keeps
    all that markup does not assign to menus and the like.
    """
    url = F.coalesce(F.col(url_col), F.lit(""))
    place = [F.lower(F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1)), F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://[^/?#]*)?([^?#]*)", 1)]
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.coalesce(F.col(html_col), F.lit("")).alias("html"), place[0].alias("host"), place[1].alias("path"))
    rows = rows.withColumn("key", F.xxhash64("id", "url", "html"))

    @F.arrow_udf("string")
    def text(html: pa.Array, gone: pa.Array) -> pa.Array:
        return pa.array([_main_text(text_blocks(h), g) for h, g in zip(html.to_pylist(), gone.to_pylist(), strict=True)], pa.string())

    found = rows.select("id", "url", "html", "key").join(_site_lines(rows), "key", "left").select("id", "url", text("html", "gone").alias("text"))
    return found.select(F.col("id").alias(id_col), F.col("url").alias(url_col), "text", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of all pages."""
    return main_texts(read_table(spark, tables_dir, "pages"))
