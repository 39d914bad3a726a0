"""Main text of web pages by comparing each with its nearest neighbours.

Pages made from one template repeat its lines. Pages are sorted by URL path within
their host, and each is paired with the page before and the page after it. The
text lines of a pair are aligned by their longest common subsequence, and lines
that both share are deleted as template.

Markup is believed where it speaks: lines in menus, headers, footers, sidebars,
notices, adverts, forms, scripts, styles and comments are never main text, and
lines inside an ``article`` or ``main`` element are never deleted as template,
since articles may quote each other.

Pairs are made by row number over the sorted pages, so a host that holds a third
of all pages is spread over many tasks; neighbours are sent as line hashes only.
Character references are decoded, white space inside a block becomes one blank,
and blocks are joined by one blank. A null or empty page has an empty text. Pages
without a URL form a host of their own; a page without neighbours keeps its lines.
Repeated rows are pages like any other, so copies of a page lose the lines outside an
article. Pages of any length are aligned in full. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.ranking import ordered_number
from shelfscope.sources.storage import stable

#: Elements whose content is never main text.
SKIPPED = frozenset("""nav header footer aside form script style noscript template iframe svg button select
    textarea dialog head title menu object""".split())
#: Class, id and role names that mark such content, alone or together with words for place or shape.
MARKED = frozenset("""ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent
    cookie cookies footer header menu modal nav navbar navigation newsletter notice popup promo related share
    sharing sidebar social sponsored subscribe toolbar""".split())
SHAPES = frozenset("""area bar block bottom box buttons container global inner left links list main outer page
    primary right secondary section site slot top unit widget wrapper""".split())
#: Elements within a line, shown or not; every other element ends one.
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label map mark
    meter nobr noscript output picture progress q rp rt ruby s samp script small span strike strong style sub sup
    svg template time tt u var wbr""".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
TRUSTED = frozenset(("article", "main"))


def _marked(name: str) -> bool:
    words = set(name.replace("_", "-").split("-"))
    return not MARKED.isdisjoint(words) and words <= MARKED | SHAPES


class _Page(HTMLParser):
    """Collects the text lines of a page, and whether each is inside an article."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, bool]] = []
        self._open: list[tuple[str, bool]] = []
        self._skipped = self._trusted = 0
        self._parts: list[str] = []

    def _end_line(self) -> None:
        line = " ".join("".join(self._parts).split())
        self._parts.clear()
        if line:
            self.lines.append((line, self._trusted > 0))

    def handle_starttag(self, tag, attrs):
        if tag not in INLINE:
            self._end_line()
        if tag in EMPTY:
            return
        names = " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower().split()
        skip = tag in SKIPPED or any(map(_marked, names))
        self._open.append((tag, skip))
        self._skipped += skip
        self._trusted += tag in TRUSTED

    def handle_startendtag(self, tag, attrs):
        if tag not in INLINE:
            self._end_line()

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self._end_line()
        if any(tag == opened for opened, _ in self._open):
            while True:
                opened, skip = self._open.pop()
                self._skipped -= skip
                self._trusted -= opened in TRUSTED
                if opened == tag:
                    break

    def handle_data(self, data):
        if not self._skipped:
            self._parts.append(data)

    def finished(self) -> list[tuple[str, bool]]:
        self.close()
        self._end_line()
        return self.lines


def text_lines(html: str | None) -> list[tuple[str, bool]]:
    """The lines of a page that markup doesn't rule out, and whether an article holds them."""
    page = _Page()
    page.feed(html or "")
    return page.finished()


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pages = [text_lines(h.as_py()) for h in batch.column(2)]
        yield pa.RecordBatch.from_arrays([
            batch.column(0), batch.column(1),
            pa.array([[line for line, _ in p] for p in pages], pa.list_(pa.string())),
            pa.array([[trusted for _, trusted in p] for p in pages], pa.list_(pa.bool_())),
        ], names=["page_id", "url", "lines", "trusted"])


#: Bits of alignment kept at once; longer pairs of pages are cut in two first.
TABLE_BITS = 1 << 26


def _rows(own: list[int], other: list[int]) -> Iterator[int]:
    """Row by row the table of common subsequence lengths: a bit is 0 where the length grows."""
    full = (1 << len(other)) - 1
    places: dict[int, int] = {}
    for i, line in enumerate(other):
        places[line] = places.get(line, 0) | 1 << i
    row = full
    for line in own:
        common = row & places.get(line, 0)
        row = (row + common | row - common) & full
        yield row


def _lengths(own: list[int], other: list[int]) -> np.ndarray:
    """The length of the longest common subsequence of ``own`` and each beginning of ``other``."""
    *_, last = _rows(own, other)
    bits = np.unpackbits(np.frombuffer(last.to_bytes(len(other) // 8 + 1, "little"), np.uint8), bitorder="little")
    return np.append(0, np.cumsum(1 - bits[:len(other)].astype(np.int64)))


def aligned(own: list[int], other: list[int]) -> list[int]:
    """The places in ``own`` of a longest common subsequence of both."""
    if not own or not other:
        return []
    if len(own) > 1 and len(own) * len(other) > TABLE_BITS:
        half = len(own) // 2
        cut = int(np.argmax(_lengths(own[:half], other) + _lengths(own[:half - 1:-1], other[::-1])[::-1]))
        return aligned(own[:half], other[:cut]) + [half + i for i in aligned(own[half:], other[cut:])]
    rows, found, i, j = list(_rows(own, other)), [], len(own) - 1, len(other) - 1
    while i >= 0 and j >= 0:
        if rows[i] >> j & 1:
            j -= 1
        elif i and not rows[i - 1] >> j & 1:
            i -= 1
        else:
            found.append(i)
            i, j = i - 1, j - 1
    return found[::-1]


def _template(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbers of the lines that a page shares with its neighbours."""
    for batch in batches:
        found = []
        for row in batch.select(["trusted", "loose", "before", "after"]).to_pylist():
            loose = [i for i, t in enumerate(row["trusted"]) if not t]
            found.append(sorted({loose[i] for side in ("before", "after") for i in aligned(row["loose"], row[side] or [])}))
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.int32()))], names=["row", "template"])


def main_text(pages: DataFrame) -> DataFrame:
    """Per page: ``page_id``, ``url``, ``text`` and its length ``n_chars``."""
    parsed = pages.select("page_id", "url", "html").mapInArrow(
        _parse, "page_id bigint, url string, lines array<string>, trusted array<boolean>")
    address = F.coalesce(F.col("url"), F.lit(""))
    loose = F.filter("lines", lambda _, i: ~F.get("trusted", i))
    # Texts stay where they are; only line hashes are sorted and paired.
    keyed = stable(parsed.select(
        F.monotonically_increasing_id().alias("row"), "*",
        F.lower(F.regexp_extract(address, r"^[a-zA-Z]+://([^/?#]*)", 1)).alias("host"),
        F.regexp_extract(address, r"^[a-zA-Z]+://[^/?#]*([^?#]*)", 1).alias("path"),
        F.transform(loose, lambda line: F.xxhash64(line)).alias("loose")))
    placed = ordered_number(keyed.drop("lines"), [], ["host", "path", "page_id", "url", "row"], "place")
    near = placed.select("place", "host", "loose")
    next_to = lambda step, name: near.select(
        (F.col("place") + step).alias("place"), F.col("host").alias(f"{name}_host"), F.col("loose").alias(f"{name}_lines"))
    paired = placed.where(F.size("loose") > 0).join(next_to(1, "b"), "place", "left").join(
        next_to(-1, "a"), "place", "left").select(
        "row", "trusted", "loose",
        F.when(F.col("b_host") == F.col("host"), F.col("b_lines")).alias("before"),
        F.when(F.col("a_host") == F.col("host"), F.col("a_lines")).alias("after"))
    # Written first, so that Spark knows its size and moves the texts only if it is large.
    template = stable(paired.mapInArrow(_template, "row bigint, template array<int>").where(F.size("template") > 0))
    left = F.filter("lines", lambda _, i: ~F.array_contains("template", i))
    texts = keyed.join(template, "row", "left").select("page_id", "url", F.array_join(
        F.when(F.col("template").isNull(), F.col("lines")).otherwise(left), " ").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("bigint"))
