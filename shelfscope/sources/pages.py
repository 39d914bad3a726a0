"""Field extraction from stored search and product pages.

Stored pages are real-world HTML (unclosed tags, stray markup), which Spark's
XPath functions reject, so each page is parsed once with the standard
library's ``html.parser`` inside ``mapInArrow``: Arrow batches in, Arrow
batches out, one Python pass per page. Only raw strings and positions leave
Python; typing and cleaning (prices, counts, ratings, white space) are Spark
expressions in ``functions.fields``, and filters, caps and joins are Spark
jobs in ``operators.ingest``.

Selectors are descendant chains of simple selectors, written as data:
``(tag, classes, attributes)`` where an attribute value of ``None`` only
requires the attribute to be present.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

Simple = tuple[str | None, frozenset, tuple]


def sel(tag: str | None = None, classes: tuple[str, ...] = (), **attrs: str | None) -> Simple:
    return (tag, frozenset(classes), tuple((k.replace("_", "-"), v) for k, v in attrs.items()))


# Result cards of a search page and their fields.
CARD = (sel(data_component_type="s-search-result"),)
CARD_TITLE = (sel("h2"), sel("a"), sel("span"))
CARD_IMAGE = (sel("img", ("s-image",)),)
CARD_LINK = (sel("h2"), sel("a"))
CARD_BADGE = (sel(classes=("a-badge-label-inner",)),)
CARD_SECONDARY = (sel("span", ("a-size-base", "a-color-secondary")),)
CARD_COUNT = (sel("span", ("a-size-base", "s-underline-text")),)
PRICE = (sel("span", ("a-price",)), sel("span", ("a-offscreen",)))
CARD_LIST_PRICE = (sel("span", ("a-text-price",)), sel("span", ("a-offscreen",)))
STARS = (sel("span", ("a-icon-alt",)),)
# Product page fields.
OFFSCREEN = (sel("span", ("a-offscreen",)),)
PAGE_TITLE = (sel(id="productTitle"),)
PAGE_LIST_PRICE = (sel("span", ("a-price", "a-text-price")), sel("span", ("a-offscreen",)))
SAVINGS = (sel("span", ("savingsPercentage",)),)
PAGE_RATING = (sel(id="acrPopover"), sel(classes=("a-icon-alt",)))
PAGE_COUNT = (sel(id="acrCustomerReviewText"),)
REVIEW = (sel("li", ("review",), data_hook="review"),)
REVIEW_BODY = (sel(data_hook="review-body"),)
REVIEW_TITLE = (sel(data_hook="review-title"),)
REVIEW_DATE = (sel(data_hook="review-date"),)
REVIEW_AUTHOR = (sel(classes=("a-profile-name",)),)
REVIEW_STARS = (sel(data_hook="review-star-rating"), sel(classes=("a-icon-alt",)))
REVIEW_BADGE = (sel(data_hook="avp-badge"),)

_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source",
         "track", "wbr"}
_WS = re.compile(r"\s+")
_PAREN_COUNT = re.compile(r"\(([0-9,.]+[Kk]?)\)")


class Node:
    __slots__ = ("tag", "attrs", "classes", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: Node | None):
        self.tag = tag
        self.attrs = attrs
        self.classes = frozenset((attrs.get("class") or "").split())
        self.children: list = []
        self.parent = parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in _VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str) -> Node:
    builder = _TreeBuilder()
    builder.feed(html or "")
    builder.close()
    return builder.root


def _matches(node: Node, simple: Simple) -> bool:
    tag, classes, attrs = simple
    if tag is not None and node.tag != tag:
        return False
    if classes and not classes <= node.classes:
        return False
    for name, value in attrs:
        if name == "id":
            if node.attrs.get("id") != value:
                return False
        elif name not in node.attrs or (value is not None and node.attrs[name] != value):
            return False
    return True


def _walk(root: Node) -> Iterator[Node]:
    stack = list(reversed([c for c in root.children if isinstance(c, Node)]))
    while stack:
        node = stack.pop()
        yield node
        stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))


def _ancestors_match(node: Node, chain: tuple, root: Node) -> bool:
    i = len(chain) - 1
    cur = node.parent
    while i >= 0 and cur is not None and cur is not root:
        if _matches(cur, chain[i]):
            i -= 1
        cur = cur.parent
    return i < 0


def select(root: Node, chain: tuple) -> list[Node]:
    """Every descendant of ``root`` matching the chain, in document order."""
    return [n for n in _walk(root) if _matches(n, chain[-1]) and _ancestors_match(n, chain[:-1], root)]


def select_one(root: Node, chain: tuple) -> Node | None:
    for n in _walk(root):
        if _matches(n, chain[-1]) and _ancestors_match(n, chain[:-1], root):
            return n
    return None


def _pieces(node: Node) -> list[str]:
    out: list[str] = []
    stack = [node]
    while stack:
        cur = stack.pop()
        if isinstance(cur, str):
            out.append(cur)
        else:
            stack.extend(reversed(cur.children))
    return out


def raw_text(node: Node | None) -> str | None:
    """All text inside the node, as is."""
    return None if node is None else "".join(_pieces(node))


def joined_text(node: Node | None) -> str | None:
    """Text pieces trimmed and joined with nothing; empty gives null."""
    if node is None:
        return None
    return "".join(p.strip() for p in _pieces(node)) or None


def node_text(node: Node | None) -> str | None:
    """Text pieces trimmed, empty ones dropped, joined by a space, white space
    collapsed; empty gives null."""
    if node is None:
        return None
    joined = " ".join(p.strip() for p in _pieces(node) if p.strip())
    return _WS.sub(" ", joined).strip() or None


CARD_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("card_pos", LongType()), StructField("brand", StringType()),
    StructField("asin", StringType()), StructField("title", StringType()), StructField("href", StringType()),
    StructField("is_ad", BooleanType()), StructField("badges", ArrayType(StringType())),
    StructField("secondary", ArrayType(StringType())), StructField("review_count_text", StringType()),
    StructField("price_text", StringType()), StructField("list_price_text", StringType()),
    StructField("rating_text", StringType()),
])

REVIEW_NODE = StructType([
    StructField("node_pos", LongType()), StructField("node_id", StringType()), StructField("author", StringType()),
    StructField("rating_text", StringType()), StructField("title", StringType()), StructField("body", StringType()),
    StructField("review_date", StringType()), StructField("verified_purchase", BooleanType()),
])

PAGE_SCHEMA = StructType([
    StructField("page_id", LongType()), StructField("asin", StringType()), StructField("fetched_at", TimestampType()),
    StructField("title_raw", StringType()), StructField("title", StringType()),
    StructField("offscreen", ArrayType(StringType())), StructField("price_text", StringType()),
    StructField("list_price_text", StringType()), StructField("savings_text", StringType()),
    StructField("rating_text", StringType()), StructField("count_text", StringType()),
    StructField("review_nodes", ArrayType(REVIEW_NODE)),
])


def _card_fields(card: Node) -> dict:
    title = node_text(select_one(card, CARD_TITLE))
    if title is None:
        img = select_one(card, CARD_IMAGE)
        alt = img.attrs.get("alt") if img is not None else None
        title = (_WS.sub(" ", alt).strip() or None) if alt is not None else None
    link = select_one(card, CARD_LINK)
    href = link.attrs.get("href") if link is not None else None
    if not href:
        href = next((a.attrs["href"] for a in select(card, (sel("a"),)) if "/dp/" in a.attrs.get("href", "")), None)
    count = node_text(select_one(card, CARD_COUNT))
    if select_one(card, CARD_COUNT) is None:
        m = _PAREN_COUNT.search(raw_text(card) or "")
        count = m.group(1) if m else None
    return {
        "asin": (card.attrs.get("data-asin") or "").strip(),
        "title": title,
        "href": href,
        "is_ad": "AdHolder" in card.classes,
        "badges": [node_text(n) for n in select(card, CARD_BADGE)],
        "secondary": [node_text(n) for n in select(card, CARD_SECONDARY)],
        "review_count_text": count,
        "price_text": joined_text(select_one(card, PRICE)),
        "list_price_text": joined_text(select_one(card, CARD_LIST_PRICE)),
        "rating_text": joined_text(select_one(card, STARS)),
    }


#: Pages whose fields are held as Python values at the same time.
PAGES_AT_ONCE = 64


def _few_at_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def _release(page: Node) -> None:
    """Unlink nodes from their parents, so that the page's memory is freed with its last use."""
    for node in _walk(page):
        node.parent = None


def _cards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few_at_once(batches):
        rows: dict[str, list] = {f.name: [] for f in CARD_SCHEMA.fields}
        data = batch.to_pydict()
        for seq, brand, html in zip(data["seq"], data["brand"], data["html"]):
            page = parse(html)
            for pos, card in enumerate(select(page, CARD), start=1):
                fields = _card_fields(card)
                rows["seq"].append(seq)
                rows["card_pos"].append(pos)
                rows["brand"].append(brand)
                for k, v in fields.items():
                    rows[k].append(v)
            _release(page)
        yield pa.RecordBatch.from_pydict(rows, schema=_arrow(CARD_SCHEMA))


def _review_nodes(page: Node) -> list[dict]:
    out = []
    for pos, node in enumerate(select(page, REVIEW), start=1):
        out.append({
            "node_pos": pos,
            "node_id": node.attrs.get("id"),
            "author": node_text(select_one(node, REVIEW_AUTHOR)),
            "rating_text": raw_text(select_one(node, REVIEW_STARS)),
            "title": node_text(select_one(node, REVIEW_TITLE)),
            "body": node_text(select_one(node, REVIEW_BODY)),
            "review_date": node_text(select_one(node, REVIEW_DATE)),
            "verified_purchase": select_one(node, REVIEW_BADGE) is not None,
        })
    return out


def _details(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _few_at_once(batches):
        rows: dict[str, list] = {f.name: [] for f in PAGE_SCHEMA.fields}
        data = batch.to_pydict()
        for page_id, asin, fetched, html in zip(data["page_id"], data["asin"], data["fetched_at"], data["html"]):
            page = parse(html)
            title = select_one(page, PAGE_TITLE)
            rows["page_id"].append(page_id)
            rows["asin"].append(asin)
            rows["fetched_at"].append(fetched)
            rows["title_raw"].append(raw_text(title))
            rows["title"].append(node_text(title))
            rows["offscreen"].append([raw_text(n) for n in select(page, OFFSCREEN)])
            rows["price_text"].append(raw_text(select_one(page, PRICE)))
            rows["list_price_text"].append(raw_text(select_one(page, PAGE_LIST_PRICE)))
            rows["savings_text"].append(node_text(select_one(page, SAVINGS)))
            rows["rating_text"].append(raw_text(select_one(page, PAGE_RATING)))
            rows["count_text"].append(raw_text(select_one(page, PAGE_COUNT)))
            rows["review_nodes"].append(_review_nodes(page))
            _release(page)
        yield pa.RecordBatch.from_pydict(rows, schema=_arrow(PAGE_SCHEMA))


def _arrow_type(t) -> pa.DataType:
    if isinstance(t, StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in t.fields])
    if isinstance(t, ArrayType):
        return pa.list_(_arrow_type(t.elementType))
    if isinstance(t, TimestampType):
        return pa.timestamp("us", tz="UTC")
    return {LongType: pa.int64(), StringType: pa.string(), BooleanType: pa.bool_()}[type(t)]


def _arrow(schema: StructType) -> pa.Schema:
    return pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])


def _ship_by_value() -> None:
    """Send this module's code with the tasks, so executors need no installed copy."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _spread(pages: DataFrame) -> DataFrame:
    """Parsing is CPU-bound: when the pages arrive in fewer partitions than the
    cluster has cores (a few large files), spread them round-robin first."""
    cores = pages.sparkSession.sparkContext.defaultParallelism
    if pages.rdd.getNumPartitions() < cores:
        return pages.repartition(cores)
    return pages


def extract_cards(search_pages: DataFrame) -> DataFrame:
    """One raw row per result card: (seq, card_pos) with brand and card fields."""
    _ship_by_value()
    return _spread(search_pages.select("seq", "brand", "html")).mapInArrow(_cards, CARD_SCHEMA)


def extract_pages(product_pages: DataFrame) -> DataFrame:
    """One raw row per product page, with every review node in document order."""
    _ship_by_value()
    return _spread(product_pages.select("page_id", "asin", "fetched_at", "html")).mapInArrow(_details, PAGE_SCHEMA)
