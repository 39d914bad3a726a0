"""Extraction checked by rendering made-up rows to HTML and reading them back."""

import gc
import html
import tracemalloc

import pyarrow as pa
from pyspark.sql import functions as F

from shelfscope.operators import ingest
from shelfscope.sources import pages as page_fields


def _card(asin, title, href, ad=False, price="₹1,299", badges=(), secondary=(), count="(1,234)"):
    cls = "s-result-item AdHolder" if ad else "s-result-item"
    badge_html = "".join(f'<span class="a-badge-label-inner">{html.escape(b)}</span>' for b in badges)
    sec_html = "".join(f'<span class="a-size-base a-color-secondary">{html.escape(s)}</span>' for s in secondary)
    link = f'<h2><a href="{html.escape(href)}"><span>{html.escape(title)}</span></a></h2>' if href else \
        f'<img class="s-image" alt="{html.escape(title)}">'
    return (f'<div data-component-type="s-search-result" data-asin="{asin}" class="{cls}">{link}{badge_html}'
            f'{sec_html}<span class="a-price"><span class="a-offscreen">{price}</span></span>'
            f'<span class="a-size-small">{count}</span></div>')


def test_cards_round_trip(spark):
    # Made-up search page rows for the test.
    cards = [
        _card("B0A", "Brandx Zip Trolley, Large", "/x/dp/B0A?ref=1", badges=["Best seller", " "],
              secondary=["Sponsored", "2K+ bought in past month"]),
        _card("B0B", "Brandx & Co Duffel", "/y/dp/B0B", ad=True),
        _card(" ", "Brandx nothing", "/z/dp/B0C"),
        _card("B0D", "Other brand", "https://shop.example.in/dp/B0D"),
        _card("B0A", "Brandx Zip Trolley, Large", "/x/dp/B0A?ref=2"),
        _card("B0E", "brandx image title", None),
    ]
    page = "<html><body><div>" + "".join(cards) + "<p>unclosed</div></body></html>"
    pages = spark.createDataFrame([(7, "Brandx", page)], "seq long, brand string, html string")
    rows = {r["card_pos"]: r for r in ingest.listings(pages).collect()}
    assert len(rows) == 6
    assert rows[1]["asin"] == "B0A" and rows[1]["title"] == "Brandx Zip Trolley, Large"
    assert rows[1]["badges"] == ["Best seller", None]
    assert rows[1]["review_count_text"] == "1,234"
    assert rows[2]["is_ad"] and rows[2]["title"] == "Brandx & Co Duffel"
    assert rows[3]["asin"] == ""
    assert rows[6]["href"] is None and rows[6]["title"] == "brandx image title"
    kept = ingest.first_per_page(ingest.eligible(ingest.listings(pages)))
    assert sorted(r["card_pos"] for r in kept.collect()) == [1]
    fields = ingest.with_card_fields(ingest.capped(kept)).first()
    assert fields["product_url"] == "https://shop.example.in/x/dp/B0A"
    assert fields["badges_text"] == "Best seller"
    assert fields["bought_recently"] == "2K+ bought in past month"


def test_product_page_fields_and_review_cap(spark):
    nodes = []
    for i in range(10):
        rid = f'id="R{i}"' if i != 2 else ""
        body = f'<span data-hook="review-body"> Body {i} &amp; more </span>' if i != 3 else ""
        nodes.append(f'<li class="review x" data-hook="review" {rid}><span class="a-profile-name">A{i}</span>'
                     f'<i data-hook="review-star-rating"><span class="a-icon-alt">{i % 5 + 1}.0 out of 5 stars'
                     f'</span></i>{body}<span data-hook="avp-badge">Verified</span></li>')
    page = ('<span id="productTitle">  Brandx   Trolley\n </span>'
            '<span class="a-price"><span class="a-offscreen">₹1,000</span></span>'
            '<span class="a-price a-text-price"><span class="a-offscreen">₹2,000</span></span>'
            '<span class="savingsPercentage">-45%</span>'
            '<div id="acrPopover"><span class="a-icon-alt">4.1 out of 5 stars</span></div>'
            '<span id="acrCustomerReviewText">32.3K ratings</span>'
            '<span data-hook="review-body">decoy</span><ul>' + "".join(nodes) + "</ul>")
    pages = spark.createDataFrame([(1, "B0A", page)], "page_id long, asin string, html string").withColumn(
        "fetched_at", F.current_timestamp())
    d = ingest.details(pages).first()
    assert d["title"] == "Brandx Trolley"
    assert (d["current_price"], d["list_price"], d["discount_pct"]) == (1000.0, 2000.0, 50.0)
    assert (d["rating"], d["review_count"]) == (4.1, 32299)
    capped = ingest.review_nodes(ingest.details(pages))
    assert capped.count() == 8
    valid = {r["node_pos"]: r for r in ingest.page_reviews(capped).collect()}
    assert sorted(valid) == [1, 2, 5, 6, 7, 8]
    assert valid[1]["body"] == "Body 0 & more" and valid[1]["rating"] == 1.0 and valid[1]["verified_purchase"]


def test_memory_of_parsing_does_not_grow_with_the_number_of_pages():
    # Made-up product pages for the test.
    review = '<li class="review" data-hook="review" id="R"><span data-hook="review-body">' + "sturdy " * 50 + "</span></li>"

    def peak(n):
        batch = pa.RecordBatch.from_pydict(
            {"page_id": range(n), "asin": ["a"] * n, "fetched_at": [None] * n, "html": [review * 8] * n})
        gc.collect()
        gc.disable()
        tracemalloc.start()
        try:
            assert sum(found.num_rows for found in page_fields._details(iter([batch]))) == n
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()
            gc.enable()

    assert peak(1500) < 2 * peak(150)
