"""Reports by brand: what became of result cards, and phrases that set brands apart."""

from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from shelfscope.operators import ingest, themes
from shelfscope.plans import jobs


@pytest.mark.parametrize("name", ["small", "odd"])
def test_every_card_has_one_outcome(spark, request, name):
    folder = request.getfixturevalue(name)
    cards = jobs.extract_listings(spark, folder).collect()
    rows = jobs.listing_audit(spark, folder).collect()
    fetched = {r.asin for r in spark.read.parquet(f"{folder}/product_pages.parquet").select("asin").collect()}
    first_page = {}
    for r in spark.read.parquet(f"{folder}/search_pages.parquet").select("brand", "seq").collect():
        first_page[r.brand] = min(r.seq, first_page.get(r.brand, r.seq))
    expected, seen = Counter(), set()
    for c in sorted(cards, key=lambda c: (first_page[c.brand], c.seq, c.card_pos)):
        outcome = (
            "no asin" if not c.asin else "sponsored" if c.is_ad else
            "no title or link" if c.title is None or c.href is None else
            "other brand" if c.brand is None or c.brand.lower() not in c.title.lower() else
            "no page" if c.asin not in fetched else "repeated" if c.asin in seen else "ingested")
        if outcome == "ingested":
            seen.add(c.asin)
        expected[c.brand, outcome] += 1
    assert {(r.brand, r.outcome): r.cards for r in rows} == dict(expected)
    of_brand = Counter(c.brand for c in cards)
    assert all(r.card_share == r.cards / of_brand[r.brand] for r in rows)


def test_audit_of_no_cards(spark, small):
    search, product = (spark.read.parquet(f"{small}/{t}_pages.parquet") for t in ("search", "product"))
    cards = ingest.listings(search.limit(0))
    assert ingest.listing_audit(cards, search, product).count() == 0


def _expected_themes(reviews, top=5):
    """The same by exact fractions; ``reviews`` are (brand, bucket, phrases)."""
    size, held = Counter(), defaultdict(Counter)
    for brand, bucket, phrases in reviews:
        size[brand, bucket] += 1
        held[brand, bucket].update(set(phrases))
    found = {}
    for (brand, bucket), own in held.items():
        others = [g for g in size if g[1] == bucket and g[0] != brand]
        n = sum(size[g] for g in others)
        shares = {p: (Fraction(k, size[brand, bucket]), Fraction(sum(held[g][p] for g in others), n) if n else Fraction(0))
                  for p, k in own.items()}
        chosen = []
        for p in sorted((p for p, (a, b) in shares.items() if a > b), key=lambda p: (shares[p][1] - shares[p][0], p)):
            if len(chosen) < top and not p.isdigit() and not any(p in c or c in p for c in chosen):
                chosen.append(p)
                found[brand, bucket, len(chosen)] = (p, float(shares[p][0]), float(shares[p][1]))
    return found


def test_distinctive_themes_equal_exact_fractions(spark, small):
    a = jobs.analysis(spark, small)
    reviews = [(r.brand, r.sentiment_bucket, r.phrases)
               for r in themes.phrase_strings(a.theme_corpus, a.theme_stopwords).collect()]
    rows = jobs.distinctive_themes(spark, small).collect()
    expected = _expected_themes(reviews)
    assert expected and {
        (r.brand, r.sentiment_bucket, r.theme_rank): (r.phrase, r.brand_share, r.other_share) for r in rows} == expected


def test_phrases_common_to_all_brands_never_appear(spark):
    # Review texts made up for the test.
    texts = [("A", "good wheels 12"), ("A", "good wheels"), ("B", "good lock"), (None, "good good zip"), (None, "good 12")]
    corpus = spark.createDataFrame(
        [(b, "Positive", t) for b, t in texts], "brand string, sentiment_bucket string, norm_text string")
    stop = spark.createDataFrame([], "word string")
    rows = themes.distinctive_themes(corpus, stop).collect()
    phrases = [(r.brand, r.sentiment_bucket, r.phrases) for r in themes.phrase_strings(corpus, stop).collect()]
    assert "good" not in {r.phrase for r in rows}
    assert {(r.brand, r.sentiment_bucket, r.theme_rank): (r.phrase, r.brand_share, r.other_share)
            for r in rows} == _expected_themes(phrases)
