"""Measures of products, brands and aspects on small tables, with values worked out by hand."""

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import aspects, reviews, summaries, themes, views


@pytest.fixture(scope="module")
def enriched(spark):
    # Brand C has reviews but no product; product p2 none that names an aspect.
    return spark.createDataFrame([
        (1, "p1", "A", "r1", 5.0, 0.8, 0.9, "Positive", ["wheels", "durability"]),
        (2, "p1", "A", "r2", 4.0, -0.9, -0.5, "Negative", ["durability"]),
        (3, "p1", "A", None, None, 0.0, -0.1, "Neutral", ["wheels"]),
        (4, "p2", "B", "r4", 4.0, -0.8, -0.4, "Negative", []),
        (5, "p9", "C", "r5", 3.0, -0.8, -0.4, "Negative", ["handle"]),
    ], "seq long, asin string, brand string, review_id string, rating double, text_sentiment double, "
       "sentiment_score double, sentiment_bucket string, aspects array<string>")


def _rows(df, *keys):
    return {tuple(r[k] for k in keys) if len(keys) > 1 else r[keys[0]]: r for r in df.collect()}


def test_anomalies_are_negative_reviews_with_four_stars_or_more(enriched):
    found = reviews.rating_anomalies(enriched)
    assert sorted(r["seq"] for r in found.collect()) == [2, 4]
    assert {r["brand"]: r["anomaly_count"] for r in reviews.anomaly_counts(found).collect()} == {"A": 1, "B": 1}


def test_product_sentiment(enriched):
    p1 = _rows(reviews.product_sentiment(enriched), "asin")["p1"]
    assert p1["avg_sentiment_score"] == pytest.approx(0.1)
    assert p1["positive_share"] == p1["negative_share"] == pytest.approx(1 / 3)
    assert p1["visible_review_samples"] == 2


def test_aspects_by_brand(enriched):
    mentions = aspects.aspect_mentions(enriched)
    assert mentions.count() == 5
    cell = _rows(aspects.aspect_summary(mentions), "brand", "aspect")[("A", "durability")]
    assert (cell["mentions"], cell["negative_share"]) == (2, 0.5)
    assert cell["avg_sentiment_score"] == pytest.approx(0.2)
    risk = {r["brand"]: r["durability_negative_share"] for r in aspects.durability_risk(mentions).collect()}
    assert risk == {"A": 0.25, "C": 0.0}


def test_brand_summary(spark, enriched):
    products = spark.createDataFrame([
        ("p1", "A", 100.0, 200.0, 50.0, 4.0, 10, 0.1, 7.0), ("p3", "A", 300.0, None, None, None, None, None, 9.0),
        ("p2", "B", None, None, None, None, None, -0.4, -20.0)],
        "asin string, brand string, current_price double, list_price double, discount_pct double, rating double, "
        "review_count long, avg_sentiment_score double, value_for_money_score double")
    top = spark.createDataFrame(
        [("brand", "A", "Positive", ["smooth wheels"]), ("brand", "A", "Negative", ["weak zip", "lock"])],
        "level string, group_key string, sentiment_bucket string, phrases array<string>")
    got = _rows(summaries.brand_summary(
        summaries.brand_rollup(products), themes.brand_themes(enriched, top), reviews.brand_review_shares(enriched),
        aspects.durability_risk(aspects.aspect_mentions(enriched))), "brand")
    assert set(got) == {"A", "B"}
    a, b = got["A"], got["B"]
    assert (a["products_tracked"], a["avg_price"], a["avg_list_price"], a["total_review_count"]) == (2, 200.0, 200.0, 10)
    assert (a["avg_sentiment_score"], a["value_for_money_score"], a["durability_negative_share"]) == (0.1, 8.0, 0.25)
    assert (a["top_praise_themes"], a["top_complaint_themes"]) == ("smooth wheels", "weak zip | lock")
    assert (b["avg_price"], b["total_review_count"], b["durability_negative_share"]) == (None, 0, 0.0)
    assert (b["negative_review_share"], b["top_praise_themes"]) == (1.0, "")


def test_overview_counts_and_means(spark, enriched):
    products = spark.createDataFrame([("A", 100.0, 10.0), ("A", 200.0, None), ("B", None, 30.0)],
                                     "brand string, current_price double, discount_pct double")
    row = summaries.overview(products, enriched).first()
    assert (row["brands_tracked"], row["products_tracked"], row["visible_reviews_analyzed"]) == (2, 3, 5)
    assert (row["avg_price"], row["avg_discount_pct"]) == (150.0, 20.0)
    assert row["avg_sentiment_score"] == pytest.approx(-0.1)


def test_reviews_without_id_or_text_are_not_valid(spark):
    # Made-up reviews for the test.
    rows = [("r1", "fine"), ("", "fine"), (None, "fine"), ("r2", " \t"), ("r3", None)]
    df = spark.createDataFrame(rows, "review_id string, body string")
    assert [r["review_id"] for r in reviews.valid_reviews(df).collect()] == ["r1"]


def test_value_score_uses_the_median_for_missing_prices(spark):
    base = spark.createDataFrame([
        ("p1", 1, "Cabin bag", 400.0, 4.0, 10.0), ("p2", 2, "Trolley", 800.0, None, None), ("p3", 3, "Bag", None, 5.0, 0.0)],
        "asin string, seq long, title string, current_price double, rating double, discount_pct double")
    sentiment = spark.createDataFrame([("p1", 0.5, 1.0, 0.0, 3)], "asin string, avg_sentiment_score double, "
                                      "positive_share double, negative_share double, visible_review_samples long")
    got = {r["asin"]: r["value_for_money_score"] for r in summaries.product_measures(base, sentiment).collect()}
    assert got == {"p1": pytest.approx(25 + 40 + 2 - 1), "p2": pytest.approx(-2), "p3": pytest.approx(50 - 1.5)}


def test_sentiment_labels_differ_by_score(spark):
    df = spark.createDataFrame([(0.9,), (0.0,), (-0.9,), (None,)], "s double")
    labels = [r[0] for r in df.select(views.sentiment_label(F.col("s"))).collect()]
    assert labels[0] == "Strong positive" and len(set(labels[:3])) == 3 and labels[3] == labels[1]
