from pyspark.sql import functions as F

from shelfscope.operators.views import Views, facet_bounds, facet_values

PS = ("asin string, seq long, brand string, title string, current_price double, discount_pct double, "
      "rating double, size_segment string, luggage_type string, avg_sentiment_score double, review_summary string, "
      "top_praise_themes string, top_complaint_themes string, products_tracked long")


def _views(spark, selections):
    products = spark.createDataFrame([
        ("a1", 1, "B1", "Alpha", 1000.0, 10.0, 4.5, "Cabin", "Suitcase", 0.5, "s", "p", "c", 1),
        ("a2", 2, "B1", "Beta", None, None, None, None, "Backpack", None, None, None, None, 1),
        ("a3", 3, "B2", "Alpha", 5000.5, 20.0, 3.0, "Large", None, 0.1, "s", "p", "c", 1),
        ("a4", 4, "B2", "Gamma", 2500.0, 5.0, 4.0, "Medium", "Hard Case", -0.3, "s", "p", "c", 1),
    ], PS)
    reviews = spark.createDataFrame([
        (10, "a1", "B1", 0.5, "Positive", 5.0, "t", "b", "d", True),
        (11, "a1", "B1", -0.5, "Negative", 1.0, "t", "b", "d", False),
        (12, "a3", "B2", 0.1, "Neutral", 3.0, "t", "b", "d", True),
        (13, "a3", "B2", 0.3, "Positive", 4.0, "t", "b", "d", True),
        (14, "zz", "B1", 0.3, "Positive", 4.0, "t", "b", "d", True),
    ], "seq long, asin string, brand string, sentiment_score double, sentiment_bucket string, rating double, "
       "title string, body string, review_date string, verified_purchase boolean")
    brands = spark.createDataFrame([("B1", 1, 1000.0, 5.0, 10.0, 4.5, 0.5, 3.0, "p", "c"),
                                    ("B2", 2, 3750.25, 5.0, 12.5, 3.5, -0.1, 2.0, "p", "c")],
                                   "brand string, products_tracked long, avg_price double, avg_list_price double, "
                                   "avg_discount_pct double, avg_rating double, avg_sentiment_score double, "
                                   "value_for_money_score double, top_praise_themes string, "
                                   "top_complaint_themes string")
    aspects = spark.createDataFrame([("B1", "wheels", 0.2), ("B2", "handle", 0.4)],
                                    "brand string, aspect string, avg_sentiment_score double")
    overview = spark.createDataFrame([(2,)], "brands_tracked long")
    sel = spark.createDataFrame(selections, "sel_id long, brands array<string>, price_min double, "
                                "price_max double, min_rating double, sizes array<string>, types array<string>, "
                                "buckets array<string>, drill_title string")
    tables = {"catalog": products, "product_summary": products, "reviews_enriched": reviews, "brand_summary": brands,
              "aspect_summary": aspects, "overview": overview}
    return Views(sel, tables.__getitem__)


def test_filters_follow_selection_rules(spark):
    v = _views(spark, [
        (1, ["B1", "B2", "B1"], 0.0, 5000.0, 0.0, [], [], ["Positive", "Negative", "Neutral"], "Alpha"),
        (2, [], 0.0, 99999.0, 0.0, [], [], ["Positive"], None),
        (3, ["B1", "B2"], 0.0, 99999.0, 0.0, ["Cabin", "Large"], [], [], "nope"),
        (4, ["Nobody"], 0.0, 10.0, 0.0, [], ["Backpack"], ["Positive"], None),
    ])
    fp = {(r["sel_id"], r["asin"]) for r in v.filter_products().collect()}
    # 5000.5 is above the 5000 ceiling; a null price counts as 0; a duplicate brand counts once.
    assert fp == {(1, "a1"), (1, "a2"), (1, "a4"), (3, "a1"), (3, "a3")}
    fr = {(r["sel_id"], r["seq"]) for r in v.filter_reviews().collect()}
    assert fr == {(1, 10), (1, 11)}
    kpis = {r["sel_id"]: r for r in v.filtered_kpis().collect()}
    assert kpis[2]["products"] == 0 and kpis[2]["reviews"] == 0 and kpis[2]["brands_tracked"] == 2
    assert kpis[1]["filtered_brands"] == 2 and kpis[1]["reviews"] == 2
    assert kpis[1]["avg_sentiment"] == 0.0
    drilled = {r["sel_id"]: r["asin"] for r in v.drilled_products().collect()}
    assert drilled == {1: "a1"}
    mix = {(r["sel_id"], r["sentiment_bucket"]): r["review_count"] for r in v.sentiment_mix().collect()}
    assert mix == {(1, "Positive"): 1, (1, "Negative"): 1, (1, "Neutral"): 0}
    bv = {(r["sel_id"], r["brand"]): r for r in v.brand_view().collect()}
    assert bv[(3, "B2")]["filtered_products"] == 1
    assert bv[(1, "B2")]["filtered_products"] == 1 and bv[(1, "B2")]["filtered_avg_price"] == 2500.0
    titles = sorted((r["sel_id"], r["title_rank"], r["title"]) for r in v.product_titles().collect())
    assert [t for s, _, t in titles if s == 1] == ["Alpha", "Beta", "Gamma"]
    pivot = {(r["sel_id"], r["aspect"], r["brand"]): r["avg_sentiment_score"] for r in v.aspect_pivot().collect()}
    assert pivot[(1, "wheels", "B2")] == 0.0 and pivot[(1, "handle", "B2")] == 0.4
    assert not [k for k in pivot if k[0] in (2, 4)]
    card = v.product_card().collect()
    assert card[0]["price"] == "Rs 1,000" and card[0]["discount"] == "10.0%" and card[0]["rating"] == "4.5"
    assert card[0]["sentiment_label"] == "Strong positive"


def test_facets(spark):
    v = _views(spark, [(1, ["B1"], 0.0, 1.0, 0.0, [], [], [], None)])
    vals = {(r["facet"], r["position"]): r["value"] for r in facet_values(v.catalog).collect()}
    assert vals[("brand", 1)] == "B1" and vals[("size_segment", 1)] == "Cabin"
    assert ("luggage_type", 4) not in vals
    b = facet_bounds(v.catalog).first()
    assert (b["price_min"], b["price_max"], b["rating_min"]) == (0, 5000, 0.0)
    assert facet_bounds(v.catalog.filter(F.col("current_price").isNotNull())).first()["price_min"] == 1000
