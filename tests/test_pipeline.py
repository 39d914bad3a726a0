import os

from pyspark.sql import functions as F

from shelfscope.operators import insights
from shelfscope.plans import jobs
from shelfscope.plans.analysis import Analysis
from shelfscope.sources import storage
from shelfscope.sources.tables import Inputs


def _analysis(spark, folder):
    t = Inputs(spark, folder)
    return Analysis(t.products, t.reviews, t.lexicon, t.aspect_keywords, t.theme_stopwords)


def test_run_writes_six_tables_and_reruns_the_same(spark, odd, scratch):
    first = {n: df.count() for n, df in _analysis(spark, odd).run(f"{scratch}/first").items()}
    again = {n: df.count() for n, df in _analysis(spark, odd).run(f"{scratch}/again").items()}
    assert first == again
    t = Inputs(spark, odd)
    assert first["product_summary"] == t.products.select("asin").distinct().count()
    assert first["reviews_enriched"] == t.reviews.select("asin", "review_id").distinct().count()
    assert first["brand_summary"] == t.products.dropDuplicates(["asin"]).select("brand").distinct().count()
    assert first["overview"] == 1
    assert first["agent_insights"] in (5, 6)
    assert sorted(os.listdir(f"{scratch}/first")) == sorted(first)


def test_lazy_and_written_paths_agree(spark, small, scratch):
    written = _analysis(spark, small).run(scratch)["brand_summary"]
    lazy = jobs.analysis(spark, small).brand_summary
    cols = ["brand", "products_tracked", "total_review_count", "top_praise_themes", "top_complaint_themes"]
    assert sorted(written.select(cols).collect()) == sorted(lazy.select(cols).collect())
    diff = written.alias("w").join(lazy.alias("l"), "brand").filter(
        F.abs(F.col("w.value_for_money_score") - F.col("l.value_for_money_score")) > 1e-9)
    assert diff.count() == 0


def test_leaders_rank_nulls_last_and_ties_by_brand(spark):
    df = spark.createDataFrame(
        [("B", 10.0, None, 1.0, 5.0, 0.0, 4.0), ("A", 10.0, 0.2, 1.0, None, 0.0, 4.25),
         ("C", 2.0, 0.1, 3.0, 1.0, 0.0, 3.0)],
        "brand string, avg_price double, avg_sentiment_score double, value_for_money_score double, "
        "avg_discount_pct double, durability_negative_share double, avg_rating double")
    got = {r["insight_type"]: r["brand"] for r in insights.brand_leaders(df).collect()}
    assert got == {"Positioning": "A", "Sentiment Lead": "A", "Value": "C", "Promotion Dependence": "B",
                   "Risk": "A"}
    counts = spark.createDataFrame([("Z", 3), ("Y", 3), ("X", 1)], "brand string, anomaly_count long")
    assert insights.anomaly_leader(counts).first()["brand"] == "Y"
    text = {r["insight_type"]: r["insight"] for r in insights.insight_text(df, counts).collect()}
    assert "(Rs 10)" in text["Positioning"]
    assert "solid 4.25 star average" in text["Sentiment Lead"]
    assert "markdown of 5.0%" in text["Promotion Dependence"]
    assert text["Anomaly"].startswith("Y has the most")
    empty = df.filter(F.lit(False))
    assert insights.insights(empty, counts).count() == 0


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_readers_without_theme_columns_skip_theme_mining(spark, small):
    a = _analysis(spark, small)
    themed = a.product_summary
    assert "phrase" in _plan(themed.select("asin", "top_praise_themes"))
    assert "phrase" not in _plan(themed.select("asin", "brand", "current_price", "luggage_type"))
    assert "phrase" not in _plan(a.brand_rollup)
    views = jobs.views(spark, small)
    assert "phrase" not in _plan(views.filter_reviews())
    assert "phrase" not in _plan(views.product_titles())


def test_product_views_need_no_reviews(spark, small, scratch):
    for name in ("products", "view_selections"):
        getattr(Inputs(spark, small), name).write.parquet(f"{scratch}/{name}.parquet")
    for job in (jobs.facet_values, jobs.facet_bounds, jobs.filter_products, jobs.product_titles):
        assert job(spark, scratch).count() == job(spark, small).count() > 0


def test_earlier_results_stay_readable(spark, odd):
    before = jobs.overview(spark, odd)
    jobs.run_analysis(spark, odd)
    assert before.count() == 1


def test_snapshots_with_one_name_stay_apart(spark):
    assert storage.snapshot_dir(spark, "/a/2026/snap") != storage.snapshot_dir(spark, "/b/2027/snap")
    assert storage.snapshot_dir(spark, "/a/2026/snap") == storage.snapshot_dir(spark, "/a/2026/snap/")


def test_text_never_crosses_a_shuffle_for_its_score(spark, small):
    for job in (jobs.review_length, jobs.text_sentiment, jobs.hybrid_sentiment, jobs.aspect_tags):
        plan = _plan(job(spark, small))
        aggregate = next(line for line in plan.splitlines() if "Aggregate [seq" in line)
        assert "body" not in aggregate and "review_text" not in aggregate
