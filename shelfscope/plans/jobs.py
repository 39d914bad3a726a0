"""Runnable jobs: each takes a SparkSession and the folder holding the input
tables (``<folder>/<table>.parquet``) and returns a DataFrame.

Jobs that write tables let them replace the earlier ones under
``storage.snapshot_dir(spark, folder)`` and return what they wrote, read back;
``storage.latest`` finds them there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import DEFAULT
from shelfscope.functions import text
from shelfscope.operators import classify, dedup, pricing, reviews, sentiment, summaries, themes
from shelfscope.plans.analysis import Analysis, row_counts
from shelfscope.sources import storage
from shelfscope.sources.tables import REVIEWS, Inputs


def analysis(spark: SparkSession, folder: str, materialize: bool = False) -> Analysis:
    t = Inputs(spark, folder)
    return Analysis(t.products, t.reviews, t.lexicon, t.aspect_keywords, t.theme_stopwords, DEFAULT, materialize)


def _texts(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.with_review_text(Inputs(spark, folder).reviews)


def results_at(spark: SparkSession, folder: str) -> str:
    """The location of the analysis results of a snapshot."""
    return f"{storage.snapshot_dir(spark, folder)}/analysis"


def ingested_at(spark: SparkSession, folder: str) -> str:
    """The location of the products and reviews built from a snapshot's stored pages."""
    return f"{storage.snapshot_dir(spark, folder)}/ingested"


def csv_at(spark: SparkSession, folder: str) -> str:
    """The location of a snapshot's tables as CSV."""
    return f"{storage.snapshot_dir(spark, folder)}/csv"


def _written(spark: SparkSession, folder: str, name: str, df: DataFrame) -> DataFrame:
    return storage.replace_tables(results_at(spark, folder), {name: df})[name]


# Review text and scores -----------------------------------------------------
# Copies are removed last, so that only results are shuffled, not the text.

def review_text(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.distinct_rows(_texts(spark, folder).select("seq", "asin", "review_id", "review_text"))


def text_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    scored = sentiment.text_sentiment(_texts(spark, folder), Inputs(spark, folder).lexicon)
    return dedup.distinct_rows(scored.select("seq", "asin", "review_id", "text_sentiment"))


def hybrid_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    t = Inputs(spark, folder)
    scored = sentiment.text_sentiment(_texts(spark, folder), t.lexicon).select(
        "seq", "asin", "brand", "rating", "text_sentiment")
    return sentiment.blend(dedup.distinct_rows(scored)).select(
        "seq", "asin", "brand", "rating", "text_sentiment", "rating_adjustment", "sentiment_score", "sentiment_bucket")


def sentiment_bucket(spark: SparkSession, folder: str) -> DataFrame:
    return hybrid_sentiment(spark, folder).select("seq", "sentiment_score", "sentiment_bucket")


def aspect_tags(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.operators import aspects
    tagged = aspects.tag_aspects(_texts(spark, folder), Inputs(spark, folder).aspect_keywords)
    return dedup.distinct_rows(tagged.select("seq", "asin", "aspects"))


def review_length(spark: SparkSession, folder: str) -> DataFrame:
    r = Inputs(spark, folder).reviews
    return dedup.distinct_rows(r.select("seq", text.word_count(F.col("body")).alias("review_length")))


def normalize_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.distinct_rows(_texts(spark, folder).select(
        "seq", text.normalized_text(F.col("review_text")).alias("normalized_text")))


def reviews_enriched(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "reviews_enriched", analysis(spark, folder).reviews_enriched)


def aspect_mentions(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).aspect_mentions


def rating_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).rating_anomalies


def anomaly_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).anomaly_counts


def valid_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.distinct_rows(reviews.valid_reviews(Inputs(spark, folder).reviews))


def dedup_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_reviews(Inputs(spark, folder).reviews)


def star_sentiment_model(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.operators import star_model
    return star_model.star_sentiment(reviews.with_review_text(dedup_reviews(spark, folder)))


def sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.operators import trends
    return trends.sentiment_trend(analysis(spark, folder).reviews_enriched, Inputs(spark, folder).aspect_keywords)


def review_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Daily review counts, from the stored reviews read as a stream up to its present end."""
    from shelfscope.streaming import review_monitor as monitor
    location = storage.new_run(f"{storage.snapshot_dir(spark, folder)}/monitor")
    # As a pattern, since a plain path to a stream can't name a single file.
    arriving = spark.readStream.schema(REVIEWS).parquet(f"{folder}/{{reviews}}.parquet")
    monitor.start(arriving, Inputs(spark, folder).lexicon, location, availableNow=True).awaitTermination()
    return monitor.daily_counts(spark, location)


# Products -------------------------------------------------------------------

def dedup_products(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.dedup_products(Inputs(spark, folder).products)


def discount_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.base_products(Inputs(spark, folder).products).select("asin", "discount_pct")


def _ranked_products(spark: SparkSession, folder: str) -> DataFrame:
    products = dedup.dedup_products(Inputs(spark, folder).products)
    return pricing.price_rank(products.select("asin", "current_price", "seq"))


def median_price(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.median_price(_ranked_products(spark, folder))


def price_rank(spark: SparkSession, folder: str) -> DataFrame:
    return _ranked_products(spark, folder).select("asin", "current_price", "price_rank")


def price_band(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.price_band(_ranked_products(spark, folder)).select("asin", "price_rank", "price_band")


def value_for_money(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).product_measures.select("asin", "value_for_money_score")


def product_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).product_sentiment


def classify_type(spark: SparkSession, folder: str) -> DataFrame:
    p = Inputs(spark, folder).products
    return p.select("seq", "asin", classify.luggage_type(F.col("title")).alias("luggage_type"))


def classify_size(spark: SparkSession, folder: str) -> DataFrame:
    p = Inputs(spark, folder).products
    return p.select("seq", "asin", classify.size_segment(F.col("title")).alias("size_segment"))


def classify_material(spark: SparkSession, folder: str) -> DataFrame:
    p = Inputs(spark, folder).products
    return p.select("seq", "asin", classify.material(F.col("title")).alias("material"))


def product_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "product_summary", analysis(spark, folder, materialize=True).product_summary)


def join_product_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    a = analysis(spark, folder)
    return summaries.join_product_sentiment(a.base_products, a.product_sentiment).select(
        "asin", "brand", *summaries.SENTIMENT_MEASURES)


def join_product_themes(spark: SparkSession, folder: str) -> DataFrame:
    a = analysis(spark, folder)
    return a.base_products.select("asin").join(a.product_themes, "asin", "left")


def sentiment_label(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.operators import views
    s = analysis(spark, folder).product_measures
    return s.select("asin", "avg_sentiment_score", views.sentiment_label(F.col("avg_sentiment_score"))
                    .alias("sentiment_label"))


def price_history(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.operators import trends
    return trends.price_history(Inputs(spark, folder).products)


def closest_rivals(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.operators import rivals
    return rivals.closest_rivals(analysis(spark, folder).product_measures)


def variant_families(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.operators import families
    t = Inputs(spark, folder)
    return families.variant_families(t.products, t.reviews)


# Brands, aspects, overview --------------------------------------------------

def brand_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).brand_rollup


def brand_review_shares(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).brand_review_shares


def durability_risk(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).durability_risk


def aspect_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "aspect_summary", analysis(spark, folder).aspect_summary)


def overview(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "overview", analysis(spark, folder).overview)


def join_brand_themes(spark: SparkSession, folder: str) -> DataFrame:
    a = analysis(spark, folder, materialize=True)
    return summaries.join_brand_themes(a.base_products.select("brand").distinct(), a.brand_themes, a.brand_review_shares)


def join_brand_risk(spark: SparkSession, folder: str) -> DataFrame:
    a = analysis(spark, folder)
    return summaries.join_brand_risk(a.base_products.select("brand").distinct(), a.durability_risk)


def brand_summary(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "brand_summary", analysis(spark, folder, materialize=True).brand_summary)


# Themes ---------------------------------------------------------------------

def theme_corpus(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).theme_corpus


def review_ngrams(spark: SparkSession, folder: str) -> DataFrame:
    a = analysis(spark, folder)
    return themes.review_ngrams(a.theme_corpus, a.theme_stopwords, a.cfg.themes)


def phrase_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).phrase_counts


def phrase_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).phrase_ranking


def top_phrases(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).top_phrases


def distinctive_themes(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases that set each brand's praise and complaints apart from those of other brands."""
    a = analysis(spark, folder)
    return themes.distinctive_themes(a.theme_corpus, a.theme_stopwords, a.cfg.themes)


def product_themes(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).product_themes


def brand_themes(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).brand_themes


def review_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analysis(spark, folder).product_themes.select("asin", "review_summary")


# Insights -------------------------------------------------------------------

def brand_leaders(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.operators import insights
    return insights.brand_leaders(analysis(spark, folder, materialize=True).brand_summary).select("insight_type", "brand", "measure")


def anomaly_leader(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.operators import insights
    return insights.anomaly_leader(analysis(spark, folder).anomaly_counts)


def insight_text(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.operators import insights
    a = analysis(spark, folder, materialize=True)
    return insights.insight_text(a.brand_summary, a.anomaly_counts)


def insights(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, folder, "agent_insights", analysis(spark, folder, materialize=True).agent_insights)


def _run(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return analysis(spark, folder).replace_results(results_at(spark, folder))


def run_analysis(spark: SparkSession, folder: str) -> DataFrame:
    """Write all six result tables and report their row counts."""
    return row_counts(_run(spark, folder))


# Dashboard views ------------------------------------------------------------

def views(spark: SparkSession, folder: str, materialize: bool = False) -> "Views":
    """Views over an analysis of ``folder``, of which each view plans only what it reads."""
    from shelfscope.operators.views import Views

    def table(name: str) -> DataFrame:
        return _catalog(spark, folder) if name == "catalog" else analysis(spark, folder, materialize).table(name)

    return Views(Inputs(spark, folder).view_selections, table)


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    return summaries.catalog(summaries.base_products(Inputs(spark, folder).products))


def filter_products(spark: SparkSession, folder: str) -> DataFrame:
    return views(spark, folder).filter_products()


def filter_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return views(spark, folder).filter_reviews()


def brand_view(spark: SparkSession, folder: str) -> DataFrame:
    return views(spark, folder, materialize=True).brand_view().select(
        "sel_id", "brand", "avg_discount_pct", "avg_sentiment_score", "value_for_money_score",
        "filtered_products", "filtered_avg_price")


def filtered_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return views(spark, folder).filtered_kpis()


def aspect_pivot(spark: SparkSession, folder: str) -> DataFrame:
    return views(spark, folder).aspect_pivot()


def discount_ranking(spark: SparkSession, folder: str) -> DataFrame:
    return views(spark, folder, materialize=True).discount_ranking()


def brand_comparison(spark: SparkSession, folder: str) -> DataFrame:
    return views(spark, folder, materialize=True).brand_comparison()


def product_titles(spark: SparkSession, folder: str) -> DataFrame:
    return views(spark, folder).product_titles()


def product_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    return views(spark, folder).product_drilldown()


def sentiment_mix(spark: SparkSession, folder: str) -> DataFrame:
    return views(spark, folder).sentiment_mix()


def review_excerpts(spark: SparkSession, folder: str) -> DataFrame:
    return views(spark, folder).review_excerpts()


def product_card(spark: SparkSession, folder: str) -> DataFrame:
    return views(spark, folder, materialize=True).product_card()


def facet_values(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.operators.views import facet_values as facets
    return facets(_catalog(spark, folder))


def facet_bounds(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.operators.views import facet_bounds as bounds
    return bounds(_catalog(spark, folder))


# Ingest from stored pages -----------------------------------------------------

def _ingest(spark: SparkSession, folder: str, materialize: bool = False):
    from shelfscope.plans.refresh import Ingest
    t = Inputs(spark, folder)
    return Ingest(lambda: t.search_pages, lambda: t.product_pages, DEFAULT.ingest, materialize)


def extract_listings(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).cards


def search_share(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.operators import trends
    return trends.search_share(_ingest(spark, folder, materialize=True).cards, Inputs(spark, folder).search_pages)


def listing_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What became of every result card, counted by brand."""
    from shelfscope.operators import ingest
    t = Inputs(spark, folder)
    return ingest.listing_audit(_ingest(spark, folder).cards, t.search_pages, t.product_pages)


def eligible_listings(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).eligible.select("seq", "card_pos", "brand", "asin", "title", "href")


def dedup_listings(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).per_page.select("seq", "card_pos", "brand", "asin", "title", "href")


def cap_listings(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).capped.select("brand", "listing_rank", "seq", "card_pos", "asin", "title")


def canonical_urls(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).kept.select("brand", "listing_rank", "product_url", "search_query")


def listing_badges(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).kept.select(
        "brand", "listing_rank", F.col("badges_text").alias("badges"), "bought_recently")


def extract_product_details(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).details.select(
        "page_id", "asin", "fetched_at", "title", "current_price", "list_price", "discount_pct", "rating",
        "review_count")


def listing_discount(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).details.select("page_id", "discount_pct")


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.functions import fields
    d = _ingest(spark, folder).details
    return d.select("page_id", F.posexplode("offscreen").alias("node_pos", "raw")).select(
        "page_id", (F.col("node_pos") + 1).cast("bigint").alias("node_pos"), "raw",
        fields.clean_price(F.col("raw")).alias("price"))


def clean_counts(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.functions import fields
    d = _ingest(spark, folder).details.filter(F.col("count_text").isNotNull())
    return d.select("page_id", F.col("count_text").alias("raw"), fields.clean_count(F.col("count_text"))
                    .alias("review_count"))


def clean_ratings(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.functions import fields
    d = _ingest(spark, folder).details.filter(F.col("rating_text").isNotNull())
    return d.select("page_id", F.col("rating_text").alias("raw"), fields.clean_rating(F.col("rating_text"))
                    .alias("rating"))


def clean_text_fields(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.functions import fields
    d = _ingest(spark, folder).details.filter(F.col("title_raw").isNotNull())
    return d.select("page_id", fields.clean_title(F.col("title_raw")).alias("title"))


def cap_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).nodes.select("page_id", "node_pos", "node_id")


def extract_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).valid


def merge_listing_details(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest(spark, folder).merged.select(
        "brand", "listing_rank", "asin", "title", "current_price", "list_price", "discount_pct", "rating",
        "review_count", "scraped_at_utc")


def ingest_products(spark: SparkSession, folder: str) -> DataFrame:
    products = _ingest(spark, folder).products()
    return storage.replace_tables(ingested_at(spark, folder), {"products": products})["products"]


def ingest_reviews(spark: SparkSession, folder: str) -> DataFrame:
    reviews = _ingest(spark, folder, materialize=True).reviews()
    return storage.replace_tables(ingested_at(spark, folder), {"reviews": reviews})["reviews"]


def refresh_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Products and reviews of all brands without limits, and how many reviews each product has."""
    from shelfscope.plans.refresh import refresh_catalog as refresh
    t = Inputs(spark, folder)
    return refresh(t.search_pages, t.product_pages, f"{storage.snapshot_dir(spark, folder)}/catalog")


def union_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Merged listing records of all brands in batch order, before deduplication."""
    from shelfscope.operators import ingest
    job = _ingest(spark, folder)
    return ingest.ordered(job.merged, job.search_pages).select(
        F.col("_batch").alias("batch"), "brand", "listing_rank", "asin", "title", "current_price", "scraped_at_utc")


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.plans.refresh import full_refresh as refresh
    t = Inputs(spark, folder)
    return refresh(spark, t.search_pages, t.product_pages, t.lexicon, t.aspect_keywords, t.theme_stopwords,
                   f"{storage.snapshot_dir(spark, folder)}/refresh")


# Files ----------------------------------------------------------------------

def write_raw(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.plans.refresh import write_raw as write
    t = Inputs(spark, folder)
    return row_counts(write(t.products, t.reviews, csv_at(spark, folder)))


def scan_raw_csv(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.plans.refresh import scan_raw_csv as scan
    t = Inputs(spark, folder)
    return scan(t.products, t.reviews, csv_at(spark, folder))


def write_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """The six result tables as CSV folders (lists as JSON text), with row counts."""
    from shelfscope.config import RESULT_TABLES
    from shelfscope.sources import files
    results, location = _run(spark, folder), csv_at(spark, folder)
    run = storage.new_run(location)
    written = files.write_results({n: results[n] for n in RESULT_TABLES}, run, fmt="csv")
    storage.publish(spark, location, {n: f"{run}/{n}" for n in written})
    return row_counts(written)


def load_outputs(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.sources import files
    _run(spark, folder)
    return row_counts(files.load_latest(spark, results_at(spark, folder)))


def dashboard_views(spark: SparkSession, folder: str) -> DataFrame:
    from shelfscope.plans.dashboard import view_row_counts
    _run(spark, folder)
    return view_row_counts(Inputs(spark, folder).view_selections, results_at(spark, folder))
