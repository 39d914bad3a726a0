"""The analysis: raw products and reviews in, six result tables out.

Data flow (each arrow a Spark job stage; shuffles happen at the keys named)::

    reviews  --dedup(asin, review_id)--> score, tag, count  = reviews_enriched
      reviews_enriched --explode--> aspect mentions --(brand, aspect)--> aspect_summary
      reviews_enriched --corpus, phrases--(asin, brand, bucket, phrase)--> ranked themes
    products --dedup(asin)--> backfill --join(per-asin measures)--> rank, band, value,
             themes = product_summary
      product_summary --(brand)--> rollup --join(themes, shares, risk)--> brand_summary
      product_summary, reviews_enriched --> overview
      brand_summary, anomalies --> agent_insights

``Analysis`` builds this graph lazily. ``run`` writes the two shared tables
first (reviews_enriched and product_summary) and reads them back, so the
later tables start from files rather than recomputing the review work.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.config import DEFAULT, RESULT_TABLES, AnalysisConfig
from shelfscope.operators import aspects, insights, reviews, summaries, themes
from shelfscope.sources.storage import new_run, publish, stable, write_table


#: What the tables built from scored reviews read of them.
SCORED = ("seq", "asin", "brand", "review_id", "rating", "review_text", "text_sentiment", "sentiment_score",
          "sentiment_bucket", "aspects")


class Analysis:
    """Lazily built analysis graph over one snapshot of the input tables."""

    def __init__(self, products: DataFrame, reviews_df: DataFrame, lexicon: DataFrame,
                 aspect_keywords: DataFrame, theme_stopwords: DataFrame, cfg: AnalysisConfig = DEFAULT,
                 materialize: bool = False):
        """With ``materialize``, scored reviews (``SCORED``) and accepted phrases are computed once and kept
        in the checkpoint folder. That pays where several tables read them; a single
        reader is better off with the plan, of which it computes only what it needs."""
        self.materialize = materialize
        self.products = products
        self.reviews = reviews_df
        self.lexicon = lexicon
        self.aspect_keywords = aspect_keywords
        self.theme_stopwords = theme_stopwords
        self.cfg = cfg

    # review side
    def _enriched(self) -> DataFrame:
        return reviews.enrich_reviews(self.reviews, self.lexicon, self.aspect_keywords, self.cfg)

    @cached_property
    def reviews_enriched(self) -> DataFrame:
        df = self._enriched()
        return stable(df.select(*SCORED)) if self.materialize else df

    @cached_property
    def aspect_mentions(self) -> DataFrame:
        return aspects.aspect_mentions(self.reviews_enriched)

    @cached_property
    def aspect_summary(self) -> DataFrame:
        return aspects.aspect_summary(self.aspect_mentions)

    @cached_property
    def durability_risk(self) -> DataFrame:
        return aspects.durability_risk(self.aspect_mentions)

    @cached_property
    def product_sentiment(self) -> DataFrame:
        return reviews.product_sentiment(self.reviews_enriched)

    @cached_property
    def brand_review_shares(self) -> DataFrame:
        return reviews.brand_review_shares(self.reviews_enriched)

    @cached_property
    def rating_anomalies(self) -> DataFrame:
        return reviews.rating_anomalies(self.reviews_enriched)

    @cached_property
    def anomaly_counts(self) -> DataFrame:
        return reviews.anomaly_counts(self.rating_anomalies)

    # themes
    @cached_property
    def theme_corpus(self) -> DataFrame:
        return themes.theme_corpus(self.reviews_enriched, self.cfg.themes)

    @cached_property
    def phrase_counts(self) -> DataFrame:
        return themes.phrase_counts(self.theme_corpus, self.theme_stopwords, self.cfg.themes)

    @cached_property
    def phrase_ranking(self) -> DataFrame:
        return themes.phrase_ranking(self.phrase_counts, self.cfg.themes)

    @cached_property
    def top_phrases(self) -> DataFrame:
        return themes.top_phrases(self.phrase_ranking, self.cfg.themes)

    def _phrases_of(self, level: str) -> DataFrame:
        """Accepted phrases of products ('asin') or of brands. Spark moves the filter below
        the counting, so the phrases of the other level are not counted for them."""
        df = self.top_phrases.where(F.col("level") == level)
        return stable(df) if self.materialize else df

    @cached_property
    def product_themes(self) -> DataFrame:
        return themes.product_themes(self.reviews_enriched, self._phrases_of("asin"))

    @cached_property
    def brand_themes(self) -> DataFrame:
        return themes.brand_themes(self.reviews_enriched, self._phrases_of("brand"))

    # product side
    @cached_property
    def base_products(self) -> DataFrame:
        return summaries.base_products(self.products)

    @cached_property
    def product_measures(self) -> DataFrame:
        """The product summary without themes."""
        return summaries.product_measures(self.base_products, self.product_sentiment, self.cfg.value)

    @cached_property
    def product_summary(self) -> DataFrame:
        """Readers that use no theme column never run the theme mining."""
        return summaries.attach_product_themes(self.product_measures, self.product_themes)

    @cached_property
    def brand_rollup(self) -> DataFrame:
        return summaries.brand_rollup(self.product_measures)

    @cached_property
    def brand_summary(self) -> DataFrame:
        return summaries.brand_summary(self.brand_rollup, self.brand_themes, self.brand_review_shares,
                                       self.durability_risk)

    @cached_property
    def overview(self) -> DataFrame:
        return summaries.overview(self.base_products, self.reviews_enriched)

    @cached_property
    def agent_insights(self) -> DataFrame:
        return insights.insights(self.brand_summary, self.anomaly_counts)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def run(self, out_dir: str) -> dict[str, DataFrame]:
        """Write the six result tables under the new folder ``out_dir``.

        The review table is written first, and every table is computed from
        those already written; the inputs are only read.
        """
        written: dict[str, DataFrame] = {}
        enriched = write_table(self._enriched(), os.path.join(out_dir, "reviews_enriched"))
        staged = Analysis(self.products, self.reviews, self.lexicon, self.aspect_keywords,
                          self.theme_stopwords, self.cfg)
        staged.__dict__["reviews_enriched"] = enriched
        staged.__dict__["top_phrases"] = stable(staged.top_phrases)
        written["reviews_enriched"] = enriched
        summary = write_table(staged.product_summary, os.path.join(out_dir, "product_summary"))
        staged.__dict__["product_summary"] = summary
        staged.__dict__["product_measures"] = summary
        written["product_summary"] = summary
        for name in RESULT_TABLES[2:]:
            written[name] = write_table(staged.table(name), os.path.join(out_dir, name))
            staged.__dict__[name] = written[name]
        return written

    def replace_results(self, location: str) -> dict[str, DataFrame]:
        """Write the six result tables, which replace the earlier ones at ``location`` once all are complete."""
        run = new_run(location)
        written = self.run(run)
        publish(self.products.sparkSession, location, {name: os.path.join(run, name) for name in written})
        return written


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """table_name, row_count for each written table, as one small DataFrame."""
    parts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
