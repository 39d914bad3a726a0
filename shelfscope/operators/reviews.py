"""The enriched review table and the review-level filters built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.config import DEFAULT, AnalysisConfig
from shelfscope.functions import text
from shelfscope.operators import aspects, dedup, sentiment


def with_review_text(reviews: DataFrame) -> DataFrame:
    return reviews.withColumn("review_text", text.review_text(F.col("title"), F.col("body")))


def score_reviews(reviews: DataFrame, lexicon: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Add review_text, text_sentiment, rating_adjustment, sentiment_score, sentiment_bucket."""
    scored = sentiment.text_sentiment(with_review_text(reviews), lexicon, rules=cfg.sentiment)
    return sentiment.blend(scored, cfg.blend)


def enrich_reviews(reviews: DataFrame, lexicon: DataFrame, aspect_keywords: DataFrame,
                   cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Deduplicate by (asin, review_id) and add text, scores, bucket, aspects and length.

    The deduplication is the only shuffle; everything after it is a narrow
    projection over the deduplicated rows.
    """
    base = dedup.dedup_reviews(reviews)
    scored = score_reviews(base, lexicon, cfg)
    tagged = aspects.tag_aspects(scored, aspect_keywords)
    return tagged.withColumn("review_length", text.word_count(F.col("body")))


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a non-empty id and a body holding non-white-space text."""
    return reviews.filter(
        F.col("review_id").isNotNull() & (F.col("review_id") != "") & text.has_text(F.col("body")))


def rating_anomalies(enriched: DataFrame) -> DataFrame:
    """Four or more stars with a Negative blended bucket."""
    return enriched.filter(
        (F.coalesce(F.col("rating"), F.lit(0.0)) >= 4) & (F.col("sentiment_bucket") == "Negative")
    ).select("seq", "asin", "brand", "review_id", "rating", "text_sentiment", "sentiment_score")


def anomaly_counts(anomalies: DataFrame) -> DataFrame:
    return anomalies.groupBy("brand").agg(F.count(F.lit(1)).alias("anomaly_count"))


def product_sentiment(enriched: DataFrame) -> DataFrame:
    """Per asin: mean score, Positive and Negative shares, count of non-null ids.

    Partial aggregation folds a very hot product's rows inside each map task,
    so its size never reaches a single reducer.
    """
    return enriched.groupBy("asin").agg(
        F.avg("sentiment_score").alias("avg_sentiment_score"),
        F.avg((F.col("sentiment_bucket") == "Positive").cast("double")).alias("positive_share"),
        F.avg((F.col("sentiment_bucket") == "Negative").cast("double")).alias("negative_share"),
        F.count("review_id").alias("visible_review_samples"),
    )


def brand_review_shares(enriched: DataFrame) -> DataFrame:
    return enriched.groupBy("brand").agg(
        F.avg((F.col("sentiment_bucket") == "Positive").cast("double")).alias("positive_review_share"),
        F.avg((F.col("sentiment_bucket") == "Negative").cast("double")).alias("negative_review_share"),
    )
