"""Declared schemas of the input and result tables, and their readers.

Schemas are always declared, never inferred, so a file with a drifted type
fails loudly instead of silently changing a result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


PRODUCTS = _schema(
    ("seq", LongType()),
    ("asin", StringType()),
    ("brand", StringType()),
    ("title", StringType()),
    ("product_url", StringType()),
    ("search_query", StringType()),
    ("current_price", DoubleType()),
    ("list_price", DoubleType()),
    ("discount_pct", DoubleType()),
    ("rating", DoubleType()),
    ("review_count", LongType()),
    ("badges", StringType()),
    ("bought_recently", StringType()),
    ("scraped_at_utc", TimestampType()),
)

REVIEWS = _schema(
    ("seq", LongType()),
    ("asin", StringType()),
    ("brand", StringType()),
    ("product_title", StringType()),
    ("review_id", StringType()),
    ("author", StringType()),
    ("rating", DoubleType()),
    ("title", StringType()),
    ("body", StringType()),
    ("review_date", StringType()),
    ("verified_purchase", BooleanType()),
    ("scraped_at_utc", TimestampType()),
)

PRODUCT_PAGES = _schema(
    ("page_id", LongType()),
    ("asin", StringType()),
    ("url", StringType()),
    ("html", StringType()),
    ("fetched_at", TimestampType()),
)

SEARCH_PAGES = _schema(
    ("seq", LongType()),
    ("brand", StringType()),
    ("page_no", IntegerType()),
    ("url", StringType()),
    ("html", StringType()),
    ("fetched_at", TimestampType()),
)

LEXICON = _schema(("token", StringType()), ("valence", DoubleType()))

ASPECT_KEYWORDS = _schema(
    ("aspect_rank", IntegerType()),
    ("aspect", StringType()),
    ("keyword", StringType()),
)

THEME_STOPWORDS = _schema(("word", StringType()))

VIEW_SELECTIONS = _schema(
    ("sel_id", LongType()),
    ("brands", ArrayType(StringType())),
    ("price_min", DoubleType()),
    ("price_max", DoubleType()),
    ("min_rating", DoubleType()),
    ("sizes", ArrayType(StringType())),
    ("types", ArrayType(StringType())),
    ("buckets", ArrayType(StringType())),
    ("drill_title", StringType()),
)

# Result tables written by the analysis.
REVIEWS_ENRICHED = StructType(
    REVIEWS.fields
    + _schema(
        ("review_text", StringType()),
        ("text_sentiment", DoubleType()),
        ("rating_adjustment", DoubleType()),
        ("sentiment_score", DoubleType()),
        ("sentiment_bucket", StringType()),
        ("aspects", ArrayType(StringType())),
        ("review_length", LongType()),
    ).fields
)

PRODUCT_SUMMARY = StructType(
    PRODUCTS.fields
    + _schema(
        ("luggage_type", StringType()),
        ("size_segment", StringType()),
        ("material", StringType()),
        ("avg_sentiment_score", DoubleType()),
        ("positive_share", DoubleType()),
        ("negative_share", DoubleType()),
        ("visible_review_samples", LongType()),
        ("price_band", StringType()),
        ("value_for_money_score", DoubleType()),
        ("top_praise_themes", StringType()),
        ("top_complaint_themes", StringType()),
        ("review_summary", StringType()),
    ).fields
)

BRAND_SUMMARY = _schema(
    ("brand", StringType()),
    ("products_tracked", LongType()),
    ("avg_price", DoubleType()),
    ("avg_list_price", DoubleType()),
    ("avg_discount_pct", DoubleType()),
    ("avg_rating", DoubleType()),
    ("total_review_count", LongType()),
    ("avg_sentiment_score", DoubleType()),
    ("value_for_money_score", DoubleType()),
    ("top_praise_themes", StringType()),
    ("top_complaint_themes", StringType()),
    ("positive_review_share", DoubleType()),
    ("negative_review_share", DoubleType()),
    ("durability_negative_share", DoubleType()),
)

ASPECT_SUMMARY = _schema(
    ("brand", StringType()),
    ("aspect", StringType()),
    ("mentions", LongType()),
    ("avg_sentiment_score", DoubleType()),
    ("negative_share", DoubleType()),
)

OVERVIEW = _schema(
    ("brands_tracked", LongType()),
    ("products_tracked", LongType()),
    ("visible_reviews_analyzed", LongType()),
    ("avg_sentiment_score", DoubleType()),
    ("avg_price", DoubleType()),
    ("avg_discount_pct", DoubleType()),
)

AGENT_INSIGHTS = _schema(
    ("ordinal", LongType()),
    ("brand", StringType()),
    ("insight_type", StringType()),
    ("insight", StringType()),
)

INPUT_SCHEMAS: dict[str, StructType] = {
    "products": PRODUCTS,
    "reviews": REVIEWS,
    "product_pages": PRODUCT_PAGES,
    "search_pages": SEARCH_PAGES,
    "lexicon": LEXICON,
    "aspect_keywords": ASPECT_KEYWORDS,
    "theme_stopwords": THEME_STOPWORDS,
    "view_selections": VIEW_SELECTIONS,
}

RESULT_SCHEMAS: dict[str, StructType] = {
    "reviews_enriched": REVIEWS_ENRICHED,
    "product_summary": PRODUCT_SUMMARY,
    "brand_summary": BRAND_SUMMARY,
    "aspect_summary": ASPECT_SUMMARY,
    "overview": OVERVIEW,
    "agent_insights": AGENT_INSIGHTS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(os.path.join(folder, f"{name}.parquet"))


class Inputs:
    """Lazy access to the input tables of one snapshot folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_SCHEMAS:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)
