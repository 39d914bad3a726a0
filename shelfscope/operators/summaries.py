"""Product, brand and overview tables.

Every product-level input (products, per-product review measures, themes) is
keyed by asin and has one row per product, so these joins shuffle only
product-scale data; review-scale work is aggregated before it is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.config import ValueWeights
from shelfscope.operators import classify, dedup, pricing

SENTIMENT_MEASURES = ("avg_sentiment_score", "positive_share", "negative_share", "visible_review_samples")


def base_products(products: DataFrame) -> DataFrame:
    """First row per asin with the discount backfilled."""
    return pricing.backfill_discount(dedup.dedup_products(products))


def catalog(base: DataFrame) -> DataFrame:
    """Products with type, size and material: all that product filters read."""
    return classify.classify(base)


def join_product_sentiment(base: DataFrame, per_product: DataFrame) -> DataFrame:
    """Products with their review measures; unreviewed products keep nulls."""
    return base.join(per_product, "asin", "left")


def product_measures(base: DataFrame, per_product: DataFrame, weights: ValueWeights = ValueWeights()) -> DataFrame:
    """All product columns, classes, review measures, price band and value score."""
    cols = base.columns
    # Ranks read their input several times, so review measures are joined after them.
    ranked = pricing.price_band(pricing.price_rank(catalog(base)))
    median = pricing.median_price(ranked).select("median_price")
    measured = join_product_sentiment(ranked, per_product)
    valued = measured.join(F.broadcast(median), how="cross").withColumn(
        "value_for_money_score", pricing.value_for_money(measured, F.col("median_price"), weights))
    return valued.select(*cols, "luggage_type", "size_segment", "material", *SENTIMENT_MEASURES,
                         "price_band", "value_for_money_score")


def attach_product_themes(measures: DataFrame, product_themes: DataFrame) -> DataFrame:
    """Product measures with praise, complaint and summary texts.

    ``product_themes`` has one row per asin, so a reader that uses no theme
    column lets the optimizer drop this join and the theme mining under it.
    """
    return measures.join(product_themes, "asin", "left").select(
        *measures.columns, "top_praise_themes", "top_complaint_themes", "review_summary")


def brand_rollup(summary: DataFrame) -> DataFrame:
    """Per product brand: count, mean prices, discount, rating, summed review
    counts (0 when all are null), mean of product sentiment means, mean value."""
    return summary.groupBy("brand").agg(
        F.count(F.lit(1)).alias("products_tracked"),
        F.avg("current_price").alias("avg_price"),
        F.avg("list_price").alias("avg_list_price"),
        F.avg("discount_pct").alias("avg_discount_pct"),
        F.avg("rating").alias("avg_rating"),
        F.coalesce(F.sum("review_count"), F.lit(0)).cast("bigint").alias("total_review_count"),
        F.avg("avg_sentiment_score").alias("avg_sentiment_score"),
        F.avg("value_for_money_score").alias("value_for_money_score"),
    )


def join_brand_themes(brands: DataFrame, brand_themes: DataFrame, shares: DataFrame) -> DataFrame:
    """Product brands with review themes and shares; review-only brands drop out."""
    return brands.select("brand").join(brand_themes, "brand", "left").join(shares, "brand", "left").select(
        "brand", "top_praise_themes", "top_complaint_themes", "positive_review_share", "negative_review_share")


def join_brand_risk(brands: DataFrame, risk: DataFrame) -> DataFrame:
    return brands.select("brand").join(risk, "brand", "left").select(
        "brand", F.coalesce(F.col("durability_negative_share"), F.lit(0.0)).alias("durability_negative_share"))


def brand_summary(rollup: DataFrame, brand_themes: DataFrame, shares: DataFrame, risk: DataFrame) -> DataFrame:
    """Brand tables are one row per brand: small, so the joins stay cheap."""
    return (
        rollup.join(brand_themes, "brand", "left").join(shares, "brand", "left").join(risk, "brand", "left")
        .select(
            "brand", "products_tracked", "avg_price", "avg_list_price", "avg_discount_pct", "avg_rating",
            "total_review_count", "avg_sentiment_score", "value_for_money_score", "top_praise_themes",
            "top_complaint_themes", "positive_review_share", "negative_review_share",
            F.coalesce(F.col("durability_negative_share"), F.lit(0.0)).alias("durability_negative_share"),
        )
    )


def overview(base: DataFrame, enriched: DataFrame) -> DataFrame:
    """One row: distinct brands, products and reviews, review-weighted mean
    score, mean price and mean discount."""
    prod = base.agg(
        F.count_distinct("brand").alias("brands_tracked"),
        F.count(F.lit(1)).alias("products_tracked"),
        F.avg("current_price").alias("avg_price"),
        F.avg("discount_pct").alias("avg_discount_pct"),
    )
    rev = enriched.agg(
        F.count(F.lit(1)).alias("visible_reviews_analyzed"),
        F.avg("sentiment_score").alias("avg_sentiment_score"),
    )
    return prod.crossJoin(rev).select(
        F.col("brands_tracked").cast("bigint"), F.col("products_tracked").cast("bigint"),
        F.col("visible_reviews_analyzed").cast("bigint"), "avg_sentiment_score", "avg_price", "avg_discount_pct",
    )
