"""Dashboard views: every view is computed for all stored selections at once.

A selection lists brands, a price range, a minimum rating, optional sizes and
types, review buckets and a product title to drill into. Selections are a
small configuration table: they are exploded to one row per (selection,
brand) and joined to products on brand. Reviews are joined to the products found,
and copied for each selection only after that join. Brand lists filter by
membership (an empty list matches nothing); empty size and type lists switch
those filters off.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.config import (
    LABEL_LEANING,
    LABEL_LEANING_AT,
    LABEL_MIXED,
    LABEL_NEGATIVE,
    LABEL_NEGATIVE_AT,
    LABEL_STRONG,
    LABEL_STRONG_AT,
)
from shelfscope.operators.insights import grouped_number, plain_number
from shelfscope.operators.ranking import ordered_number

BUCKETS = ("Positive", "Neutral", "Negative")

# Brand comparison columns and their display names.
COMPARISON_COLUMNS: tuple[tuple[str, str], ...] = (
    ("brand", "Brand"),
    ("products_tracked", "Products"),
    ("avg_price", "Avg price (Rs)"),
    ("avg_discount_pct", "Avg discount %"),
    ("avg_rating", "Avg rating"),
    ("avg_sentiment_score", "Sentiment"),
    ("value_for_money_score", "Value score"),
    ("top_praise_themes", "Top praise"),
    ("top_complaint_themes", "Top complaints"),
)


def sentiment_label(score: Column) -> Column:
    return (
        F.when(score >= LABEL_STRONG_AT, LABEL_STRONG)
        .when(score >= LABEL_LEANING_AT, LABEL_LEANING)
        .when(score <= LABEL_NEGATIVE_AT, LABEL_NEGATIVE)
        .otherwise(LABEL_MIXED)
    )


def selection_brands(selections: DataFrame) -> DataFrame:
    """One row per (sel_id, chosen brand) with the selection's other filters."""
    return selections.select(
        "sel_id", F.explode(F.array_distinct("brands")).alias("brand"), "price_min", "price_max", "min_rating",
        "sizes", "types", "buckets")


class Views:
    """All dashboard views over result tables and a selections table.

    ``table`` gives a result table by its name, or the product ``catalog``: any table
    with the products' own columns and classes. A view asks only for what it reads."""

    def __init__(self, selections: DataFrame, table: Callable[[str], DataFrame]):
        self.selections = selections
        self._table = table
        self._sel_brands = selection_brands(selections)

    @cached_property
    def catalog(self) -> DataFrame:
        return self._table("catalog")

    @cached_property
    def reviews(self) -> DataFrame:
        return self._table("reviews_enriched")

    def filtered_products(self) -> DataFrame:
        """(sel_id, product) rows passing each selection's product filters."""
        s = self._sel_brands
        p = self.catalog.join(s, "brand")
        keep = (
            F.coalesce(F.col("current_price"), F.lit(0.0)).between(F.col("price_min"), F.col("price_max"))
            & (F.coalesce(F.col("rating"), F.lit(0.0)) >= F.col("min_rating"))
            & ((F.size("sizes") == 0) | F.coalesce(F.array_contains("sizes", F.col("size_segment")), F.lit(False)))
            & ((F.size("types") == 0) | F.coalesce(F.array_contains("types", F.col("luggage_type")), F.lit(False)))
        )
        return p.filter(keep).drop("price_min", "price_max", "min_rating", "sizes", "types", "buckets")

    def filter_products(self) -> DataFrame:
        return self.filtered_products().select("sel_id", "asin", "brand", "title", "current_price", "discount_pct")

    def filtered_reviews(self) -> DataFrame:
        """(sel_id, review) rows in the chosen brands and buckets of filtered products.

        Reviews meet one row per product with all its selections; a very hot
        product is split by adaptive skew handling.
        """
        chosen = self.filtered_products().groupBy("asin").agg(F.collect_set("sel_id").alias("sel_ids"))
        return self._in_brands_and_buckets(
            self.reviews.join(chosen, "asin").withColumn("sel_id", F.explode("sel_ids")).drop("sel_ids"))

    def _in_brands_and_buckets(self, reviews: DataFrame) -> DataFrame:
        s = self._sel_brands.select("sel_id", "brand", "buckets")
        return reviews.join(s, ["sel_id", "brand"]).filter(
            F.array_contains("buckets", F.col("sentiment_bucket"))).drop("buckets")

    def filter_reviews(self) -> DataFrame:
        return self.filtered_reviews().select(
            "sel_id", "seq", "asin", "brand", "sentiment_score", "sentiment_bucket")

    def brand_view(self) -> DataFrame:
        chosen = self._table("brand_summary").join(self._sel_brands.select("sel_id", "brand"), "brand")
        per_brand = self.filtered_products().groupBy("sel_id", "brand").agg(
            F.count(F.lit(1)).alias("filtered_products"), F.avg("current_price").alias("filtered_avg_price"))
        return chosen.join(per_brand, ["sel_id", "brand"], "left").select(
            "sel_id", "brand", "avg_discount_pct", "avg_sentiment_score", "value_for_money_score",
            F.col("filtered_products").cast("bigint"), "filtered_avg_price",
            *[c for c, _ in COMPARISON_COLUMNS if c not in
              ("brand", "avg_discount_pct", "avg_sentiment_score", "value_for_money_score")])

    def filtered_kpis(self) -> DataFrame:
        fp = self.filtered_products().groupBy("sel_id").agg(
            F.count_distinct("brand").alias("filtered_brands"), F.count(F.lit(1)).alias("products"),
            F.avg("discount_pct").alias("avg_discount"))
        fr = self.filtered_reviews().groupBy("sel_id").agg(
            F.count(F.lit(1)).alias("reviews"), F.avg("sentiment_score").alias("avg_sentiment"))
        tracked = self._table("overview").select(F.col("brands_tracked").cast("bigint"))
        base = self.selections.select("sel_id").crossJoin(F.broadcast(tracked))
        return base.join(fp, "sel_id", "left").join(fr, "sel_id", "left").select(
            "sel_id", "brands_tracked",
            F.coalesce(F.col("filtered_brands"), F.lit(0)).cast("bigint").alias("filtered_brands"),
            F.coalesce(F.col("products"), F.lit(0)).cast("bigint").alias("products"),
            F.coalesce(F.col("reviews"), F.lit(0)).cast("bigint").alias("reviews"),
            "avg_sentiment", "avg_discount")

    def aspect_pivot(self) -> DataFrame:
        """Aspect x brand grid per selection; the grid is bounded by the aspect
        dictionary times the selection's brand list."""
        cells = self._table("aspect_summary").join(self._sel_brands.select("sel_id", "brand"), "brand")
        aspects = cells.select("sel_id", "aspect").distinct()
        brands = cells.select("sel_id", "brand").distinct()
        grid = aspects.join(brands, "sel_id")
        return grid.join(cells.select("sel_id", "aspect", "brand", "avg_sentiment_score"),
                         ["sel_id", "aspect", "brand"], "left").select(
            "sel_id", "aspect", "brand",
            F.coalesce(F.col("avg_sentiment_score"), F.lit(0.0)).alias("avg_sentiment_score"))

    def discount_ranking(self) -> DataFrame:
        bv = self.brand_view()
        # One row per chosen brand: a selection's group is bounded by its brand list.
        w = Window.partitionBy("sel_id").orderBy(F.col("avg_discount_pct").desc_nulls_last(), "brand")
        ranked = bv.withColumn("discount_rank", F.row_number().over(w).cast("bigint"))
        return ranked.select("sel_id", "brand", "avg_discount_pct", "discount_rank")

    def brand_comparison(self) -> DataFrame:
        """Chosen brands with display names, by sentiment then value, both descending."""
        bv = self.brand_view()
        w = Window.partitionBy("sel_id").orderBy(
            F.col("avg_sentiment_score").desc_nulls_last(), F.col("value_for_money_score").desc_nulls_last(), "brand")
        ranked = bv.withColumn("position", F.row_number().over(w).cast("bigint"))
        return ranked.select("sel_id", "position", *[F.col(c).alias(n) for c, n in COMPARISON_COLUMNS])

    def product_titles(self) -> DataFrame:
        fp = self.filtered_products().select("sel_id", "asin", "title")
        ranked = ordered_number(fp, ["sel_id"], ["title", "asin"], "title_rank")
        return ranked.select("sel_id", "asin", "title", "title_rank")

    def drilled_products(self) -> DataFrame:
        """sel_id, asin of the drill-down title: the matching filtered row with greatest seq."""
        titles = self.selections.filter(F.col("drill_title").isNotNull()).select("sel_id", "drill_title")
        hits = self.filtered_products().join(titles, "sel_id").filter(
            F.col("title") == F.col("drill_title"))
        return hits.groupBy("sel_id").agg(F.max_by("asin", "seq").alias("asin"))

    def drilled_reviews(self) -> DataFrame:
        """The chosen reviews of each selection's drill-down product, at most one a selection."""
        return self._in_brands_and_buckets(self.reviews.join(self.drilled_products(), "asin"))

    def product_drilldown(self) -> DataFrame:
        return self.drilled_reviews().select("sel_id", "asin", "seq", "sentiment_bucket")

    def sentiment_mix(self) -> DataFrame:
        counts = self.drilled_reviews().groupBy("sel_id", "sentiment_bucket").agg(
            F.count(F.lit(1)).alias("review_count"))
        buckets = F.array(*[F.lit(b) for b in BUCKETS])
        grid = self.drilled_products().select("sel_id", F.explode(buckets).alias("sentiment_bucket"))
        return grid.join(counts, ["sel_id", "sentiment_bucket"], "left").select(
            "sel_id", "sentiment_bucket",
            F.coalesce(F.col("review_count"), F.lit(0)).cast("bigint").alias("review_count"))

    def review_excerpts(self) -> DataFrame:
        return self.drilled_reviews().select(
            "sel_id", "seq", F.col("rating").alias("Stars"), F.col("sentiment_bucket").alias("Sentiment"),
            F.col("title").alias("Title"), F.col("body").alias("Review"), F.col("review_date").alias("Date"),
            F.col("verified_purchase").alias("Verified"))

    def product_card(self) -> DataFrame:
        d = self.drilled_products()
        p = self._table("product_summary").join(d, "asin")
        return p.select(
            "sel_id", "asin", "title", "review_summary",
            F.concat(F.lit("Rs "), grouped_number(F.col("current_price"), 0)).alias("price"),
            F.concat(plain_number(F.col("discount_pct"), 1), F.lit("%")).alias("discount"),
            plain_number(F.col("rating"), 1).alias("rating"),
            sentiment_label(F.col("avg_sentiment_score")).alias("sentiment_label"),
            "top_praise_themes", "top_complaint_themes")


def facet_values(catalog: DataFrame) -> DataFrame:
    """facet, value, position: sorted distinct brands, size segments, luggage types."""
    facets = catalog.select(F.explode(F.array(
        F.struct(F.lit("brand").alias("facet"), F.col("brand").alias("value")),
        F.struct(F.lit("size_segment").alias("facet"), F.col("size_segment").alias("value")),
        F.struct(F.lit("luggage_type").alias("facet"), F.col("luggage_type").alias("value")),
    )).alias("f")).select("f.*").filter(F.col("value").isNotNull()).distinct()
    # Distinct values of categorical columns: small groups.
    return facets.withColumn("position", F.row_number().over(
        Window.partitionBy("facet").orderBy("value")).cast("bigint"))


def facet_bounds(catalog: DataFrame) -> DataFrame:
    """Truncated min and max price and the minimum rating (1 decimal, at least 0), nulls as 0."""
    agg = catalog.agg(
        F.min(F.coalesce(F.col("current_price"), F.lit(0.0))).alias("_pmin"),
        F.max(F.coalesce(F.col("current_price"), F.lit(0.0))).alias("_pmax"),
        F.min(F.coalesce(F.col("rating"), F.lit(0.0))).alias("_rmin"),
    )
    return agg.select(
        F.col("_pmin").cast("bigint").alias("price_min"),
        F.col("_pmax").cast("bigint").alias("price_max"),
        F.greatest(F.lit(0.0), F.bround(F.col("_rmin"), 1)).alias("rating_min"),
    )
