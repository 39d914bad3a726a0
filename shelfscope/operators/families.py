"""Variant families: products that show the same customer reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.components import components
from shelfscope.sources.storage import only_result, stable


@only_result
def variant_families(products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per asin the least asin of its family, the family's size and its number of distinct reviews.

    Under each review, products are linked to the least of them only, so a review shown on
    many products adds one link for each and not one for each pair. Reviews without an id
    link nothing.
    """
    shown = reviews.where(F.col("review_id") != "").select("asin", "review_id").distinct()
    first = stable(shown.groupBy("review_id").agg(F.min("asin").alias("first"), F.count(F.lit(1)).alias("n")))
    links = shown.join(first.where("n > 1"), "review_id").select(F.col("first").alias("a"), F.col("asin").alias("b"))
    linked = stable(components(stable(links.where("a != b").distinct()))).withColumnRenamed("node", "asin")
    family = F.coalesce("component", "asin")
    members = stable(products.select("asin").union(reviews.select("asin")).distinct().join(
        linked, "asin", "left").select("asin", family.alias("family_id")))
    sizes = members.groupBy("family_id").agg(F.count(F.lit(1)).alias("family_size"))
    counts = first.withColumnRenamed("first", "asin").join(linked, "asin", "left").groupBy(family.alias("family_id")).agg(
        F.count(F.lit(1)).alias("family_reviews"))
    return members.join(sizes, "family_id").join(counts, "family_id", "left").select(
        "asin", "family_id", "family_size", F.coalesce("family_reviews", F.lit(0)).cast("bigint").alias("family_reviews"))
