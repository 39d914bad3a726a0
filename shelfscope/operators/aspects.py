"""Product aspects named in review text, and their per-brand rollups.

Keywords match as plain substrings of the lower-cased text, so "product"
contains "rod" and tags the handle aspect, and a keyword listed under two
aspects tags both. The keyword table is bounded configuration; it becomes one
ordered array value (scalar subquery) and is matched inside each row, so
tagging is a narrow projection.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.functions.text import let


def _aspect_list(aspect_keywords: DataFrame) -> Column:
    per_aspect = aspect_keywords.groupBy("aspect_rank", "aspect").agg(
        F.array_sort(F.collect_set(F.lower("keyword"))).alias("kw"))
    return per_aspect.select(
        F.array_sort(F.collect_list(F.struct("aspect_rank", "aspect", "kw")))).scalar()


def tag_aspects(df: DataFrame, aspect_keywords: DataFrame, text_col: str = "review_text",
                out: str = "aspects") -> DataFrame:
    """Add ``out``: each aspect with a keyword inside lower(text), once, in rank order."""
    tagged = df.withColumn("_asp", _aspect_list(aspect_keywords))

    def tags(low: Column) -> Column:
        hits = F.filter("_asp", lambda a: F.exists(a["kw"], lambda k: F.contains(low, k)))
        return F.transform(hits, lambda a: a["aspect"])

    return tagged.withColumn(out, let(F.lower(text_col), tags)).drop("_asp")


def aspect_mentions(enriched: DataFrame) -> DataFrame:
    """One row per review and aspect it mentions, with the whole review's score."""
    return enriched.select(
        "seq", "brand", "asin", F.explode("aspects").alias("aspect"), "sentiment_score", "sentiment_bucket")


def aspect_summary(mentions: DataFrame) -> DataFrame:
    """Mentions, mean score and Negative share per (brand, aspect)."""
    return mentions.groupBy("brand", "aspect").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.avg("sentiment_score").alias("avg_sentiment_score"),
        F.avg((F.col("sentiment_bucket") == "Negative").cast("double")).alias("negative_share"),
    )


def durability_risk(mentions: DataFrame, aspect: str = "durability") -> DataFrame:
    """Negative mentions of ``aspect`` over all the brand's aspect mentions."""
    flag = ((F.col("aspect") == aspect) & (F.col("sentiment_bucket") == "Negative")).cast("double")
    return mentions.groupBy("brand").agg(F.avg(flag).alias("durability_negative_share"))
