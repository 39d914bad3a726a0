"""Praise and complaint themes mined from review text.

Steps, each a Spark job over the whole review table:

1. corpus: Positive and Negative reviews whose normalised text has two or
   more words (counted before stop words are removed);
2. phrases: words of two or more characters outside the stop list, each a
   unigram, each adjacent pair of kept words a bigram (pairs bridge removed
   words); built with array functions inside the row;
3. counts: occurrences per (level, group, bucket, phrase) for the product and
   the brand level together, aggregated map-side before one shuffle;
4. ranking: the most frequent ``vocabulary_cap`` phrases per group and
   bucket, ties by phrase; the ``row_number`` filter becomes a per-partition
   group limit before the shuffle, so a brand's long tail never moves;
5. selection: a left fold over the ranked phrases (at most the cap per group)
   that skips all-digit phrases and phrases overlapping an accepted one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.config import ThemeRules
from shelfscope.functions import text
from shelfscope.sources.storage import stable

POLAR = ("Positive", "Negative")


def theme_corpus(enriched: DataFrame, rules: ThemeRules = ThemeRules()) -> DataFrame:
    """seq, asin, brand, sentiment_bucket, norm_text of reviews fit for mining.

    The texts are exploded from lists of one or none: a filter on the bucket would be
    planned below the scores, and every review scored twice.
    """
    polar = F.col("sentiment_bucket").isin(*POLAR) & (F.col("review_text") != "")
    fit = F.filter(F.array(F.when(polar, text.normalized_text(F.col("review_text")))),
                   lambda t: F.regexp_count(t, F.lit("[a-z0-9]+")) >= rules.min_words)
    return enriched.select("seq", "asin", "brand", "sentiment_bucket", F.explode(fit).alias("norm_text"))


def _with_stop_words(corpus: DataFrame, stopwords: DataFrame) -> DataFrame:
    words = stopwords.where(F.col("word").isNotNull()).select(F.lower("word").alias("word")).distinct()
    return corpus.withColumn("_stop", text.word_table(words))


def _kept_words(rules: ThemeRules) -> Column:
    return F.filter(
        F.split(F.col("norm_text"), " "),
        lambda w: (F.length(w) >= rules.min_word_length) & text.word_entry(F.col("_stop"), w).isNull(),
    )


def _pairs(words: Column) -> Column:
    """Adjacent kept words joined by a space."""
    m = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, m), F.slice(words, 2, m), lambda a, b: F.concat(a, F.lit(" "), b))


def _computed_once(lists: str) -> Column:
    """A column of lists to explode. Exploding a plain column also plans a filter on its
    length below the lists, which then builds each list a second time."""
    return F.coalesce(F.col(lists), F.array())


def phrase_array(corpus: DataFrame, stopwords: DataFrame, rules: ThemeRules = ThemeRules()) -> DataFrame:
    """Add ``phrases``: array of struct(pos, n, phrase) for every occurrence."""

    def phrases(words: Column) -> Column:
        uni = F.transform(words, lambda w, i: F.struct(
            (i + 1).cast("bigint").alias("pos"), F.lit(1).cast("bigint").alias("n"), w.alias("phrase")))
        bi = F.transform(_pairs(words), lambda p, i: F.struct(
            (i + 1).cast("bigint").alias("pos"), F.lit(2).cast("bigint").alias("n"), p.alias("phrase")))
        return F.concat(uni, bi)

    return _with_stop_words(corpus, stopwords).withColumn(
        "phrases", text.let(_kept_words(rules), phrases)).drop("_stop")


def phrase_strings(corpus: DataFrame, stopwords: DataFrame, rules: ThemeRules = ThemeRules()) -> DataFrame:
    """Add ``phrases``: every unigram and bigram occurrence as plain strings (for counting)."""
    phrases = text.let(_kept_words(rules), lambda words: F.concat(words, _pairs(words)))
    return _with_stop_words(corpus, stopwords).withColumn("phrases", phrases).drop("_stop")


def review_ngrams(corpus: DataFrame, stopwords: DataFrame, rules: ThemeRules = ThemeRules()) -> DataFrame:
    """One row per phrase occurrence: seq, pos, n, phrase."""
    return phrase_array(corpus, stopwords, rules).select(
        "seq", F.inline(_computed_once("phrases")))


def phrase_counts(corpus: DataFrame, stopwords: DataFrame, rules: ThemeRules = ThemeRules()) -> DataFrame:
    """Occurrences per (level, group_key, sentiment_bucket, phrase), levels 'asin' and 'brand'.

    Each occurrence is counted once for its product and once for its brand in
    a single aggregation: partial counts fold inside each map task (so a hot
    product or brand shrinks to one row per phrase per task) and one shuffle
    on (level, group_key, bucket, phrase) finishes them.
    """
    occ = phrase_strings(corpus, stopwords, rules).select(
        F.explode(F.array(
            F.struct(F.lit("asin").alias("level"), F.col("asin").alias("group_key")),
            F.struct(F.lit("brand").alias("level"), F.col("brand").alias("group_key")),
        )).alias("g"),
        "sentiment_bucket", "phrases")
    per_group = occ.select(F.col("g.level").alias("level"), F.col("g.group_key").alias("group_key"),
                           "sentiment_bucket", F.explode(_computed_once("phrases")).alias("phrase"))
    return per_group.groupBy("level", "group_key", "sentiment_bucket", "phrase").agg(
        F.count(F.lit(1)).alias("occurrences"))


def phrase_ranking(counts: DataFrame, rules: ThemeRules = ThemeRules()) -> DataFrame:
    """Top ``vocabulary_cap`` phrases per (level, group_key, bucket) with phrase_rank."""
    w = Window.partitionBy("level", "group_key", "sentiment_bucket").orderBy(
        F.desc("occurrences"), F.asc("phrase"))
    return (
        counts.withColumn("phrase_rank", F.row_number().over(w).cast("bigint"))
        .filter(F.col("phrase_rank") <= rules.vocabulary_cap)
        .select("level", "group_key", "sentiment_bucket", "phrase", "phrase_rank", "occurrences")
    )


def _select(ranked: Column, top_n: Column) -> Column:
    """Left fold: accept a phrase unless all digits or overlapping an accepted one."""
    empty = F.array().cast("array<string>")

    def step(acc, x):
        p = x["phrase"]
        overlap = F.exists(acc, lambda a: F.contains(a, p) | F.contains(p, a))
        ok = (F.size(acc) < top_n) & ~F.regexp_like(p, F.lit("^[0-9]+$")) & ~overlap
        return F.when(ok, F.concat(acc, F.array(p))).otherwise(acc)

    return F.aggregate(ranked, empty, step)


def top_phrases(ranking: DataFrame, rules: ThemeRules = ThemeRules()) -> DataFrame:
    """level, group_key, sentiment_bucket, phrases (accepted, in order)."""
    grouped = ranking.groupBy("level", "group_key", "sentiment_bucket").agg(
        F.sort_array(F.collect_list(F.struct("phrase_rank", "phrase"))).alias("_ranked"))
    top_n = F.when(F.col("level") == "asin", F.lit(rules.per_product)).otherwise(F.lit(rules.per_brand))
    return grouped.select("level", "group_key", "sentiment_bucket",
                          _select(F.col("_ranked"), top_n).alias("phrases"))


def _same_group(a: DataFrame, b: DataFrame) -> Column:
    return a["brand"].eqNullSafe(b["brand"]) & (a["sentiment_bucket"] == b["sentiment_bucket"])


def _phrase_shares(corpus: DataFrame, stopwords: DataFrame, rules: ThemeRules) -> DataFrame:
    """Phrases that a larger share of a brand's reviews holds than of other brands' in the
    same bucket, with both shares and their difference as a whole number (``lead``) that
    orders the phrases of one brand and bucket."""
    # The empty phrase stands in every review once and so counts the reviews.
    phrases = F.array_distinct(F.concat(F.array(F.lit("")), F.col("phrases")))
    held = stable(phrase_strings(corpus, stopwords, rules).select(
        "brand", "sentiment_bucket", F.explode(phrases).alias("phrase")).groupBy(
            "brand", "sentiment_bucket", "phrase").agg(F.count(F.lit(1)).alias("n")))
    total = held.groupBy("sentiment_bucket", "phrase").agg(F.sum("n").alias("n_all"))
    reviews = held.join(total, ["sentiment_bucket", "phrase"]).where("phrase = ''").select(
        "brand", "sentiment_bucket", F.col("n").alias("reviews"), F.col("n_all").alias("reviews_all"))
    shared = held.where("phrase != ''").join(total, ["sentiment_bucket", "phrase"])
    both = shared.join(reviews, _same_group(shared, reviews)).select(
        shared["brand"], shared["sentiment_bucket"], "phrase", "n", "n_all", "reviews", "reviews_all")
    others = F.col("reviews_all") - F.col("reviews")
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    return both.select(
        "brand", "sentiment_bucket", "phrase", (F.col("n") / F.col("reviews")).alias("brand_share"),
        F.when(others > 0, (F.col("n_all") - F.col("n")) / others).otherwise(0.0).alias("other_share"),
        F.when(others > 0, exact("n") * exact("reviews_all") - exact("n_all") * exact("reviews")).otherwise(
            exact("n")).alias("lead")).where("lead > 0")


def distinctive_themes(corpus: DataFrame, stopwords: DataFrame, rules: ThemeRules = ThemeRules(), top: int = 5) -> DataFrame:
    """Up to ``top`` phrases per brand and bucket by how much commoner they are in the
    brand's reviews than in other brands', none all digits, none within another.

    Each round takes the best phrase left in every group and drops those that overlap
    it, so no group's phrases are ever gathered in one place.
    """
    left = stable(_phrase_shares(corpus, stopwords, rules).where(~F.regexp_like("phrase", F.lit("^[0-9]+$"))))
    chosen = []
    for rank in range(1, top + 1):
        best = stable(left.groupBy("brand", "sentiment_bucket").agg(F.min_by(
            F.struct("phrase", "brand_share", "other_share"), F.struct(-F.col("lead"), "phrase")).alias("best")).select(
                "brand", "sentiment_bucket", F.lit(rank).cast("bigint").alias("theme_rank"), "best.*"))
        chosen.append(best)
        overlap = F.contains(left["phrase"], best["phrase"]) | F.contains(best["phrase"], left["phrase"])
        left = left.join(best, _same_group(left, best) & overlap, "left_anti")
    return reduce(DataFrame.unionByName, chosen)


def themes_of_groups(top: DataFrame, level: str) -> DataFrame:
    """group_key with praise (Positive) and complaint (Negative) phrase lists."""
    sel = top.filter(F.col("level") == level)
    return sel.groupBy("group_key").agg(
        F.max(F.when(F.col("sentiment_bucket") == "Positive", F.col("phrases"))).alias("praise"),
        F.max(F.when(F.col("sentiment_bucket") == "Negative", F.col("phrases"))).alias("complaints"),
    )


def join_themes(keys: DataFrame, key: str, themes: DataFrame) -> DataFrame:
    """Attach theme lists to distinct ``keys``; absent lists become empty."""
    empty = F.array().cast("array<string>")
    return keys.join(themes.withColumnRenamed("group_key", key), key, "left").select(
        key,
        F.coalesce(F.col("praise"), empty).alias("praise"),
        F.coalesce(F.col("complaints"), empty).alias("complaints"),
    )


def summary_sentence(praise: Column, complaints: Column) -> Column:
    p = F.when(F.size(praise) > 0, F.array_join(praise, ", ")).otherwise(F.lit("overall usability"))
    c = F.when(F.size(complaints) > 0, F.array_join(complaints, ", ")).otherwise(F.lit("isolated issues"))
    return F.concat(F.lit("Customers most often praise "), p, F.lit("; complaints center on "), c, F.lit("."))


def theme_strings(df: DataFrame, key: str, with_summary: bool) -> DataFrame:
    cols = [
        key,
        F.array_join("praise", " | ").alias("top_praise_themes"),
        F.array_join("complaints", " | ").alias("top_complaint_themes"),
    ]
    if with_summary:
        cols.append(summary_sentence(F.col("praise"), F.col("complaints")).alias("review_summary"))
    return df.select(*cols)


def product_themes(enriched: DataFrame, top: DataFrame) -> DataFrame:
    """asin, top_praise_themes, top_complaint_themes, review_summary for every reviewed asin."""
    asins = enriched.select("asin").distinct()
    return theme_strings(join_themes(asins, "asin", themes_of_groups(top, "asin")), "asin", True)


def brand_themes(enriched: DataFrame, top: DataFrame) -> DataFrame:
    """brand, top_praise_themes, top_complaint_themes for every review brand."""
    brands = enriched.select("brand").distinct()
    return theme_strings(join_themes(brands, "brand", themes_of_groups(top, "brand")), "brand", False)
