"""How prices, sentiment and search results develop: periods, months and shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.functions.text import word_entry, word_table

MONTHS = ("january", "february", "march", "april", "may", "june", "july", "august", "september", "october",
          "november", "december")


def price_history(products: DataFrame) -> DataFrame:
    """One row per product and period of unchanged prices, from all its visits in order of time."""
    in_time = Window.partitionBy("asin").orderBy("scraped_at_utc", "seq")
    same = F.lag("current_price").over(in_time).eqNullSafe(F.col("current_price")) & F.lag("list_price").over(
        in_time).eqNullSafe(F.col("list_price"))
    changes = products.select("asin", "seq", "scraped_at_utc", "current_price", "list_price", F.when(
        (F.row_number().over(in_time) > 1) & same, 0).otherwise(1).alias("changed"))
    periods = changes.withColumn("period", F.sum("changed").over(in_time)).groupBy("asin", "period").agg(
        F.min("scraped_at_utc").alias("valid_from"), F.any_value("current_price").alias("current_price"),
        F.any_value("list_price").alias("list_price"), F.count(F.lit(1)).alias("visits"))
    by_period = Window.partitionBy("asin").orderBy("period")
    before = F.lag("current_price").over(by_period)
    return periods.select(
        "asin", "period", "valid_from", F.lead("valid_from").over(by_period).alias("valid_to"), "current_price",
        "list_price", "visits",
        F.when(before != 0, (F.col("current_price") - before) / before * 100).alias("price_change_pct"))


# Reference SQL (DuckDB) for the periods.
PRICE_HISTORY_SQL = """
WITH visits AS (
  SELECT *, row_number() OVER w AS n, lag(current_price) OVER w AS p, lag(list_price) OVER w AS l
  FROM products WINDOW w AS (PARTITION BY asin ORDER BY scraped_at_utc, seq)
), numbered AS (
  SELECT *, sum(CASE WHEN n > 1 AND p IS NOT DISTINCT FROM current_price AND l IS NOT DISTINCT FROM list_price
                     THEN 0 ELSE 1 END) OVER (PARTITION BY asin ORDER BY n) AS period FROM visits
), periods AS (
  SELECT asin, CAST(period AS BIGINT) AS period, min(scraped_at_utc) AS valid_from, min(current_price) AS current_price,
         min(list_price) AS list_price, count(*) AS visits FROM numbered GROUP BY asin, period
)
SELECT asin, period, valid_from, lead(valid_from) OVER w AS valid_to, current_price, list_price, visits,
       CASE WHEN lag(current_price) OVER w <> 0
            THEN (current_price - lag(current_price) OVER w) / lag(current_price) OVER w * 100 END AS price_change_pct
FROM periods WINDOW w AS (PARTITION BY asin ORDER BY period)
"""


def written_day(text: Column) -> Column:
    """The day that a text names as ``3 May 2026``, ``May 3, 2026`` or ``03/05/2026`` (day first).
    Null if it names none, or one that no calendar has."""
    names = "|".join(MONTHS)
    forms = (
        (rf"(?i)(?<!\d)(\d{{1,2}})\s+({names})\s+(\d{{4}})(?!\d)", 1, 2, 3),
        (rf"(?i)(?<![a-z])({names})\s+(\d{{1,2}}),\s*(\d{{4}})(?!\d)", 2, 1, 3),
        (r"(?<![\d/])(\d{1,2})/(\d{1,2})/(\d{4})(?![\d/])", 1, 2, 3),
    )
    days = []
    for pattern, day, month, year in forms:
        part = lambda i: F.regexp_extract(text, pattern, i)
        number = F.array_position(F.array(*map(F.lit, MONTHS)), F.lower(part(month)))
        month_number = F.when(number > 0, number.cast("string")).otherwise(part(month))
        days.append(F.concat_ws("-", part(year), month_number, part(day)).try_cast("date"))
    return F.coalesce(*days)


def sentiment_trend(enriched: DataFrame, aspect_keywords: DataFrame) -> DataFrame:
    """Reviews, mean sentiment, Negative share and main complaint per brand and month of writing."""
    rows = enriched.select(
        "brand", F.trunc(written_day(F.col("review_date")), "month").alias("month"), "sentiment_score", "aspects",
        (F.col("sentiment_bucket") == "Negative").alias("negative"))
    # Reviews are counted once for themselves and once for each aspect of a negative one.
    aspects = F.when(F.col("negative"), F.transform("aspects", lambda a: a)).otherwise(F.array().cast("array<string>"))
    counted = rows.withColumn("aspect", F.explode(F.concat(F.array(F.lit(None).cast("string")), aspects))).groupBy(
        "brand", "month", "aspect").agg(F.count(F.lit(1)).alias("n"), F.avg("sentiment_score").alias("score"),
                                        F.avg(F.col("negative").cast("double")).alias("negative"))
    ranks = aspect_keywords.groupBy("aspect").agg(F.min("aspect_rank").alias("rank"))
    itself = F.col("aspect").isNull()
    own = lambda c: F.max(F.when(itself, F.col(c)))
    return counted.join(ranks, "aspect", "left").groupBy("brand", "month").agg(
        own("n").alias("reviews"), own("score").alias("avg_sentiment_score"), own("negative").alias("negative_share"),
        F.min_by("aspect", F.when(~itself, F.struct(-F.col("n"), F.col("rank")))).alias("main_complaint"))


def search_share(cards: DataFrame, brands: DataFrame) -> DataFrame:
    """Which brands the result cards of each searched brand show, by the names in their titles.

    All names are looked up in one pass over a title: each place is tested only for the
    names that begin with the characters found there.
    """
    names = brands.select("brand").distinct().select("brand", F.lower("brand").alias("name"))
    shortest = names.agg(F.min(F.char_length("name"))).first()[0] or 1
    table = word_table(names.groupBy(F.substring("name", 1, shortest).alias("word")).agg(
        F.collect_list(F.struct("brand", "name")).alias("names")))
    titled = cards.select(F.col("brand").alias("searched_brand"), "card_pos", "is_ad",
                          F.lower(F.coalesce("title", F.lit(""))).alias("title")).withColumn("table", table)

    def at(place: Column) -> Column:
        found = word_entry(F.col("table"), F.substring("title", place, F.lit(shortest)))["names"]
        here = F.filter(found, lambda n: F.substring("title", place, F.char_length(n["name"])) == n["name"])
        return F.coalesce(F.transform(here, lambda n: n["brand"]), F.array().cast("array<string>"))

    places = F.sequence(F.lit(1), F.greatest(F.char_length("title"), F.lit(1)))
    shown = F.array_distinct(F.flatten(F.transform(places, at)))
    each = titled.select("searched_brand", "card_pos", "is_ad", shown.alias("shown")).select(
        "searched_brand", "card_pos", "is_ad", F.explode_outer("shown").alias("shown_brand"))
    totals = cards.groupBy(F.col("brand").alias("searched_brand")).agg(F.count(F.lit(1)).alias("total"))
    return each.groupBy("searched_brand", "shown_brand").agg(
        F.count(F.lit(1)).alias("cards"), F.count_if("is_ad").alias("sponsored_cards"),
        F.avg("card_pos").alias("avg_position")).join(totals, "searched_brand").select(
        "searched_brand", "shown_brand", "cards", "sponsored_cards", (F.col("cards") / F.col("total")).alias("card_share"),
        "avg_position")
