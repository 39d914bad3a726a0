"""Families, rivals, price periods, trends, search shares, the star model and the review monitor.
All rows are made up for the tests."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import families, rivals, star_model, trends
from shelfscope.plans import jobs
from shelfscope.sources.tables import PRODUCTS, REVIEWS, Inputs
from shelfscope.streaming import review_monitor as monitor


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def table(spark, schema, found):
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in found], schema)


def test_families_match_brute_force(spark):
    chain = [(f"p{i:02}", f"r{j}") for i in range(30) for j in (i, i + 1)]
    star = [(f"q{i:02}", "shared") for i in range(40)]
    other = [("z1", None), ("z2", None), ("z1", ""), ("z2", ""), ("z1", "own"), ("z1", "own")]
    reviews = spark.createDataFrame(chain + star + other, "asin string, review_id string")
    products = spark.createDataFrame([("p00",), ("none",)], "asin string")
    expected = [(a, "p00", 30, 31) for a in sorted({a for a, _ in chain})]
    expected += [(a, "q00", 40, 1) for a, _ in star] + [("z1", "z1", 1, 1), ("z2", "z2", 1, 0), ("none", "none", 1, 0)]
    assert rows(families.variant_families(products, reviews)) == sorted(expected, key=str)


def test_rivals_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(rivals, "CHUNK", 3)
    pick = random.Random(4)
    products = [(f"a{i:03}", pick.choice("XXXXXYZ"), pick.choice(["bag", "case", None]), "S",
                 pick.choice([None, *(100.0 * k for k in range(12))]), pick.choice([None, 3.0, 4.0, 5.0]), float(i))
                for i in range(150)]
    df = spark.createDataFrame(products, "asin string, brand string, luggage_type string, size_segment string, "
                                         "current_price double, rating double, value_for_money_score double")
    expected, usable = [], [p for p in products if p[2] and p[4] is not None]
    for p in usable:
        others = [o for o in usable if o[2] == p[2] and o[1] != p[1]]
        others.sort(key=lambda o: (abs(o[4] - p[4]), o[5] is None, -(o[5] or 0), o[0]))
        expected += [(p[0], n + 1, o[0], o[1], o[4] - p[4], p[6], o[6]) for n, o in enumerate(others[:3])]
    assert rows(rivals.closest_rivals(df)) == sorted(expected, key=str)


def test_periods_follow_time_and_null_prices(spark):
    at = lambda day: datetime.datetime(2026, 3, day)
    visits = [(3, 5, 10.0), (1, 5, None), (2, 5, None), (4, 6, 0.0), (5, 7, 5.0), (6, 4, 8.0)]
    df = table(spark, PRODUCTS, [dict(asin="a", seq=s, scraped_at_utc=at(d), current_price=p) for s, d, p in visits])
    found = [(r.period, r.valid_from.day, r.current_price, r.visits, r.price_change_pct)
             for r in trends.price_history(df).orderBy("period").collect()]
    assert found == [(1, 4, 8.0, 1, None), (2, 5, None, 2, None), (3, 5, 10.0, 1, None), (4, 6, 0.0, 1, -100.0), (5, 7, 5.0, 1, None)]


def test_periods_cover_all_visits(spark, odd):
    products = Inputs(spark, odd).products
    assert trends.price_history(products).agg(F.sum("visits")).first()[0] == products.count()


@pytest.mark.parametrize("written, day", [
    ("Reviewed in India on 3 May 2026", "2026-05-03"), ("may 03, 2026", "2026-05-03"), ("03/05/2026", "2026-05-03"),
    ("31 February 2026", None), ("31/02/2026", None), ("29 February 2028", "2028-02-29"), ("sometime in May", None),
    (None, None), ("13/13/2026", None),
])
def test_days_in_free_text(spark, written, day):
    found = spark.createDataFrame([(written,)], "t string").select(trends.written_day(F.col("t")).cast("string")).first()[0]
    assert found == day


def test_trend_counts_every_review_and_names_the_main_complaint(spark):
    keywords = spark.createDataFrame([(1, "wheels", "w"), (2, "lock", "l"), (2, "lock", "k")],
                                     "aspect_rank int, aspect string, keyword string")
    reviews = [("A", "3 May 2026", -0.5, "Negative", ["lock"]), ("A", "4 May 2026", -0.5, "Negative", ["wheels", "lock"]),
               ("A", "5 May 2026", 0.7, "Positive", ["wheels"]), ("A", None, 0.1, "Neutral", []),
               ("B", "1 May 2026", -1.0, "Negative", ["lock", "wheels"])]
    df = spark.createDataFrame(reviews, "brand string, review_date string, sentiment_score double, "
                                        "sentiment_bucket string, aspects array<string>")
    found = {(r.brand, str(r.month)): (r.reviews, round(r.avg_sentiment_score, 6), round(r.negative_share, 6), r.main_complaint)
             for r in trends.sentiment_trend(df, keywords).collect()}
    assert found == {("A", "2026-05-01"): (3, -0.1, 0.666667, "lock"), ("A", "None"): (1, 0.1, 0.0, None),
                     ("B", "2026-05-01"): (1, -1.0, 1.0, "wheels")}


def test_overlapping_names_count_for_each_brand(spark):
    cards = spark.createDataFrame([("Sky", 1, False, "SKYBAG case"), ("Sky", 2, True, "sky and sky"), ("Sky", 3, False, None),
                                   ("Bag", 1, False, "")], "brand string, card_pos bigint, is_ad boolean, title string")
    brands = spark.createDataFrame([("Sky",), ("Skybag",), ("Bag",), ("Sky",)], "brand string")
    assert rows(trends.search_share(cards, brands)) == sorted([
        ("Sky", "Sky", 2, 1, 2 / 3, 1.5), ("Sky", "Skybag", 1, 0, 1 / 3, 1.0), ("Sky", "Bag", 1, 0, 1 / 3, 1.0),
        ("Sky", None, 1, 0, 1 / 3, 3.0), ("Bag", None, 1, 0, 1.0, 1.0)], key=str)


def test_star_model_learns_words_that_the_word_list_lacks(spark):
    pick, rows = random.Random(6), []
    for i in range(400):
        rating = pick.choice([1.0, 2.0, 3.0, 4.0, 5.0, None])
        telling = ["glides", "roomy"] if (rating or 3) > 3 else ["snapped", "wobbly"]
        words = [pick.choice(telling), *pick.choices(["the", "wheel", "case", "blue"], k=5)]
        rows.append((i, "a", f"r{i}", rating, " ".join(words) if i else None))
    df = spark.createDataFrame(rows, "seq long, asin string, review_id string, rating double, review_text string")
    scored = star_model.star_sentiment(df)
    judged = [r for r in scored.collect() if r.held_out and r.good is not None]
    assert scored.count() == 400 and len(judged) > 40
    assert sum((r.model_sentiment > 0) == (r.good == 1) for r in judged) > 0.95 * len(judged)


def test_star_model_without_stars(spark):
    df = spark.createDataFrame([(1, "a", "r", None, "fine")], "seq long, asin string, review_id string, rating double, review_text string")
    assert star_model.star_sentiment(df).first().model_sentiment == 0.0


def test_monitor_counts_do_not_depend_on_order_or_batches(spark, scratch):
    pick, lexicon = random.Random(5), spark.createDataFrame([("bad", -3.0), ("good", 3.0)], "token string, valence double")
    scrapes = [dict(seq=s, asin=pick.choice("ab"), review_id=pick.choice([None, "", "r1", "r2", "r3"]), brand=pick.choice("AB"),
                    rating=pick.choice([None, 1.0, 5.0]), body=pick.choice(["bad bad bad", "good", None]),
                    scraped_at_utc=datetime.datetime(2026, 3, pick.randrange(1, 4), 12)) for s in range(24)]
    found = []
    for name, files in (("one", 1), ("many", 4)):
        arriving = scrapes + scrapes[:3]
        pick.shuffle(arriving)
        for i in range(files):
            table(spark, REVIEWS, arriving[i::files]).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
        stream = spark.readStream.schema(REVIEWS).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/{name}")
        monitor.start(stream, lexicon, f"{scratch}/{name}-out", availableNow=True).awaitTermination()
        found.append(rows(monitor.daily_counts(spark, f"{scratch}/{name}-out")))
    enriched = jobs.reviews.score_reviews(jobs.dedup.dedup_reviews(table(spark, REVIEWS, scrapes)), lexicon)
    negative = F.col("sentiment_bucket") == "Negative"
    expected = enriched.groupBy("brand", F.to_date("scraped_at_utc").alias("day")).agg(
        F.count(F.lit(1)), F.count_if(negative), F.count_if(negative & (F.col("rating") >= 4)))
    assert found[0] == found[1] == rows(expected)


def test_monitor_calls_python_for_groups_of_reviews(spark, scratch):
    reviews = [dict(seq=i, asin=f"a{i}", review_id="r", brand="A", scraped_at_utc=datetime.datetime(2026, 3, 1)) for i in range(20_000)]
    table(spark, REVIEWS, reviews).write.parquet(f"{scratch}/in")
    arriving = spark.readStream.schema(REVIEWS).parquet(f"{scratch}/in")
    lexicon = spark.createDataFrame([("bad", -3.0)], "token string, valence double")
    stream = monitor.start(arriving, lexicon, f"{scratch}/out", availableNow=True)
    stream.awaitTermination()
    kept = sum(step["numRowsTotal"] for step in stream.lastProgress["stateOperators"])
    assert 0 < kept <= monitor.SHARDS
    assert [r.new_reviews for r in monitor.daily_counts(spark, f"{scratch}/out").collect()] == [20_000]
