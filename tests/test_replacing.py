"""Jobs that write tables replace the earlier ones, and only once the new ones are complete."""

import pytest
from pyspark.sql import functions as F

from shelfscope.plans import jobs
from shelfscope.plans.refresh import analyze_csv, refresh_catalog, write_raw
from shelfscope.sources import storage
from shelfscope.sources.storage import only_result, stable
from shelfscope.sources.tables import Inputs


def rows(df):
    return sorted(map(str, df.collect()))


def test_readers_find_the_latest_complete_tables(spark, scratch):
    number = lambda n: spark.range(n).withColumnRenamed("id", "n")
    storage.replace_tables(scratch, {"a": number(1), "b": number(1)})
    storage.replace_tables(scratch, {"a": number(2)})
    assert storage.latest(spark, scratch, "a").count() == 2
    assert storage.latest(spark, scratch, "b").count() == 1
    broken = number(3).select(F.raise_error(F.lit("made up for this test")).alias("n"))
    with pytest.raises(Exception, match="made up for this test"):
        storage.replace_tables(scratch, {"a": number(3), "b": broken})
    assert storage.latest(spark, scratch, "a").count() == 2
    assert storage.latest(spark, scratch, "b").count() == 1


def test_only_results_stay_of_a_job(spark, scratch):
    steps = []

    @only_result
    def job():
        steps.append(stable(spark.range(5)))
        return steps[0].where("id > 2")

    result = job()
    assert result.count() == 2
    with pytest.raises(Exception, match="(?i)not exist|not found"):
        steps[0].count()


def test_analysis_from_csv_equals_that_of_the_tables(spark, odd, scratch):
    t = Inputs(spark, odd)
    raw = write_raw(t.products, t.reviews, f"{scratch}/csv")
    paths = storage.latest_tables(spark, f"{scratch}/csv")
    found = analyze_csv(spark, paths["products"], paths["reviews"], f"{scratch}/out", t.lexicon, t.aspect_keywords,
                        t.theme_stopwords)
    assert rows(storage.latest(spark, f"{scratch}/out", "brand_summary")) == rows(found)
    blank = F.col("review_id") == ""
    direct = jobs.Analysis(t.products, t.reviews.withColumn("review_id", F.when(~blank, F.col("review_id"))), t.lexicon,
                           t.aspect_keywords, t.theme_stopwords)
    assert [r.asDict() for r in found.orderBy("brand").collect()] == [
        pytest.approx(r.asDict(), nan_ok=True) for r in direct.brand_summary.orderBy("brand").collect()]
    assert raw["reviews"].count() == t.reviews.count()


def test_catalog_caps_and_brands(spark, small, scratch):
    t = Inputs(spark, small)
    key = lambda df: {r.asin for r in df.select("asin").collect()}
    capped = refresh_catalog(t.search_pages, t.product_pages, f"{scratch}/capped", None, 10, 8)
    products, reviews = jobs.ingest_products(spark, small), jobs.ingest_reviews(spark, small)
    assert rows(storage.latest(spark, f"{scratch}/capped", "products")) == rows(products)
    assert rows(storage.latest(spark, f"{scratch}/capped", "reviews")) == rows(reviews)
    everything = refresh_catalog(t.search_pages, t.product_pages, f"{scratch}/all")
    few = refresh_catalog(t.search_pages, t.product_pages, f"{scratch}/few", listings_per_brand=2)
    assert key(few) < key(everything) and key(capped) <= key(everything)
    assert everything.agg(F.sum("reviews")).first()[0] == storage.latest(spark, f"{scratch}/all", "reviews").count()
    brand = products.first().brand
    one = refresh_catalog(t.search_pages, t.product_pages, f"{scratch}/one", brands=(brand,))
    assert {r.brand for r in one.collect()} == {brand}
