"""Jobs over stored pages read only the pages they need; insight sentences need no brand summary."""

from shelfscope.operators import insights
from shelfscope.plans.refresh import Ingest
from shelfscope.sources.tables import Inputs


def unread():
    raise AssertionError("this table is not needed")


def test_listings_need_no_product_pages(spark, small):
    search_pages = Inputs(spark, small).search_pages
    assert Ingest(lambda: search_pages, unread).capped.count() > 0


def test_product_details_need_no_search_pages(spark, small):
    product_pages = Inputs(spark, small).product_pages
    assert Ingest(unread, lambda: product_pages).details.count() > 0


def test_an_anomaly_has_a_sentence_without_brands(spark, small):
    from shelfscope.plans import jobs
    a = jobs.analysis(spark, small)
    none = a.brand_summary.limit(0)
    one = spark.createDataFrame([("Trekora", 3)], a.anomaly_counts.schema)
    assert [r.brand for r in insights.insight_text(none, one).collect()] == ["Trekora"]
    assert insights.insights(none, one).count() == 0
