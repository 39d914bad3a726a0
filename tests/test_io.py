import os

import pytest

from shelfscope.plans.refresh import scan_raw_csv
from shelfscope.sources.tables import read_table


def test_csv_round_trip_keeps_rows(spark, odd, scratch):
    products = read_table(spark, odd, "products")
    reviews = read_table(spark, odd, "reviews")
    out = {r["table_name"]: r for r in scan_raw_csv(products, reviews, scratch).collect()}
    assert out["products"]["same_rows"] and out["reviews"]["same_rows"]
    assert out["reviews"]["row_count"] == reviews.count()
