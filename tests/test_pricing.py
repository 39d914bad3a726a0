import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfscope.operators import dedup, pricing
from shelfscope.sources.tables import read_table


@pytest.mark.parametrize("n", [1, 2, 3, 5, 6, 7, 8, 13, 41])
def test_rank_and_band_match_pandas(spark, n):
    # Many equal prices so that ties are broken by seq.
    rows = [(i, f"A{i:03d}", float((i * 7) % 5) * 100.0) for i in range(n)] + [(1000, "NULLP", None)]
    df = spark.createDataFrame(rows, "seq long, asin string, current_price double")
    got = {r["asin"]: r for r in pricing.price_band(pricing.price_rank(df)).collect()}
    assert got["NULLP"]["price_rank"] is None and got["NULLP"]["price_band"] is None
    pdf = pd.DataFrame([r for r in rows if r[2] is not None], columns=["seq", "asin", "price"])
    pdf = pdf.sort_values("seq")
    pdf["rank"] = pdf["price"].rank(method="first").astype(int)
    if n > 1:
        pdf["band"] = pd.qcut(pdf["rank"], q=4, labels=["Value", "Mid", "Premium", "Luxury"]).astype(str)
    else:
        pdf["band"] = "Value"
    for _, r in pdf.iterrows():
        assert got[r["asin"]]["price_rank"] == r["rank"]
        assert got[r["asin"]]["price_band"] == r["band"]


def test_median_matches_statistics(spark, small):
    p = dedup.dedup_products(read_table(spark, small, "products"))
    med = pricing.median_price(pricing.price_rank(p)).first()
    prices = [r["current_price"] for r in p.collect() if r["current_price"] is not None]
    assert med["n_priced"] == len(prices)
    assert med["median_price"] == pytest.approx(statistics.median(prices))


def test_rank_is_stable_across_partitionings(spark, small):
    p = dedup.dedup_products(read_table(spark, small, "products"))
    a = pricing.price_rank(p).select("asin", "price_rank")
    b = pricing.price_rank(p.repartition(7)).select("asin", F.col("price_rank").alias("r2"))
    assert a.join(b, "asin").filter(~F.col("price_rank").eqNullSafe(F.col("r2"))).count() == 0


def test_backfill_keeps_stored_and_fills_unrounded(spark):
    df = spark.createDataFrame(
        [("a", 900.0, 1000.0, 12.34), ("b", 900.0, 1000.0, None), ("c", 1100.0, 1000.0, None),
         ("d", None, 1000.0, None), ("e", 10.0, 0.0, None)],
        "asin string, current_price double, list_price double, discount_pct double")
    got = {r["asin"]: r["discount_pct"] for r in pricing.backfill_discount(df).collect()}
    assert got == {"a": 12.34, "b": pytest.approx(10.0), "c": pytest.approx(-10.0), "d": None, "e": None}
