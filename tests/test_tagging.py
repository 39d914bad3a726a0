from pyspark.sql import functions as F

from shelfscope.operators import aspects, classify
from shelfscope.sources.tables import read_table


def test_aspects_are_substrings_in_rank_order(spark, small):
    kw = read_table(spark, small, "aspect_keywords")
    df = spark.createDataFrame([(1, "Nice product"), (2, "zip broke"), (3, "")], "seq long, review_text string")
    got = {r["seq"]: r["aspects"] for r in aspects.tag_aspects(df, kw).collect()}
    assert got[1] == ["handle"]
    assert got[2] == ["durability", "material", "zipper"]
    assert got[3] == []


def test_title_classes(spark):
    titles = [
        ("Soft Trolley", "Soft Case", None, None),
        ("Duffle Bag", None, None, None),
        ("Sunset Cabin, Medium and Large Set", "Luggage Set", "Cabin", None),
        ("Hard Side Suitcase, ABS", "Hard Case", None, "Abs"),
        ("CARRY-ON Polycarbonate Spinner", None, "Cabin", "Polycarbonate"),
        ("Fabric backpack with lock", "Backpack", None, "Fabric"),
    ]
    df = spark.createDataFrame([(t[0],) for t in titles], "title string")
    got = classify.classify(df).collect()
    for row, (_, typ, size, mat) in zip(got, titles):
        assert (row["luggage_type"], row["size_segment"], row["material"]) == (typ, size, mat)


def test_mentions_and_durability_share(spark):
    df = spark.createDataFrame(
        [(1, "B", "a", ["durability", "handle"], 0.1, "Negative"), (2, "B", "a", ["handle"], 0.5, "Positive"),
         (3, "C", "b", [], 0.0, "Neutral")],
        "seq long, brand string, asin string, aspects array<string>, sentiment_score double, sentiment_bucket string")
    m = aspects.aspect_mentions(df)
    assert m.count() == 3
    risk = {r["brand"]: r["durability_negative_share"] for r in aspects.durability_risk(m).collect()}
    assert risk == {"B": 1 / 3}
    summ = {(r["brand"], r["aspect"]): r["mentions"] for r in aspects.aspect_summary(m).collect()}
    assert summ == {("B", "durability"): 1, ("B", "handle"): 2}
    assert aspects.aspect_summary(m.filter(F.lit(False))).count() == 0
