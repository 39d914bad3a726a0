from pyspark.sql import functions as F

from shelfscope.functions import fields, text


def _one(spark, expr, *values, schema="a string, b string"):
    df = spark.createDataFrame([values], schema)
    return df.select(expr.alias("x")).first()["x"]


def test_review_text_joins_and_strips(spark):
    rt = text.review_text(F.col("a"), F.col("b"))
    assert _one(spark, rt, None, "Fine.") == "Fine"
    assert _one(spark, rt, "Wow!", "ok") == "Wow!. ok"
    assert _one(spark, rt, None, None) == ""
    # Tabs, newlines and no-break spaces at the ends are white space too.
    assert _one(spark, rt, " Great\t", "\n bag \n") == "Great. bag"
    assert _one(spark, rt, "Café  Beige", None) == "Café  Beige"


def test_strip_ws_takes_every_white_space_character(spark):
    characters = [(chr(c),) for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000]
    stripped = text.strip_ws(F.col("a")) == ""
    wrong = spark.createDataFrame(characters, "a string").where(stripped != F.regexp_like("a", F.lit(r"(?U)\s")))
    assert wrong.count() == 0


def test_normalized_text(spark):
    assert _one(spark, text.normalized_text(F.col("a")), "Don't buy, café!", None) == "don t buy caf"
    assert _one(spark, text.normalized_text(F.col("a")), "!!!", None) == ""


def test_word_count_uses_unicode_white_space(spark):
    wc = text.word_count(F.col("a"))
    assert _one(spark, wc, "a\tb\nc d  e", None) == 5
    assert _one(spark, wc, None, None) == 0
    assert _one(spark, wc, "   ", None) == 0


def test_collapse_ws(spark):
    assert _one(spark, text.collapse_ws(F.col("a")), "  Trekora \t Bag\n ", None) == "Trekora Bag"
    assert _one(spark, text.collapse_ws(F.col("a")), "   ", None) is None


def test_literal_number_cleaning(spark):
    price = fields.clean_price(F.col("a"))
    assert _one(spark, price, "Rs. 1,499", None) == 0.1499
    assert _one(spark, price, "free", None) is None
    assert _one(spark, price, "₹0", None) == 0.0
    assert _one(spark, price, " ₹ 2,999 ", None) == 2999.0
    assert _one(spark, price, "1.2.3", None) is None
    count = fields.clean_count(F.col("a"))
    assert _one(spark, count, "32.3K ratings", None) == 32299
    assert _one(spark, count, "12,345 ratings", None) == 12345
    assert _one(spark, count, "50 this week", None) == 50000
    assert _one(spark, count, "no ratings", None) is None
    rating = fields.clean_rating(F.col("a"))
    assert _one(spark, rating, "4.1 out of 5 stars", None) == 4.1
    assert _one(spark, rating, "-45%", None) == 45.0


def test_page_discount(spark):
    d = fields.page_discount(F.col("c"), F.col("l"), F.col("s"))
    df = spark.createDataFrame(
        [(750.0, 1000.0, None), (1000.0, 1000.0, "-10%"), (0.0, 100.0, "-5%"), (None, None, None),
         (1673.0, 2299.0, "-27%")], "c double, l double, s string")
    got = [r["x"] for r in df.select(d.alias("x")).collect()]
    assert got == [25.0, 10.0, 5.0, None, 27.23]
