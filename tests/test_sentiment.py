"""Lexicon scoring checked against a plain-Python reading of the same rules."""

import math
import re
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from shelfscope.operators import reviews, sentiment
from shelfscope.sources.tables import read_table

DEGREE = {"very", "really", "extremely", "so", "quite"}
NEGATE = {"not", "no", "never", "without"}


def py_review_text(title, body):
    t = (title or "").strip()
    b = (body or "").strip()
    return f"{t}. {b}".strip(". ")


def py_score(text, lex):
    toks = re.findall(r"[A-Za-z0-9]+", text)
    low = [t.lower() for t in toks]
    mixed = any(c.islower() for c in text)
    but = low.index("but") if "but" in low else -1
    s = 0.0
    for i, t in enumerate(low):
        if t not in lex:
            continue
        v = lex[t]
        sign = (v > 0) - (v < 0)
        if i >= 1 and low[i - 1] in DEGREE:
            v += 0.293 * sign
        letters = [c for c in toks[i] if c.isalpha()]
        if mixed and len(letters) >= 2 and all(c.isupper() for c in letters):
            v += 0.733 * sign
        if any(low[j] in NEGATE for j in range(max(0, i - 3), i)):
            v *= -0.74
        if but >= 0:
            v *= 0.5 if i < but else (1.5 if i > but else 1.0)
        s += v
    if s != 0:
        s += ((s > 0) - (s < 0)) * 0.292 * min(4, text.count("!"))
    c = s / math.sqrt(s * s + 15)
    return float(Decimal(repr(c)).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_text_sentiment_matches_rules(spark, request, which):
    folder = request.getfixturevalue(which)
    lexicon = read_table(spark, folder, "lexicon")
    lex = {r["token"]: r["valence"] for r in lexicon.collect()}
    raw = read_table(spark, folder, "reviews").dropDuplicates(["seq"])
    scored = sentiment.text_sentiment(reviews.with_review_text(raw), lexicon)
    rows = scored.select("title", "body", "review_text", "text_sentiment").collect()
    assert rows
    for r in rows:
        assert r["review_text"] == py_review_text(r["title"], r["body"])
        assert r["text_sentiment"] == pytest.approx(py_score(r["review_text"], lex), abs=1e-4)
        assert -1.0 <= r["text_sentiment"] <= 1.0


def test_lexicons_of_any_length_score_alike(spark, small):
    lexicon = read_table(spark, small, "lexicon").select("token", "valence")
    long_ = lexicon.union(spark.range(10_000).selectExpr("concat('unused', id)", "1.5D"))
    raw = reviews.with_review_text(read_table(spark, small, "reviews").dropDuplicates(["seq"]))
    scores = [{r["seq"]: r["text_sentiment"] for r in sentiment.text_sentiment(raw, words).collect()} for words in (lexicon, long_)]
    assert scores[0] == scores[1]


def test_strongest_of_entries_that_differ_in_case_counts(spark):
    words = [("good", 1.0), ("Good", 2.0), ("GOOD", -0.5), (None, 1.0)]
    texts = spark.createDataFrame([("good",), ("",)], "review_text string")
    got = [r["text_sentiment"] for r in sentiment.text_sentiment(
        texts, spark.createDataFrame(words, "token string, valence double")).collect()]
    assert got == [py_score("good", {"good": 2.0}), 0.0]


def test_blend_examples(spark):
    df = spark.createDataFrame(
        [(1, 0.0, None), (2, 0.0, 1.0), (3, 0.0, 4.0), (4, 0.0, 5.0), (5, 0.9, 5.0), (6, -0.1, 1.0),
         (7, -0.1, 4.0)],
        "seq long, text_sentiment double, rating double")
    out = {r["seq"]: r for r in sentiment.blend(df).collect()}
    assert [round(out[i]["sentiment_score"], 6) for i in (1, 2, 3, 4, 5)] == [-0.525, -0.35, 0.175, 0.35, 1.0]
    assert out[1]["sentiment_bucket"] == "Negative"
    assert out[4]["sentiment_bucket"] == "Positive"
    assert out[3]["sentiment_bucket"] == "Neutral"
    assert out[6]["sentiment_bucket"] == "Negative"
