"""Theme mining checked against a brute-force reading of the rules."""

from collections import Counter

from pyspark.sql import functions as F

from shelfscope.config import ThemeRules
from shelfscope.operators import themes
from shelfscope.plans import jobs


def py_phrases(norm, stop):
    words = [w for w in norm.split(" ") if len(w) >= 2 and w not in stop]
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def py_top(counter, top_n, cap=300):
    ranked = sorted(counter.items(), key=lambda kv: (-kv[1], kv[0]))[:cap]
    out = []
    for phrase, _ in ranked:
        if len(out) >= top_n:
            break
        if phrase.isdigit() or any(phrase in a or a in phrase for a in out):
            continue
        out.append(phrase)
    return out


def test_phrases_counts_and_selection(spark):
    stop = {"the", "and", "is"}
    # Made-up review texts for the test.
    rows = [
        (1, "P1", "B", "Positive", "the wheels are smooth and the handle is sturdy"),
        (2, "P1", "B", "Positive", "wheels are smooth 2026 2026 picked"),
        (3, "P1", "B", "Negative", "zip broke zip broke a b"),
        (4, "P2", "B", "Positive", "wheels wheels wheels"),
        (5, "P2", "C", "Negative", "x y"),
    ]
    corpus = spark.createDataFrame(rows, "seq long, asin string, brand string, sentiment_bucket string, norm_text string")
    stopwords = spark.createDataFrame([(w,) for w in sorted(stop)], "word string")
    grams = themes.review_ngrams(corpus, stopwords).collect()
    by_seq = {}
    for g in grams:
        by_seq.setdefault(g["seq"], []).append(g["phrase"])
    for seq, _, _, _, norm in rows:
        assert sorted(by_seq.get(seq, [])) == sorted(py_phrases(norm, stop))
    counts = themes.phrase_counts(corpus, stopwords)
    top = {(r["level"], r["group_key"], r["sentiment_bucket"]): r["phrases"]
           for r in themes.top_phrases(themes.phrase_ranking(counts)).collect()}
    groups = {}
    for _, asin, brand, bucket, norm in rows:
        groups.setdefault(("asin", asin, bucket), Counter()).update(py_phrases(norm, stop))
        groups.setdefault(("brand", brand, bucket), Counter()).update(py_phrases(norm, stop))
    for key, counter in groups.items():
        if not counter:
            assert key not in top
            continue
        n = ThemeRules().per_product if key[0] == "asin" else ThemeRules().per_brand
        assert top[key] == py_top(counter, n), key
    # All-digit phrases are skipped, but a bigram starting with digits is not.
    assert "2026" not in top[("asin", "P1", "Positive")]
    assert "2026 2026" in top[("asin", "P1", "Positive")]


def test_corpus_needs_two_words_before_stop_removal(spark):
    df = spark.createDataFrame(
        [(1, "a", "b", "Positive", "the it"), (2, "a", "b", "Positive", "Great!"),
         (3, "a", "b", "Neutral", "fine bag here"), (4, "a", "b", "Negative", "")],
        "seq long, asin string, brand string, sentiment_bucket string, review_text string")
    kept = [r["seq"] for r in themes.theme_corpus(df).collect()]
    assert kept == [1]


def test_summary_sentence_fallbacks(spark):
    df = spark.createDataFrame([(["a", "b"], []), ([], ["c"])], "p array<string>, c array<string>")
    got = [r["s"] for r in df.select(themes.summary_sentence(F.col("p"), F.col("c")).alias("s")).collect()]
    assert got == ["Customers most often praise a, b; complaints center on isolated issues.",
                   "Customers most often praise overall usability; complaints center on c."]


def test_stop_lists_of_any_length_work_alike(spark):
    # Made-up review texts for the test.
    rows = [(1, "P1", "B", "Positive", "the wheels are smooth and the handle is sturdy"),
            (2, "P2", "B", "Negative", "is the zip is broke and the lock")]
    corpus = spark.createDataFrame(rows, "seq long, asin string, brand string, sentiment_bucket string, norm_text string")
    short = spark.createDataFrame([("the",), ("AND",), ("is",), ("Is",), (None,)], "word string")
    long_ = short.union(spark.range(20_000).selectExpr("concat('unused', id)"))

    def counts(stopwords):
        return sorted(tuple(r) for r in themes.phrase_counts(corpus, stopwords).collect())

    assert counts(short) == counts(long_)
    assert ("asin", "P2", "Negative", "zip broke", 1) in counts(long_)


def test_each_review_is_scored_and_split_once(spark, small):
    a = jobs.analysis(spark, small)
    plan = a.phrase_counts._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("struct(mixed, ") == 1
    assert plan.count("regexp_replace(lower(review_text") == 1
    assert "size(phrases" not in plan and plan.count("split(norm_text") == 1


def test_phrases_are_counted_only_for_the_groups_a_table_reads(spark, small):
    kept = jobs.analysis(spark, small, materialize=True)
    plain = jobs.analysis(spark, small)
    for table, level in (("brand_themes", "brand"), ("product_themes", "asin")):
        plan = plain._phrases_of(level)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("count(1) AS occurrences") < plan.index(f".level = {level})")
        assert {r["level"] for r in kept._phrases_of(level).select("level").distinct().collect()} == {level}
        assert sorted(kept.table(table).collect()) == sorted(plain.table(table).collect())
