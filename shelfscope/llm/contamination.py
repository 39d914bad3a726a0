"""Benchmark decontamination by winnowed fingerprints.

A training document is contaminated by a benchmark item when both contain the
same run of ``SPAN`` consecutive words. Comparing every run would move every
word of the corpus, so the items are winnowed: of all k-grams in each
``SPAN``-word stretch only the one with the smallest rank is kept as its
fingerprint. Any run that a document shares with an item contains such a
fingerprint, so none is missed. The rank is a hash that puts k-grams with a long
first word first; long words are rare, and few other texts contain them.

A document looks at the words that begin a fingerprint and at the k-grams
behind them. Both tests use hash tables that grow with the benchmark, up to 4 MB
each; one of millions of fingerprints only lets more candidates through. Candidates are
joined with the fingerprints by an ordinary equi-join, whose strategy Spark
picks, then extended word by word, and kept if the shared run is long enough.

Items shorter than ``SPAN`` words count as one run of their full length. Null
and empty texts have no words: such documents have no hit, such items never
occur. Every input row gives one output row, repeated rows included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.near_copies import bit_table, in_table
from shelfscope.llm.words import plain_words

SPAN = 13
GRAM = 3
#: Least and greatest size of a hash table in words of 64 bits; in between it has one or two words for each member.
TABLE_WORDS = 1 << 12, 1 << 19


def _table(prints: DataFrame, column: str) -> list[int]:
    """A hash table of a column, in which few bits are set unless it is of the greatest size."""
    hashes = prints.select(column).distinct()
    least, greatest = TABLE_WORDS
    return bit_table(hashes, column, min(max(1 << hashes.count().bit_length(), least), greatest))


def _gram(words: str, at: Column, length: int = GRAM) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(words, at + j) for j in range(length)])


def _around(words: str, at: Column) -> Column:
    """The words from ``SPAN - 1`` before to ``SPAN - 1`` after a position."""
    start = F.greatest(at - (SPAN - 1), F.lit(0))
    return F.slice(words, start + 1, at - start + SPAN)


def _fingerprints(benchmark: DataFrame) -> DataFrame:
    """The winnowed k-grams of every item: hash, hash of the first word, and context."""
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    n = F.size("w")
    ranked = lambda length: F.transform(F.sequence(F.lit(0), n - length), lambda i: F.struct(
        (-F.length(F.get("w", i))).alias("rank"), _gram("w", i, length).alias("fingerprint"), i.alias("at")))
    grams = F.when(n >= GRAM, ranked(GRAM))
    for length in range(GRAM - 1, 0, -1):
        grams = grams.when(n == length, ranked(length))
    graded = items.select("item_id", "w", F.least(n, F.lit(SPAN)).alias("needed"), grams.alias("grams"))
    per_span = SPAN - GRAM + 1
    starts = F.sequence(F.lit(1), F.greatest(F.size("grams") - per_span + 1, F.lit(1)))
    kept = graded.select("item_id", "w", "needed", F.explode(F.array_distinct(F.transform(
        starts, lambda s: F.array_min(F.slice("grams", s, per_span))))).alias("g"))
    return kept.select(
        "item_id", "needed", "g.fingerprint", F.xxhash64(F.get("w", F.col("g.at"))).alias("first_word"),
        _around("w", F.col("g.at")).alias("item_words"), F.least("g.at", F.lit(SPAN - 1)).alias("item_at"))


def _run(step: int, first: int) -> Column:
    """How many words agree from the matched position on, going by ``step``."""
    differ = lambda j: ~F.coalesce(
        F.get("doc_words", F.col("doc_at") + j * step) == F.get("item_words", F.col("item_at") + j * step), F.lit(False))
    return F.array_min(F.filter(F.sequence(F.lit(first), F.lit(SPAN)), differ)) - first


def benchmark_hits(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document row: ``doc_id``, ``n_words``, ``hits`` (word ranges, end
    excluded, that lie in a shared run) and ``items`` (ids of the items found)."""
    prints = _fingerprints(benchmark)
    first_words, grams = _table(prints, "first_word"), _table(prints, "fingerprint")

    words = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", plain_words(F.col("text")).alias("w"))
    starts = F.filter(
        F.transform("w", lambda w, i: F.when(in_table(first_words, F.xxhash64(w)), i)),
        lambda i: i.isNotNull())
    anchored = words.select("row", "doc_id", "w", starts.alias("starts"))
    probes = F.filter(
        F.flatten(F.transform("starts", lambda i: F.array(*[
            F.struct(i.alias("at"), _gram("w", i, k).alias("fingerprint")) for k in range(1, GRAM + 1)]))),
        lambda p: in_table(grams, p["fingerprint"]))
    found = anchored.select("row", "doc_id", F.size("w").cast("bigint").alias("n_words"), F.explode_outer(
        F.transform(probes, lambda p: F.struct(p["at"], p["fingerprint"], _around("w", p["at"]).alias("words")))).alias("p"))
    candidates = found.select(
        "row", "doc_id", "n_words", "p.at", F.col("p.words").alias("doc_words"),
        F.least("p.at", F.lit(SPAN - 1)).alias("doc_at"),
        # Documents without a candidate get a key of their own, so that they spread evenly.
        F.coalesce("p.fingerprint", F.col("row")).alias("fingerprint"))
    runs = candidates.join(prints, "fingerprint", "left").select(
        "row", "doc_id", "n_words", "item_id", "needed", "at",
        _run(-1, 1).alias("before"), _run(1, 0).alias("after"))
    hit = F.col("before") + F.col("after") >= F.col("needed")
    return runs.groupBy("row", "doc_id", "n_words").agg(
        F.collect_set(F.when(hit, F.struct(
            (F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after")).alias("end")))).alias("hits"),
        F.collect_set(F.when(hit, F.col("item_id"))).alias("items")).drop("row")


def contamination(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document row: words, words hit, items found and the verdict.

    A document is contaminated if at least a twentieth of its words are hit."""
    hits = benchmark_hits(documents, benchmark)
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "hits", lambda r: F.sequence(r["start"], r["end"] - 1))))).cast("bigint")
    counted = hits.select("doc_id", "n_words", covered.alias("n_hit"), "items")
    return counted.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"))
