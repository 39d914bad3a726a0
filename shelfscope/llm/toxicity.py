"""Toxicity by a weighted lexicon, matched with an Aho-Corasick automaton.

Texts are folded first: lower case, accents and look-alike letters of other
scripts to plain ones, and digits and signs inside words to the letters they
stand for. The automaton then finds all lexicon entries that begin a word, in
one pass however large the lexicon. Matches inside an exception phrase, such as
``trash can``, don't count. The score sets the weights found against the length
of the text, which counts by its logarithm.

``train`` learns weights from labelled texts. A general entry starts with the weight
of the list below, which counts as much as ``PRIOR`` texts, and moves towards the share
of toxic texts among those that hold it. New entries are words and word beginnings that
stand out in toxic texts by a likelihood-ratio test. One at a time, it takes the one
found in most toxic texts that no entry explains yet, so words that merely stand beside
an insult are left out. It learns from about ``SAMPLE`` labelled texts at most, chosen by
a hash of id and text.

A null or empty text has score 0. Rows are judged one by one, so repeated rows
get equal results. All columns of the input are kept.
"""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from shelfscope.sources.storage import stable

SAMPLE = 20_000
#: How many labelled texts the weight of a general entry counts for.
PRIOR = 4.0
#: Smallest likelihood-ratio statistic of a learned entry; chance reaches it once in two million tries.
EVIDENCE = 25.0
#: A learned entry occurs in at least this share of toxic texts among all that have it.
PURITY = 0.9
#: An entry must explain this many texts that no other one does.
FEWEST = 3
STEMS = range(4, 8)
LENGTH_WEIGHT = 0.03
TOXIC_FROM = 0.7

#: General insults with their weights; words that are mostly meant literally have little.
LEXICON = {
    "asshole": 1.0, "bastard": 1.0, "bitch": 1.0, "clown": 0.1, "coward": 0.3, "cretin": 1.0, "disgusting": 0.3,
    "dumb": 0.6, "garbage": 0.1, "idiot": 1.0, "imbecile": 1.0, "jerk": 0.6, "loser": 0.8, "moron": 1.0,
    "pathetic": 0.6, "pig": 0.1, "scum": 1.0, "stupid": 0.8, "trash": 0.1, "vermin": 0.3, "worthless": 0.9,
}
#: Harmless phrases that hold a word of the lexicon.
EXCEPTIONS = [
    "clown fish", "circus clown", "garbage can", "garbage collection", "garbage collector", "garbage truck",
    "guinea pig", "jerk chicken", "pig iron", "trash bag", "trash bin", "trash can", "vermin control",
]
#: Letters of other scripts, and digits and signs in words, that stand for Latin letters.
LOOK_ALIKES = str.maketrans({
    "а": "a", "в": "b", "е": "e", "і": "i", "ј": "j", "к": "k", "м": "m", "н": "h", "о": "o", "р": "p", "с": "c",
    "т": "t", "у": "y", "х": "x", "ѕ": "s", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x",
})
SUBSTITUTES = str.maketrans({"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"})

_MARKS = re.compile(r"[̀-ͯ]+")
_MASKED = re.compile(r"(?<![0-9@$])[0-9@$]*[^\W\d_][0-9@$]*(?:[^\W\d_]+[0-9@$]*)*")
_GAPS = re.compile(r"[^a-z\u0080-\U0010ffff]+")


def fold(text: str) -> str:
    """The words of a text in their plain form, each after one blank."""
    plain = text.lower()
    if not plain.isascii():
        plain = _MARKS.sub("", unicodedata.normalize("NFKD", plain)).translate(LOOK_ALIKES)
    if re.search(r"[0-9@$]", plain):
        plain = _MASKED.sub(lambda m: m[0].translate(SUBSTITUTES), plain)
    return f" {_GAPS.sub(' ', plain).strip()} "


def _terms(text: str | None) -> set[str]:
    """The words of a text, each with a blank after it, and their beginnings."""
    words = set(fold(text or "").split())
    return {f"{w} " for w in words} | {w[:n] for w in words for n in STEMS if len(w) >= n}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts each word and word beginning occurs."""
    counts = Counter(), Counter()
    for batch in batches:
        for toxic, text in zip(batch.column(0), batch.column(1)):
            counts[toxic.as_py()].update(_terms(text.as_py()))
    for toxic, by_term in enumerate(counts):
        yield pa.RecordBatch.from_arrays([
            pa.array(by_term.keys(), pa.string()),
            pa.array([n if toxic else 0 for n in by_term.values()], pa.int64()),
            pa.array([0 if toxic else n for n in by_term.values()], pa.int64())], names=["term", "toxic", "other"])


def _evidence(toxic: Column, other: Column, share: float) -> Column:
    """Likelihood-ratio statistic for toxic texts being more than their usual share."""
    n = toxic + other
    part = lambda k, usual: F.when(k > 0, k * F.log(k / n / usual)).otherwise(0.0)
    return 2 * (part(toxic, share) + part(other, 1 - share))


def train(labelled: DataFrame) -> dict[str, float]:
    """A lexicon from rows with ``text`` and ``toxic`` (0 or 1), added to the general one.
    An entry that ends in a blank is a whole word, any other begins one."""
    usable = labelled.where(F.col("toxic").isin(0, 1)).withColumn("toxic", F.col("toxic").cast("int"))
    one_in = -(-usable.count() // SAMPLE) or 1
    key = [c for c in ("doc_id", "text") if c in labelled.columns]
    sample = stable(usable.where(F.pmod(F.xxhash64(*key), F.lit(one_in)) == 0).select("toxic", "text"))
    lexicon = {f"{w} ": weight for w, weight in LEXICON.items()}
    texts = sample.agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).first()
    if not texts.toxic or texts.toxic == texts.n:
        return lexicon
    summed = sample.mapInArrow(_count, "term string, toxic bigint, other bigint").groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    telling = (F.col("toxic") >= PURITY * (F.col("toxic") + F.col("other"))) & (
        _evidence(F.col("toxic"), F.col("other"), texts.toxic / texts.n) >= EVIDENCE)
    found = {r.term: r for r in summed.where(telling | F.col("term").isin(*lexicon)).withColumn("telling", telling).collect()}
    weight = lambda term, prior: (PRIOR * prior + found[term].toxic) / (PRIOR + found[term].toxic + found[term].other)
    unexplained = Counter({frozenset(r.terms): r.n for r in _telling_sets(
        sample.where("toxic = 1"), {term for term, r in found.items() if r.telling}, lexicon).collect()})
    lexicon = {term: weight(term, prior) if term in found else prior for term, prior in lexicon.items()}
    while True:
        covers: Counter = Counter()
        for terms, n in unexplained.items():
            covers.update(dict.fromkeys(terms, n))
        term, n = min(covers.items(), key=lambda c: (-c[1], len(c[0]), c[0]), default=("", 0))
        if n < FEWEST:
            return lexicon
        lexicon[term] = weight(term, 1.0)
        unexplained = Counter({terms: n for terms, n in unexplained.items() if term not in terms})


def _telling_sets(toxic: DataFrame, telling: set[str], lexicon: dict[str, float]) -> DataFrame:
    """The sets of telling ``terms`` of texts without an entry of the lexicon, and how many texts have each."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        general = _automaton(lexicon)
        for batch in batches:
            texts = [t for t in batch.column(0).to_pylist() if not weigh(t, general)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([sorted(_terms(t) & telling) for t in texts], pa.list_(pa.string()))], names=["terms"])

    return toxic.select("text").mapInArrow(run, "terms array<string>").groupBy("terms").agg(F.count(F.lit(1)).alias("n"))


def _automaton(lexicon: dict[str, float]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in lexicon.items():
        found.add_word(f" {term}", (weight, len(term.strip())))
    for phrase in EXCEPTIONS:
        found.add_word(f" {phrase} ", (0.0, len(phrase)))
    found.make_automaton()
    return found


def weigh(text: str | None, automaton: ahocorasick.Automaton) -> float:
    """The score of one text, from 0 to 1."""
    plain = fold(text or "")
    hits, excused = {}, []
    for end, (weight, length) in automaton.iter(plain):
        start = plain.rfind(" ", 0, end - length + 1) + 1 if plain[end] != " " else end - length
        if weight:
            hits[start] = max(weight, hits.get(start, 0.0))
        else:
            excused.append((start, end))
    total = sum(w for start, w in hits.items() if not any(a <= start < b for a, b in excused))
    return total / (total + LENGTH_WEIGHT * math.log2(2 + plain.count(" "))) if total else 0.0


def score(texts: DataFrame, lexicon: dict[str, float], text: str = "text") -> DataFrame:
    """Add ``score`` and ``predicted`` (1 from ``TOXIC_FROM`` on)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(lexicon)
        for batch in batches:
            scores = [weigh(t.as_py(), automaton) for t in batch.column(names.index(text))]
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array(scores, pa.float64()),
                pa.array([int(s >= TOXIC_FROM) for s in scores], pa.int32())], names=[*names, "score", "predicted"])

    names = texts.columns
    return texts.mapInArrow(run, StructType(
        [*texts.schema, StructField("score", DoubleType()), StructField("predicted", IntegerType())]))
