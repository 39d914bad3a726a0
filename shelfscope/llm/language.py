"""Language identification of whole texts, with spans for mixed ones.

A word is scored for each language by its letter trigrams. Its script narrows
the choice first: languages that never use the script are out. A Viterbi search
then finds the best sequence of languages over all words of the text, where each
switch costs ``SWITCH``, so a stray foreign name does not start a span but a
foreign sentence does. The language with most words is the text's language, and
its share of the words is the score.

``train`` learns from labelled texts: at most about ``SAMPLE`` of them, chosen by
a hash of the text. The model keeps the ``TRIGRAMS`` most frequent trigrams.

A text that is null or has no letters is ``und`` with score 0. So is every text
if there was nothing to learn from. Rows are judged one by one: repeated rows
give equal results. All columns of the input are kept.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, StringType, StructField, StructType)

SAMPLE = 20_000
#: Most features kept of each language, the commonest first.
TRIGRAMS = 50_000
SWITCH = 15.0
#: The most a single word may speak against a language.
WORD_LIMIT = 8.0
KNOWN_WORDS = 300_000
UNKNOWN = "und"

#: Number signs such as a half or a superscript two, which patterns count as word characters.
_NUMBER_SIGNS = "".join(c for c in map(chr, range(0x20000)) if c.isalnum() and not c.isalpha() and not c.isdecimal())
WORD = re.compile(rf"[^\W\d_{_NUMBER_SIGNS}]+")
_LETTERS_OR_SIGNS = re.compile(r"[^\W\d_]+")

#: First code point of each stretch of letters, and its script.
SCRIPTS = [
    (0x0041, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0700, "other"), (0x0900, "devanagari"), (0x0980, "bengali"), (0x0A00, "gurmukhi"),
    (0x0A80, "gujarati"), (0x0B00, "oriya"), (0x0B80, "tamil"), (0x0C00, "telugu"), (0x0C80, "kannada"),
    (0x0D00, "malayalam"), (0x0D80, "sinhala"), (0x0E00, "thai"), (0x0E80, "lao"), (0x0F00, "tibetan"),
    (0x1000, "myanmar"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "ethiopic"), (0x1380, "other"),
    (0x1780, "khmer"), (0x1800, "mongolian"), (0x18B0, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "other"), (0x3400, "han"), (0xA000, "other"),
    (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "latin"), (0xFB13, "other"),
]
_STARTS = [start for start, _ in SCRIPTS]


def words_in(text: str) -> list[str]:
    """All matches of ``WORD``; its long list of signs is only searched where a word holds one."""
    found = _LETTERS_OR_SIGNS.findall(text)
    if "".join(found).isalpha():
        return found
    return [part for word in found for part in ([word] if word.isalpha() else WORD.findall(word))]


def script(word: str) -> str:
    """The script of a word's first letter."""
    return SCRIPTS[max(bisect_right(_STARTS, ord(word[0])) - 1, 0)][1]


def _trigrams(word: str) -> list[str]:
    padded = f" {word} "
    return [padded[i:i + 3] for i in range(len(word))]


def _features(word: str) -> list[str]:
    return [*_trigrams(word), f"script:{script(word)}"]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    words: dict[str, Counter] = defaultdict(Counter)
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1)):
            words[lang.as_py()].update(words_in(text.as_py().lower()))
    for lang, counts in words.items():
        features: Counter = Counter()
        for word, n in counts.items():
            for feature in _features(word):
                features[feature] += n
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(features)), pa.array(features.keys()), pa.array(features.values(), pa.int64())],
            names=["lang", "feature", "n"])


def train(labelled: DataFrame) -> dict:
    """A model from rows with ``text`` and ``lang``; rows without either are skipped.

    It learns from about ``SAMPLE`` rows at most, chosen by a hash of ``doc_id`` (where there is one) and text."""
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    one_in = -(-usable.count() // SAMPLE) or 1
    key = [c for c in ("doc_id", "text") if c in labelled.columns]
    sample = usable.where(F.pmod(F.xxhash64(*key), F.lit(one_in)) == 0).select("lang", "text")
    counts = sample.mapInArrow(_count, "lang string, feature string, n bigint")
    summed = counts.groupBy("feature", "lang").agg(F.sum("n").alias("n"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "feature"))
    rows = summed.withColumn("place", place).where(F.col("place") <= TRIGRAMS).collect()
    languages = sorted({r.lang for r in rows})
    table: dict[str, np.ndarray] = {}
    for r in rows:
        table.setdefault(r.feature, np.zeros(len(languages)))[languages.index(r.lang)] = r.n
    grams = {k: v for k, v in table.items() if not k.startswith("script:")}
    total = sum(grams.values(), np.zeros(len(languages)))
    smooth = 0.1
    floor = total + smooth * (len(grams) + 1)
    letters = sum((v for k, v in table.items() if k.startswith("script:")), np.zeros(len(languages)))
    seen = np.array([*grams.values(), np.zeros(len(languages))])
    scripts = {k[7:]: v > 0.01 * letters for k, v in table.items() if k.startswith("script:")}
    return {
        "languages": languages,
        # Each trigram's row of weights; the last row is for all others.
        "grams": {k: row for row, k in enumerate(grams)},
        "weights": np.log((seen + smooth) / floor).astype(np.float32),
        "scripts": {k: v for k, v in scripts.items() if v.any()},
    }


class _Words(dict):
    """Row of each known word in the table of scores."""

    def __init__(self, model: dict):
        super().__init__()
        self.model = model
        self.scores = np.zeros((1024, len(model["languages"])), np.float32)

    def scores_of(self, found: list[str]) -> np.ndarray:
        """A row of scores for each word of a text; words not met before are scored all at once."""
        new = [word for word in set(found) if word not in self]
        if new:
            self._score(new)
        return self.scores[np.fromiter(map(self.__getitem__, found), np.int64, len(found))].astype(np.float64)

    def _score(self, new: list[str]) -> None:
        while len(self) + len(new) > len(self.scores):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        grams, scripts = self.model["grams"], self.model["scripts"]
        unseen, places, starts, rows, allowed = len(grams), [], [], [], []
        for row, word in enumerate(new, len(self)):
            self[word] = row
            languages = scripts.get(script(word))
            if languages is not None:
                rows.append(row)
                allowed.append(languages)
                starts.append(len(places))
                places += [grams.get(gram, unseen) for gram in _trigrams(word)]
        if rows:
            score = np.add.reduceat(self.model["weights"][places], starts, axis=0)
            score = np.where(allowed, score, -np.inf)
            self.scores[rows] = np.maximum(score - score.max(axis=1, keepdims=True), -WORD_LIMIT)


def _one_language(scores: np.ndarray, best: int) -> bool:
    """Whether no stretch of words speaks for another language by more than a
    switch costs; then the best sequence has no switch."""
    gain = np.cumsum(scores - scores[:, best:best + 1], axis=0)
    low = np.minimum(np.minimum.accumulate(gain, axis=0), 0)
    return bool((gain - low).max() <= SWITCH)


def best_sequence(scores: np.ndarray) -> list[int]:
    """The languages of all words with the highest total score less switches."""
    value, came = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        top = max(value)
        switch, source = top - SWITCH, value.index(top)
        came.append([i if v >= switch else source for i, v in enumerate(value)])
        value = [(v if v >= switch else switch) + s for v, s in zip(value, row)]
    at, path = value.index(max(value)), []
    for step in reversed(came):
        path.append(at)
        at = step[at]
    return path[::-1]


def _judge(text: str | None, words: _Words) -> tuple[str, float, list[dict]]:
    languages = words.model["languages"]
    found = words_in((text or "").lower())
    if not found or not languages:
        return UNKNOWN, 0.0, []
    scores = words.scores_of(found)
    best = int(scores.sum(axis=0).argmax())
    if _one_language(scores, best):
        return languages[best], 1.0, [{"lang": languages[best], "words": len(found)}]
    path = np.array(best_sequence(scores))
    ends = np.append(np.flatnonzero(np.diff(path)) + 1, len(path))
    spans = [{"lang": languages[path[end - 1]], "words": int(n)} for end, n in zip(ends, np.diff(ends, prepend=0))]
    share = np.bincount(path, minlength=len(languages)) / len(path)
    return languages[int(share.argmax())], float(share.max()), spans


RESULT = [
    StructField("lang_pred", StringType()),
    StructField("score", DoubleType()),
    StructField("spans", ArrayType(StructType([StructField("lang", StringType()), StructField("words", IntegerType())]))),
]


def identify(texts: DataFrame, model: dict, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` (language and number of words, in order)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _Words(model)
        for batch in batches:
            judged = []
            for value in batch.column(names.index(text)):
                if len(words) > KNOWN_WORDS:
                    words = _Words(model)
                judged.append(_judge(value.as_py(), words))
            langs, scores, spans = zip(*judged) if judged else ((), (), ())
            yield pa.RecordBatch.from_arrays([
                *batch.columns, pa.array(langs, pa.string()), pa.array(scores, pa.float64()),
                pa.array(spans, pa.list_(pa.struct([("lang", pa.string()), ("words", pa.int32())]))),
            ], names=[*names, *(f.name for f in RESULT)])

    names = texts.columns
    return texts.mapInArrow(run, StructType([*texts.schema, *RESULT]))
