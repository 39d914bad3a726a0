"""Text quality by support vectors over naive Bayes features.

The model is fitted to at most about ``SAMPLE`` labelled texts, chosen by a hash of their id.

1. Features are word pairs and single words, and runs of letter kinds: a text is also
   read as the sequence of its kinds of characters (small and capital letters, digits,
   blanks, each mark), repeats left out, and runs of these stand for its writing habits.
   Each feature is present or absent and falls into one of ``SLOTS`` slots by its hash.
2. A slot's value is the logarithm of how much larger its share is in good texts than in
   poor ones.
3. A linear classifier with hinge loss is fitted to these values by dual coordinate
   descent, in one task. A fifth of the texts is set aside to turn distances from the
   boundary into probabilities.

Texts of any length are read in full. A null or empty text has no features and gets the
score of the boundary's offset. Rows are judged one by one, so repeated rows get equal
results. All other columns of the input are kept. Without labels of both kinds every text scores 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.counting import slot_counts
from shelfscope.llm.hashing import column_bytes, mix, slices, word_hashes
from shelfscope.sources.storage import stable, steps

SLOTS = 1 << 18
SAMPLE = 10_000
ROUNDS = 12
PENALTY = 1.0
GOOD_FROM = 0.3
KIND_RUNS = range(2, 6)

#: One number for small letters, capitals, digits, blanks and characters outside ASCII, and one for each mark.
_KIND = np.zeros(256, np.uint64)
_marks = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND[_marks] = np.arange(5, 5 + len(_marks))
_KIND[65:91], _KIND[48:58], _KIND[[9, 11, 12, 13, 32]], _KIND[10] = 1, 2, 3, 4


class Model(NamedTuple):
    """The weight and the value of every slot, the offset of the boundary, and how to read distances from it."""

    weights: np.ndarray
    values: np.ndarray
    offset: float
    slope: float
    shift: float


def _runs(items: np.ndarray, owners: np.ndarray, sizes: range, salt: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of all runs of consecutive items of one text, and the text of each."""
    for n in sizes:
        last = len(items) - n + 1
        if last <= 0:
            return
        total = np.full(last, salt + n, np.uint64)
        for i in range(n):
            total = mix(total + items[i:last + i])
        within = owners[:last] == owners[n - 1:]
        yield total[within], owners[:last][within]


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slots that each text of a column fills, each once, and the text of each slot."""
    words, counts = word_hashes(texts)
    data, at = column_bytes(texts)
    kinds = _KIND[data]
    changes = np.ones(len(data), bool)
    changes[1:] = kinds[1:] != kinds[:-1]
    changes[at[:-1][at[:-1] < len(data)]] = True
    of_text = np.repeat(np.arange(len(texts)), np.diff(at))
    found = [*_runs(words, np.repeat(np.arange(len(texts)), counts), range(1, 3), 0),
             *_runs(kinds[changes], of_text[changes], KIND_RUNS, 100)]
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    keys = np.unique(np.concatenate([owner * SLOTS + (h % np.uint64(SLOTS)).astype(np.int64) for h, owner in found]))
    return keys % SLOTS, keys // SLOTS


def log_ratios(good: np.ndarray, poor: np.ndarray) -> np.ndarray:
    """Naive Bayes values of all slots, from the numbers of good and poor texts that fill them."""
    share = lambda n: (n + 1.0) / (n.sum() + len(n))
    return np.log(share(good) / share(poor))


def fit_boundary(texts: list[np.ndarray], good: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights and offset of the boundary with the least hinge loss, by dual coordinate descent."""
    weights, offset, duals = np.zeros(len(values)), 0.0, np.zeros(len(texts))
    rows = [values[slots] / (np.linalg.norm(values[slots]) or 1.0) for slots in texts]
    signs = np.where(good, 1.0, -1.0)
    rng = np.random.default_rng(13)
    for _ in range(ROUNDS):
        for i in rng.permutation(len(texts)):
            slots, row, sign = texts[i], rows[i], signs[i]
            gradient = sign * (weights[slots] @ row + offset) - 1
            dual = min(max(duals[i] - gradient / (row @ row + 1), 0.0), PENALTY)
            step = (dual - duals[i]) * sign
            if step:
                duals[i] = dual
                weights[slots] += step * row
                offset += step
    return weights, offset


def fit_probability(distance: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve from distances to the share of good texts."""
    goal = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    columns, curve = np.stack([distance, np.ones(len(distance))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(curve @ columns, -30, 30)))
        slopes = columns @ (p - goal) + 1e-3 * curve
        curve = curve - np.linalg.solve((columns * (p * (1 - p))) @ columns.T + 1e-3 * np.eye(2), slopes)
    return float(curve[0]), float(curve[1])


def _distances(slots: np.ndarray, text: np.ndarray, n: int, weights: np.ndarray, values: np.ndarray) -> np.ndarray:
    length = np.sqrt(np.bincount(text, values[slots] ** 2, minlength=n))
    return np.bincount(text, weights[slots] * values[slots], minlength=n) / np.where(length > 0, length, 1)


def train(documents: DataFrame, labels: DataFrame) -> Model | None:
    """A model from the documents that ``labels`` calls ``good`` (1) or not (0); None without both kinds."""
    with steps():
        return _train(documents, labels)


def _train(documents: DataFrame, labels: DataFrame) -> Model | None:
    known = stable(labels.where(F.col("good").isin(0, 1)).select(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.col("good").cast("int").alias("good")))
    numbers = dict(known.groupBy("good").count().collect())
    if len(numbers) < 2:
        return None
    # The chosen ids are few, so the join leaves the texts where they are.
    share = min(1.0, SAMPLE / sum(numbers.values()))
    chosen = stable(known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(share * (1 << 20))))
    usable = stable(documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(chosen, "doc_id"))
    count = lambda good: slot_counts(usable.where(F.col("good") == good), SLOTS, lambda part: features(part)[0])
    values = log_ratios(count(1), count(0))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, good = [], []
        for batch in batches:
            for start, part in slices(batch.column(1)):
                slots, text = features(part)
                texts += np.split(slots, np.searchsorted(text, np.arange(1, len(part))))
                good += batch.column(0).slice(start, len(part)).to_pylist()
        good, aside = np.array(good, bool), np.arange(len(good)) % 5 == 0
        weights, offset = fit_boundary([t for t, a in zip(texts, aside) if not a], good[~aside], values)
        held = [t for t, a in zip(texts, aside) if a]
        owners = np.repeat(np.arange(len(held)), [len(t) for t in held])
        distance = _distances(np.concatenate([*held, np.zeros(0, np.int64)]), owners, len(held), weights, values) + offset
        slope, shift = fit_probability(distance, good[aside])
        yield pa.RecordBatch.from_arrays([pa.array([weights], pa.list_(pa.float64())), pa.array([offset]), pa.array([slope]),
                                          pa.array([shift])], names=["weights", "offset", "slope", "shift"])

    sample = usable.select("good", "text").repartition(1)
    found = sample.mapInArrow(fit, "weights array<double>, offset double, slope double, shift double").first()
    return Model(np.array(found.weights), values, found.offset, found.slope, found.shift)


def score(texts: DataFrame, model: Model | None) -> DataFrame:
    """Add ``score``, the probability of good quality, and ``predicted`` (1 from ``GOOD_FROM`` on),
    in place of any columns of these names."""
    texts = texts.drop("score", "predicted")
    if model is None:
        return texts.withColumns({"score": F.lit(0.5), "predicted": F.lit(1)})
    at = texts.columns.index("text")
    names = [f"c{i}" for i in range(len(texts.columns))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(at)):
                slots, text = features(part)
                distance = _distances(slots, text, len(part), model.weights, model.values) + model.offset
                good = 1 / (1 + np.exp(-np.clip(model.slope * distance + model.shift, -30, 30)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.slice(start, len(part)).columns, pa.array(good), pa.array((good >= GOOD_FROM).astype(np.int32))],
                    names=[*names, "score", "predicted"])

    kinds = ", ".join(f"{n} {f.dataType.simpleString()}" for n, f in zip(names, texts.schema))
    return texts.toDF(*names).mapInArrow(run, f"{kinds}, score double, predicted int").toDF(*texts.columns, "score", "predicted")
