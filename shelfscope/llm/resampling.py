"""Importance resampling: draw the documents that look most like a target corpus.

1. Features are runs of one or more consecutive words. Each falls into a bucket by the
   CRC-32 of its UTF-8 bytes. To compute these sums, distinct features of equal length
   form a matrix of bytes whose columns update all sums of the matrix at once.
2. Buckets are counted over the whole corpus and the whole target. A bucket's gain is
   the logarithm of how much more common it is in the target, in thousandths; a
   document's weight is the sum of the gains of its features.
3. Weights plus Gumbel noise, seeded by document id, rank the documents. Taking the
   highest ones draws without replacement in proportion to the weights.

Only bucket counts reach the driver. A null or empty text has no features and weight 0.
Texts of any length count whole; documents shorter than ``shortest`` words are weighed but
never drawn. Repeated rows are drawn like other rows, next to each other. Missing ids
count as empty ones. An empty corpus gives an empty result, an empty target a flat one.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.counting import slot_counts
from shelfscope.llm.hashing import column_bytes, slices
from shelfscope.operators.ranking import ordered_number

#: Features longer than this are summed one by one.
LONG = 256

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Digits, letters and all bytes of non-ASCII characters belong to words.
_WORD = np.zeros(256, bool)
for _first, _last in (("0", "9"), ("A", "Z"), ("a", "z")):
    _WORD[ord(_first):ord(_last) + 1] = True
_WORD[128:] = True


def _remainders() -> np.ndarray:
    """The CRC-32 remainder of every byte."""
    found = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        found = np.where(found & 1, found >> 1 ^ np.uint32(0xEDB88320), found >> 1).astype(np.uint32)
    return found


_CRC = _remainders()


def words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The lower-cased words of a column in order, and how many each text has."""
    data, at = column_bytes(texts)
    inside = _WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    begins = at[:-1][at[:-1] < len(data)]
    first[begins] = inside[begins]
    kept = _LOWER[data[inside]]
    ends = np.append(np.flatnonzero(first[inside]), len(kept)).astype(np.int64)
    found = pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(kept)])
    return found, np.diff(np.searchsorted(np.flatnonzero(first), at))


def features(texts: pa.Array, longest: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All runs of up to ``longest`` words, the text of each, and the words per text."""
    single, counts = words(texts)
    text = np.repeat(np.arange(len(counts)), counts)
    runs, owners = [single], [text]
    for n in range(2, longest + 1):
        last = max(len(single) - n + 1, 0)
        within = pa.array(text[:last] == text[n - 1:])
        parts = [single.slice(i, last).filter(within) for i in range(n)]
        runs.append(pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())))
        owners.append(text[:last][within.to_numpy(zero_copy_only=False)])
    return pa.concat_arrays(runs), np.concatenate(owners), counts


def checksums(values: pa.Array) -> np.ndarray:
    """The CRC-32 of every value of a binary column."""
    _, ends, data = values.buffers()
    at = np.frombuffer(ends, np.int64)[values.offset:values.offset + len(values) + 1]
    data = np.frombuffer(data or b"", np.uint8)
    lengths = np.diff(at)
    order = np.argsort(lengths, kind="stable")
    sizes, starts = np.unique(lengths[order], return_index=True)
    found = np.zeros(len(values), np.uint32)
    for size, members in zip(sizes, np.split(order, starts[1:])):
        if size > LONG:
            found[members] = [zlib.crc32(data[at[i]:at[i + 1]]) for i in members]
            continue
        columns = data[at[members] + np.arange(size)[:, None]]
        sums = np.full(len(members), 0xFFFFFFFF, np.uint32)
        for column in columns:
            sums = _CRC[(sums ^ column) & 0xFF] ^ sums >> 8
        found[members] = ~sums
    return found


def bucketed(texts: pa.Array, longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket and the text of every feature, and the words per text."""
    runs, text, counts = features(texts, longest)
    coded = runs.dictionary_encode()
    of_value = (checksums(coded.dictionary) % np.uint32(buckets)).astype(np.int64)
    return of_value[coded.indices.to_numpy()], text, counts


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The gain of each bucket from its counts in both corpora, each count raised by one."""
    in_corpus, in_target = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.floor(1000 * np.log((target + 1.0) * in_corpus / ((corpus + 1.0) * in_target))).astype(np.int64)


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, shortest: int = 20, longest_run: int = 1,
             buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Per document row: ``doc_id``, ``n_features``, ``weight``, ``score`` and, for the drawn
    ``percent`` of all documents of at least ``shortest`` words, ``rank``."""
    slots = lambda part: bucketed(part, longest_run, buckets)[0]
    gain = gains(slot_counts(documents, buckets, slots), slot_counts(target, buckets, slots))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(1)):
                bucket, text, counts = bucketed(part, longest_run, buckets)
                total = np.zeros(len(part), np.int64)
                np.add.at(total, text, gain[bucket])
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(start, len(part)), pa.array(counts, pa.int64()),
                    pa.array(np.bincount(text, minlength=len(part)), pa.int64()), pa.array(total)],
                    names=["doc_id", "n_words", "n_features", "weight"])

    weighed = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(
        weigh, "doc_id bigint, n_words bigint, n_features bigint, weight bigint")
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    draw = F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((draw + 0.5) / 4294967296.0)))
    scored = weighed.select("doc_id", "n_features", "weight", (F.col("weight") + noise).cast("bigint").alias("score"),
                            (F.col("n_words") < shortest).alias("short"))
    placed = ordered_number(scored, ["short"], [F.desc("score"), F.asc_nulls_last("doc_id")], "place", total="n")
    drawn = ~F.col("short") & (F.col("place") <= F.floor(F.lit(percent) * F.col("n") / 100))
    return placed.select("doc_id", "n_features", "weight", "score", F.when(drawn, F.col("place")).alias("rank"))
