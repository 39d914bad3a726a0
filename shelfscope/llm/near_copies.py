"""Near-duplicate documents: MinHash bands, odd sketches, and a full check.

Documents are linked when their sets of five-word shingles have a Jaccard
similarity of 0.75 or more; linked documents form components, and the document
with the smallest id of each component stays.

1. Every document gets 128 MinHash samples. Groups of four samples form 32
   bands; two documents at the threshold share a band with a probability above
   0.99999. The samples are also folded into an odd sketch: each flips one of
   512 bits, so the XOR of two sketches counts the samples in which they differ.
   Documents with equal shingle sets are represented by the smallest id.
2. In each band, members are paired with the smallest and the largest id only,
   never with each other. Sketches that differ too much end a pair; the others
   are checked on their full shingle sets.
3. Where a band still holds several components, its members are compared across
   them, by a parity bitmap of the whole shingle set. The XOR of two bitmaps has
   at most as many bits as the sets have differing shingles, so it rules out
   pairs below the threshold without ever ruling out a link. What remains is
   checked in full. Large groups of copies, joined in step 2, add nothing here.

Shingles, samples and sets are computed for whole texts on the executors; the
driver sees row counts and a bit table of fixed size.

Null, empty and blank texts have no shingles and are linked with nothing.
Repeated rows give repeated result rows. Rows that share an id count as one
document with several texts. A row without an id takes part under the id of a
document with the same shingles, or has no component, and is kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.components import components
from shelfscope.llm.hashing import mix, shingle_sets, slices
from shelfscope.sources.storage import only_result, stable

SIMILARITY_PERCENT = 75
BANDS, ROWS = 32, 4
SKETCH_WORDS = 8
#: At the threshold sketches differ in 57 bits on average, with a deviation of 9.
MOST_DIFFERENT_BITS = 102
PARITY_BITS = 2048
BLOCK = 4096
FILTER_WORDS = 1 << 16

_seeds = np.random.default_rng(75)
_FACTORS = _seeds.integers(0, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _seeds.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_SAMPLE = np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(32)

SIGNATURE = ("doc_id bigint, n_shingles bigint, set_key binary, bands array<bigint>, sketch array<bigint>")


def _samples(shingles: np.ndarray) -> np.ndarray:
    """The MinHash samples of a shingle set."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for start in range(0, len(low), BLOCK):
        np.minimum(least, (low[start:start + BLOCK, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    return least


def _signature(shingles: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
    tagged = mix(_samples(shingles).astype(np.uint64) | _SAMPLE)
    bands = mix(np.bitwise_xor.reduce(tagged.reshape(BANDS, ROWS), axis=1) + np.arange(BANDS, dtype=np.uint64))
    flips = np.bincount((tagged % np.uint64(64 * SKETCH_WORDS)).astype(np.int64), minlength=64 * SKETCH_WORDS) & 1
    sketch = np.packbits(flips.astype(np.uint8)).view(np.int64)
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), bands.view(np.int64), sketch


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and shingle sets, about a megabyte of text at a time: the hashes of a whole
    batch take several times its memory."""
    for batch in batches:
        for start, texts in slices(batch.column(1)):
            yield batch.column(0).slice(start, len(texts)), shingle_sets(texts)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _shingled(batches):
        signed = [_signature(s) if len(s) else (None, None, None) for s in sets]
        yield pa.RecordBatch.from_arrays([
            ids, pa.array([len(s) for s in sets], pa.int64()),
            pa.array([s[0] for s in signed], pa.binary()),
            pa.array([s[1] for s in signed], pa.list_(pa.int64())),
            pa.array([s[2] for s in signed], pa.list_(pa.int64())),
        ], names=["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _shingled(batches):
        yield pa.RecordBatch.from_arrays(
            [ids, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], names=["doc_id", "shingles"])


def parity(shingles: np.ndarray) -> np.ndarray:
    """A bitmap in which every shingle of a set flips one bit."""
    flips = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(flips.astype(np.uint8)).view(np.int64)


def _parities(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, sets in _shingled(batches):
        yield pa.RecordBatch.from_arrays([
            ids, pa.array([len(s) for s in sets], pa.int32()),
            pa.array([parity(s) for s in sets], pa.list_(pa.int64()))], names=["id", "size", "parity"])


def bit_table(rows: DataFrame, column: str, size: int = FILTER_WORDS) -> list[int]:
    """The low bits of all values of a column of hashes or keys, as set bits in a
    table of ``size`` words, a power of two."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(column).bitwiseAND(F.lit(63)).cast("int"))
    word = F.shiftright(F.col(column), 6).bitwiseAND(F.lit(size - 1))
    table = [0] * size
    for row in rows.groupBy(word.alias("word")).agg(F.bit_or(bit).alias("bits")).collect():
        table[row.word] = row.bits
    return table


def in_table(table: list[int], column: str | Column) -> Column:
    """A test that holds for every value in the table and, as long as these are few,
    for hardly any other."""
    words = F.from_json(F.lit(str(table)), "array<bigint>")
    value = F.col(column) if isinstance(column, str) else column
    word = F.shiftright(value, 6).bitwiseAND(F.lit(len(table) - 1)).cast("int")
    return F.call_function("getbit", F.get(words, word), value.bitwiseAND(F.lit(63)).cast("int")) == 1


def _different_bits() -> Column:
    return sum(F.bit_count(F.get("sketch_a", i).bitwiseXOR(F.get("sketch_b", i))) for i in range(SKETCH_WORDS))


def may_be_linked() -> Column:
    """Whether two whole sets can be similar enough, from their sizes and parity bitmaps."""
    differing = F.aggregate(
        F.zip_with("parity_a", "parity_b", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, x: n + x)
    return (100 + SIMILARITY_PERCENT) * differing <= (100 - SIMILARITY_PERCENT) * (F.col("size_a") + F.col("size_b"))


def _linked(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    pairs = stable(pairs)
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    sets = documents.where(in_table(bit_table(ids, "doc_id"), "doc_id")).mapInArrow(_full_sets, "doc_id bigint, shingles array<bigint>")
    sets = stable(sets.join(ids, "doc_id", "left_semi"))
    side = lambda c: sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"set_{c}"))
    both = pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", (F.size("set_a") + F.size("set_b")).alias("total"),
        F.size(F.array_intersect("set_a", "set_b")).alias("shared"))
    return stable(both.where(
        100 * F.col("shared") >= SIMILARITY_PERCENT * (F.col("total") - F.col("shared"))).select("a", "b").distinct())


@only_result
def near_copies(documents: DataFrame) -> DataFrame:
    """Per document row: ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``."""
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    signed = stable(texts.mapInArrow(_signatures, SIGNATURE))
    sets = stable(signed.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull()).groupBy("set_key").agg(
        F.min(F.struct("doc_id", "bands", "sketch")).alias("one")).select("set_key", "one.*"))
    sketches = sets.select("doc_id", "sketch")

    banded = sets.select(F.col("doc_id").alias("id"), F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    members = stable(banded.join(shared, "band"))
    side = lambda c: sketches.select(F.col("doc_id").alias(c), F.col("sketch").alias(f"sketch_{c}"))
    ends = members.select(F.col("low").alias("a"), F.col("id").alias("b")).union(
        members.select(F.col("id").alias("a"), F.col("high").alias("b"))).where("a < b").distinct()
    likely = ends.join(side("a"), "a").join(side("b"), "b").where(_different_bits() <= MOST_DIFFERENT_BITS)
    first = _linked(likely.select("a", "b"), texts)
    joined = stable(components(first))

    placed = members.select("band", "id").join(joined.withColumnRenamed("node", "id"), "id", "left").select(
        "band", "id", F.coalesce("component", "id").alias("component"))
    mixed = placed.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high")).where(
        "low < high").select("band")
    open_members = stable(placed.join(mixed, "band", "left_semi"))
    ids = open_members.select(F.col("id").alias("doc_id")).distinct()
    parities = texts.where(in_table(bit_table(ids, "doc_id"), "doc_id")).mapInArrow(_parities, "id bigint, size int, parity array<bigint>")
    compared = stable(open_members.join(parities, "id"))
    end = lambda c: compared.select(
        "band", F.col("id").alias(c), F.col("component").alias(f"in_{c}"),
        F.col("size").alias(f"size_{c}"), F.col("parity").alias(f"parity_{c}"))
    rest = end("a").join(end("b"), "band").where(
        (F.col("a") < F.col("b")) & (F.col("in_a") != F.col("in_b")) & may_be_linked())
    second = _linked(rest.select("a", "b").distinct(), texts)
    whole = components(first.union(second))

    of_set = sets.select("set_key", F.col("doc_id").alias("node")).join(whole, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component"))
    found = signed.select("doc_id", "n_shingles", "set_key").join(of_set, "set_key", "left")
    component = F.coalesce("component", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        F.col("doc_id").eqNullSafe(component).alias("kept"))
