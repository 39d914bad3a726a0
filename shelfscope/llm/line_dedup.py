"""Line deduplication by an exact set-similarity join.

Two lines match when their sets of five-word shingles have a Jaccard similarity
of 0.75 or more. A line goes if it matches an earlier one, and only then; lines are
ordered by document id, then line number.

1. The shingles of a line are put in order of rarity, then by hash. How often one
   occurs is bounded by the count of its rarest word and by that of its slot, both
   counted over all texts in tables of fixed size. Two
   similar sets share one of their first ``n - ceil(0.75 n) + 1`` shingles in this
   order (prefix filter), so only these are compared between lines. Equal lines
   have one set and count once, however often they occur.
2. Under each shared shingle, lines meet the earliest of its lines. Sizes (length
   filter) and parity bitmaps rule most pairs out, the rest is verified in full.
   Most copies find their original here.
3. Lines that match none of these meet all earlier lines under their shingles if
   the places of the shingle leave room for enough common ones (positional
   filter). No match is lost.

A line of fewer than five words has its whole word sequence as the only shingle, so
it matches lines of the same words. Blank lines match nothing and stay. Null and
empty texts come back as they are. Rows that repeat both id and text count as
one document and get the same result. All columns of the input are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.llm.counting import slot_counts
from shelfscope.llm.hashing import SHINGLE, mix, shingles, short_shingles, slices, word_hashes
from shelfscope.llm.near_copies import SIMILARITY_PERCENT, bit_table, in_table, may_be_linked, parity
from shelfscope.sources.storage import discard, only_result, stable

WORD_SLOTS = 1 << 16
SHINGLE_SLOTS = 1 << 18
LINES = "doc_id bigint, text_key bigint, line int, set_key bigint, size int, prefix array<bigint>"


def _word_slots(words: np.ndarray) -> np.ndarray:
    return (words % np.uint64(WORD_SLOTS)).astype(np.intp)


def _shingle_slots(found: np.ndarray) -> np.ndarray:
    return (found % np.uint64(SHINGLE_SLOTS)).astype(np.intp) + WORD_SLOTS


class _LineSets:
    """The shingle sets of all lines of some texts that have words.

    ``shingles`` holds the distinct shingles line by line, ``rows``, ``lines``,
    ``sizes`` and ``keys`` the text, line number, set size and set key of each line.
    With ``rarity``, a rank for each slot, a shingle's first byte is the least rank of its
    words and itself, so shingles are sorted by rarity."""

    def __init__(self, texts: pa.Array, rarity: np.ndarray | None = None):
        split = pc.split_pattern(texts.fill_null(""), "\n")
        words, counts = word_hashes(split.flatten())
        of_text = np.diff(split.offsets.to_numpy())
        some = np.flatnonzero(counts)
        n = np.maximum(counts[some] - SHINGLE + 1, 1)
        line = np.repeat(np.arange(len(some)), n)
        at = np.arange(len(line)) + np.repeat((np.cumsum(counts) - counts)[some] - (np.cumsum(n) - n), n)
        of_words = counts[some][line]
        short, long = np.flatnonzero(of_words < SHINGLE), np.flatnonzero(of_words >= SHINGLE)
        found = np.empty(len(line), np.uint64)
        found[short] = short_shingles(words, at[short], of_words[short])
        found[long] = shingles(words)[at[long]]
        found >>= np.uint64(8)
        if rarity is not None and len(long):
            of_word = rarity[_word_slots(words)]
            rarest = np.lib.stride_tricks.sliding_window_view(of_word, SHINGLE).min(axis=1)[at[long]]
            rarest = np.minimum(rarest, rarity[_shingle_slots(found[long])])
            found[long] |= rarest.astype(np.uint64) << np.uint64(56)
        order = np.argsort(found)
        by_line = line[order].astype(np.uint16 if len(some) < 1 << 16 else np.int64)
        order = order[np.argsort(by_line, kind="stable")]
        found = found[order]
        distinct = np.ones(len(found), bool)
        distinct[1:] = (found[1:] != found[:-1]) | (line[1:] != line[:-1])
        self.shingles, self.line = found[distinct], line[distinct]
        self.sizes = np.bincount(self.line, minlength=len(some))
        self.starts = np.cumsum(self.sizes) - self.sizes
        plain = self.shingles & np.uint64((1 << 56) - 1)
        self.keys = (np.add.reduceat(mix(plain), self.starts) if len(some) else plain).view(np.int64)
        self.rows = np.repeat(np.arange(len(of_text)), of_text)[some]
        self.lines = some - (np.cumsum(of_text) - of_text)[self.rows]

    def prefixes(self) -> pa.Array:
        """Of each line the rarest shingles, one of which any similar line shares. Sets
        of one or two shingles are similar to equal sets only and need none."""
        lengths = np.where(self.sizes > 2, self.sizes - -(-SIMILARITY_PERCENT * self.sizes // 100) + 1, 0)
        place = np.arange(len(self.line)) - self.starts[self.line]
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(lengths)), pa.int32()),
            pa.array(self.shingles[place < lengths[self.line]].view(np.int64)))


def _slots(texts: pa.Array) -> np.ndarray:
    words, _ = word_hashes(texts)
    if len(words) < SHINGLE:
        return _word_slots(words)
    return np.concatenate([_word_slots(words), _shingle_slots(shingles(words) >> np.uint64(8))])


def rarity_ranks(texts: DataFrame) -> np.ndarray:
    """For each slot of words and shingles a rank from 0 (rare) to 255, by how often its
    members occur in all texts."""
    counts = slot_counts(texts, WORD_SLOTS + SHINGLE_SLOTS, _slots)
    return np.minimum(4 * np.log2(1 + counts), 255).astype(np.uint8)


def _lines(texts: DataFrame, rarity: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in slices(batch.column(2)):
                sets = _LineSets(part, rarity)
                taken = pa.array(start + sets.rows)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(taken), batch.column(1).take(taken), pa.array(sets.lines, pa.int32()),
                    pa.array(sets.keys), pa.array(sets.sizes, pa.int32()), sets.prefixes(),
                ], names=["doc_id", "text_key", "line", "set_key", "size", "prefix"])

    return texts.mapInArrow(run, LINES)


def _sets(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Shingles and parity bitmap of the sets in ``keys`` (column ``id``)."""
    table = np.array(bit_table(keys, "id"), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in slices(batch.column(0)):
                sets = _LineSets(part)
                slot = sets.keys & (64 * len(table) - 1)
                wanted = np.flatnonzero(table[slot >> 6] >> (slot & 63) & 1)
                wanted = wanted[np.unique(sets.keys[wanted], return_index=True)[1]]
                found = [sets.shingles[sets.starts[i]:sets.starts[i] + sets.sizes[i]] for i in wanted]
                yield pa.RecordBatch.from_arrays([
                    pa.array(sets.keys[wanted]), pa.array(sets.sizes[wanted], pa.int32()),
                    pa.array([parity(s) for s in found], pa.list_(pa.int64())),
                    pa.array([s.view(np.int64) for s in found], pa.list_(pa.int64())),
                ], names=["id", "size", "parity", "shingles"])

    found = texts.select("text").mapInArrow(run, "id bigint, size int, parity array<bigint>, shingles array<bigint>")
    return stable(found.join(keys, "id", "left_semi").dropDuplicates(["id"]))


def _matches(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) that are similar enough, verified on their full sets."""
    side = lambda c, *more: sets.select(F.col("id").alias(c), *[F.col(m).alias(f"{m}_{c}") for m in more])
    likely = pairs.join(side("a", "size", "parity"), "a").join(side("b", "size", "parity"), "b").where(
        may_be_linked()).select("a", "b")
    both = stable(likely).join(side("a", "shingles"), "a").join(side("b", "shingles"), "b")
    shared = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - shared
    return stable(both.where(100 * shared >= SIMILARITY_PERCENT * union).select("a", "b"))


def _room(a: Column, b: Column) -> Column:
    """Length and positional filter: whether two sets with a shingle at these places can be similar."""
    most = F.least(a["place"], b["place"]) + F.least(a["size"] - a["place"], b["size"] - b["place"])
    return (100 + SIMILARITY_PERCENT) * most >= SIMILARITY_PERCENT * (a["size"] + b["size"])


def _members(kinds: DataFrame) -> DataFrame:
    """The places of the shingles that the prefixes of several line sets hold."""
    shared = stable(kinds.select(F.explode("prefix").alias("shingle")).groupBy("shingle").agg(
        F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle"))
    places = kinds.select(F.col("set_key").alias("id"), "size", "first", F.posexplode("prefix").alias("place", "shingle"))
    return places.where(in_table(bit_table(shared, "shingle"), "shingle")).join(shared, "shingle", "left_semi")


def _later_matches(members: DataFrame, texts: DataFrame) -> DataFrame:
    """The keys (``id``) of all line sets that match one whose first line is earlier."""
    earliest = members.groupBy("shingle").agg(
        F.min_by(F.struct("id", "size", "place"), "first").alias("earliest"), F.count(F.lit(1)).alias("n"))
    later = members.join(earliest, "shingle").where("id != earliest.id").select(
        "shingle", "id", "size", "place", "first", F.col("earliest.id").alias("earliest"), (F.col("n") > 2).alias("more"),
        _room(F.col("earliest"), F.struct("size", "place")).alias("room"))
    later = stable(later.where("room or more"))
    pairs = later.where("room").select(F.col("earliest").alias("a"), F.col("id").alias("b")).distinct()
    sets = _sets(texts, later.select("id").union(pairs.select("a")).distinct())
    found = _matches(pairs, sets).select(F.col("b").alias("id")).distinct()

    others = later.where("more").select("shingle", "id", "size", "place", "first")
    unmatched = others.join(found, "id", "left_anti")
    end = lambda rows, c: rows.join(sets.select("id", "parity"), "id").select("shingle", F.col("id").alias(c), *[
        F.col(m).alias(f"{m}_{c}") for m in ("size", "place", "first", "parity")])
    side = lambda c: F.struct(F.col(f"size_{c}").alias("size"), F.col(f"place_{c}").alias("place"))
    rest = end(others, "a").join(end(unmatched, "b"), "shingle").where(
        (F.col("first_a") < F.col("first_b")) & _room(side("a"), side("b")) & may_be_linked())
    return found.union(_matches(rest.select("a", "b").distinct(), sets).select("b")).distinct()


@only_result
def repeated_lines(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key`` and the numbers of the ``repeated`` lines, for documents that have any."""
    texts = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    found = stable(_lines(texts, rarity_ranks(texts)))
    place = F.struct("doc_id", "text_key", "line")
    # Each distinct set is kept once, by its first line, however many lines repeat it.
    sets = stable(found.groupBy("set_key").agg(
        F.min(place).alias("first"), F.count(F.lit(1)).alias("n"), F.any_value("size").alias("size"),
        F.any_value("prefix").alias("prefix")))
    lines = stable(found.select("doc_id", "text_key", "line", "set_key"))
    discard(found)
    members = stable(_members(sets))
    kinds = stable(sets.select("set_key", "first", "n"))
    discard(sets)
    later = _later_matches(members, texts).select(F.col("id").alias("set_key"), F.lit(True).alias("later"))
    known = kinds.join(later, "set_key", "left").where("later or n > 1")
    return lines.join(known, "set_key").where(
        F.col("later") | ~place.eqNullSafe(F.col("first"))).groupBy("doc_id", "text_key").agg(
            F.collect_set("line").alias("repeated"))


def without_repeated_lines(documents: DataFrame) -> DataFrame:
    """The documents with repeated lines taken out of ``text``, and how many there
    were (``n_lines``) and went (``n_removed``)."""
    found = repeated_lines(documents).select(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), F.col("repeated").alias("_repeated"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_key"))
    lines = F.split("text", "\n")
    left = F.array_join(F.filter(lines, lambda _, i: ~F.array_contains("_repeated", i)), "\n")
    text = F.when(F.col("_repeated").isNull(), F.col("text")).otherwise(left)
    return documents.join(found, same, "left").select(
        *[text.alias(c) if c == "text" else F.col(c) for c in documents.columns],
        F.coalesce(F.size(lines), F.lit(0)).cast("bigint").alias("n_lines"),
        F.when(F.col("_repeated").isNull(), 0).otherwise(F.size("_repeated")).cast("bigint").alias("n_removed"))
