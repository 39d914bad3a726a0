"""Approximate nearest neighbours by an adaptive dimension scan.

1. Equal vectors become one entry with their smallest ids; no result can hold more
   of them than it has places, so a vector that half of the table repeats costs as
   much as any other.
2. Lists of about ``LENGTH`` entries are formed around centres fitted on a bounded
   sample (``SAMPLE`` vectors, which also bounds the number of lists). Every entry is
   put into the list of its nearest centre. Long lists are split into parts of about
   ``PART`` entries. How many lists a query scans follows from the sample too: as many
   as it takes there to find the share ``RECALL`` of all true neighbours. Vectors in
   clusters need few lists, evenly spread ones many.
3. Vectors are rotated at random, which spreads their differences evenly over the
   columns. Queries scan the parts of their nearest lists block by block of columns.
   The candidates that are nearest in the first block are measured in full. After each
   block a hypothesis test compares the other partial distances with the best of these,
   and drops candidates that are too far with a confidence set by ``CONFIDENCE``.
4. The best of all parts are ranked by exact distance on the original vectors.

Vectors that are null, zero, of another length than most, or hold null or
non-finite components take no part. If there are fewer candidates than ``k`` in the
whole table, all are returned. Ties go to the smaller id. Rows that repeat an id and
its vector count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.sources.storage import only_result, stable

SAMPLE = 20_000
LENGTH = 800
RECALL = 0.97
PART = 4_000
QUERIES = 500
BLOCK = 16
CONFIDENCE = 3.0


def _usable(vectors: DataFrame) -> DataFrame:
    v = F.col("embedding")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    real = vectors.where(F.col("vec_id").isNotNull() & v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
    return real.select(F.col("vec_id").cast("bigint").alias("vec_id"), v.cast("array<double>").alias("v"))


def _entries(real: DataFrame, k: int) -> DataFrame:
    """Distinct vectors, each with its ``k + 1`` smallest ids."""
    by_vector = Window.partitionBy("v").orderBy("vec_id")
    few = real.distinct().withColumn("n", F.row_number().over(by_vector)).where(F.col("n") <= k + 1)
    return few.groupBy("v").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def fit_centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """Centres of ``lists`` groups of vectors (Lloyd's algorithm)."""
    rng = np.random.default_rng(5)
    centres = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = _nearest(sample, centres, 1)[:, 0]
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1), centres)
    return centres


def _nearest(vectors: np.ndarray, centres: np.ndarray, n: int) -> np.ndarray:
    """The places of the ``n`` nearest centres of each vector, nearest first."""
    found = []
    for start in range(0, len(vectors), 1_000):
        distance = (centres ** 2).sum(axis=1) - 2 * vectors[start:start + 1_000] @ centres.T
        found.append(distance.argmin(axis=1)[:, None] if n == 1 else np.argsort(distance, axis=1, kind="stable")[:, :n])
    return np.concatenate(found)


def fit_probes(sample: np.ndarray, centres: np.ndarray, k: int, queries: int = 200) -> int:
    """How many lists hold the share ``RECALL`` of the ``k`` true neighbours within the sample."""
    asked = np.random.default_rng(6).choice(len(sample), min(queries, len(sample)), replace=False)
    near = _nearest(sample[asked], sample, k + 1)
    place = np.argsort(_nearest(sample[asked], centres, len(centres)), axis=1)
    own = _nearest(sample, centres, 1)[:, 0]
    return 1 + int(np.quantile(np.take_along_axis(place, own[near], axis=1)[near != asked[:, None]], RECALL)) \
        if len(sample) > 1 else 1


def scan(queries: np.ndarray, entries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each rotated query the positions of its ``k`` nearest rotated entries
    found, as pairs (query, entry). Candidates are abandoned by partial distance."""
    dims = entries.shape[1]
    blocks = [np.ascontiguousarray(entries[:, at:at + BLOCK]) for at in range(0, dims, BLOCK)]
    found_queries, found_entries = [], []
    for number, query in enumerate(queries):
        alive, partial = np.arange(len(entries)), np.zeros(len(entries))
        bound = np.inf
        for i, block in enumerate(blocks):
            seen = min((i + 1) * BLOCK, dims)
            partial = partial + ((block[alive] - query[i * BLOCK:seen]) ** 2).sum(axis=1)
            if i == 0 and len(entries) > 4 * k:
                few = entries[np.argpartition(partial, 2 * k)[:2 * k]]
                bound = np.partition(((few - query) ** 2).sum(axis=1), k - 1)[k - 1]
            slack = 1.0 if seen == dims else (1 + CONFIDENCE / np.sqrt(seen)) ** 2
            stays = partial <= bound * (1 + 1e-9) * slack * seen / dims
            alive, partial = alive[stays], partial[stays]
        if len(alive) > k:
            edge = np.partition(partial, k - 1)[k - 1]
            alive = alive[partial <= edge * (1 + 1e-9)]
        found_queries.append(np.full(len(alive), number))
        found_entries.append(alive)
    return np.concatenate(found_queries), np.concatenate(found_entries)


@only_result
def nearest(vectors: DataFrame, every: int = 100, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each one whose id is divisible by ``every``:
    ``query_id``, ``rank``, ``vec_id`` and Euclidean distance ``score``."""
    real = _usable(vectors)
    common = real.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    dims = common.n if common else 1
    entries = stable(_entries(real.where(F.size("v") == dims), k))
    total = entries.count()
    one_in = max(1, total // SAMPLE)
    sample = np.array([r.v for r in entries.where(F.pmod(F.xxhash64("v"), F.lit(one_in)) == 0).select("v").collect()]
                      ).reshape(-1, dims)
    if not len(sample):
        sample = np.ones((1, dims))
    centres = fit_centres(sample, max(1, min(total // LENGTH, len(sample) // 20)))
    probes = fit_probes(sample, centres, k)
    rotation = np.linalg.qr(np.random.default_rng(9).normal(size=(dims, dims)))[0]

    def place(n: int):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                if len(batch):
                    yield batch.assign(lists=list(_nearest(np.stack(batch["v"].to_numpy()), centres, n).astype(np.int32)))
        return run

    listed = stable(entries.mapInPandas(place(1), "v array<double>, ids array<bigint>, lists array<int>").select(
        "v", "ids", F.get("lists", F.lit(0)).alias("list")))
    # How many parts each list has: at most one row per list.
    sizes = dict(listed.groupBy("list").count().collect())
    n_parts = F.get(F.from_json(F.lit(str([max(1, -(-sizes.get(i, 0) // PART)) for i in range(len(centres))])),
                                "array<int>"), F.col("list"))
    stored = listed.select("*", F.pmod(F.xxhash64("v"), n_parts).cast("int").alias("part"))

    asked = real.where((F.size("v") == dims) & (F.col("vec_id") % every == 0)).distinct()
    askers = asked.groupBy("v").agg(F.min("vec_id").alias("asker"))
    probing = askers.mapInPandas(place(probes), "v array<double>, asker bigint, lists array<int>").select(
        "asker", "v", F.explode("lists").alias("list"))
    # Many queries of one part are dealt out in blocks of their own.
    scans = probing.select("asker", "v", "list", F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("part"), F.pmod(
        F.xxhash64("asker"), F.lit(max(1, total // every // QUERIES))).cast("int").alias("block"))

    def search(key, asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(held):
            return pd.DataFrame({"asker": [], "score": [], "ids": []}, dtype=object)
        own, others = np.stack(asking["v"].to_numpy()), np.stack(held["v"].to_numpy())
        q, e = scan(own @ rotation, others @ rotation, k + 1)
        return pd.DataFrame({"asker": asking["asker"].to_numpy()[q], "score": np.sqrt(((own[q] - others[e]) ** 2).sum(axis=1)),
                             "ids": held["ids"].to_numpy()[e]})

    keys = ["list", "part", "block"]
    wanted = scans.select(*[F.col(c).alias(f"in_{c}") for c in keys]).distinct()
    held = stored.withColumnsRenamed({"list": "in_list", "part": "in_part"}).join(wanted, ["in_list", "in_part"])
    near = scans.groupBy(*keys).cogroup(held.groupBy(*[f"in_{c}" for c in keys])).applyInPandas(
        search, "asker bigint, score double, ids array<bigint>")

    scored = near.select("asker", "score", F.explode("ids").alias("vec_id"))
    nearest_first = Window.partitionBy("asker").orderBy("score", "vec_id")
    best = scored.withColumn("n", F.row_number().over(nearest_first)).where(F.col("n") <= k + 1)
    # Queries with equal vectors share what was found; each leaves itself out.
    all_askers = asked.join(askers, "v").select(F.col("vec_id").alias("query_id"), "asker")
    others = all_askers.join(best, "asker").where(F.col("query_id") != F.col("vec_id"))
    own = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return others.withColumn("rank", F.row_number().over(own)).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
