"""Counts of hashed features over a whole table, in a table of fixed size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfscope.llm.hashing import slices

BLOCK = 1 << 12
COUNTS = "block int, n array<bigint>"


def _added(key: tuple, counts: pa.Table) -> pa.Table:
    total = np.zeros(BLOCK, np.int64)
    for chunk in counts.column("n").chunks:
        total += chunk.flatten().to_numpy().reshape(-1, BLOCK).sum(axis=0)
    return pa.table({"block": pa.array([key[0].as_py()], pa.int32()), "n": pa.array([total], pa.list_(pa.int64()))})


def slot_counts(texts: DataFrame, slots: int, slots_of: Callable[[pa.Array], np.ndarray]) -> np.ndarray:
    """How often ``slots_of`` names each slot over the whole column ``text``.

    Each task adds up its own texts; blocks of slots are then summed by different
    tasks, so the driver gets ``slots`` numbers however many texts or tasks there are."""
    size = -(-slots // BLOCK) * BLOCK

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size, np.int64)
        for batch in batches:
            for _, part in slices(batch.column(0)):
                counts += np.bincount(slots_of(part), minlength=size)
        blocks = counts.reshape(-1, BLOCK)
        some = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(some, pa.int32()), pa.array(list(blocks[some]), pa.list_(pa.int64()))], names=["block", "n"])

    total = np.zeros((size // BLOCK, BLOCK), np.int64)
    for block, n in texts.select("text").mapInArrow(run, COUNTS).groupBy("block").applyInArrow(_added, COUNTS).collect():
        total[block] = n
    return total.ravel()[:slots]
