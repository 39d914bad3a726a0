"""Exact row numbers over large ordered groups without a one-task window.

``row_number() OVER (PARTITION BY g ORDER BY k)`` sends each group to one
task; a group holding a third of the table (or a global order with no group)
then runs on a single core. Here rows are range-partitioned on (g, k), so a
large group spreads over many partitions, and sorted inside each partition.
A row's number is its index among its group's rows in its partition plus the
number of the group's rows in earlier partitions. Only one small row per
(group, partition) pair is aggregated and windowed, then joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.sources.storage import stable

_SHIFT = 33  # monotonically_increasing_id keeps the partition index above bit 33


def ordered_number(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], out: str,
                   total: str | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``out`` (1.. within each ``group`` by ``order``) and optionally
    ``total`` (rows in the group). ``order`` must make rows unique within a
    group for the numbers to be deterministic."""
    spark = df.sparkSession
    n_parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    laid = (
        df.repartitionByRange(n_parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), _SHIFT))
    )
    # Ids depend on the physical layout; pin it before reading it twice.
    laid = stable(laid)
    grp = [F.col(g) for g in group]
    pieces = laid.groupBy(*group, "_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    by_group = Window.partitionBy(*grp) if grp else Window.partitionBy(F.lit(0))
    pieces = pieces.select(
        *group, "_part", "_first",
        F.coalesce(F.sum("_cnt").over(by_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_off"),
        F.sum("_cnt").over(by_group).alias("_total"),
    )
    joined = laid.join(pieces, [*group, "_part"])
    cols = [F.col(c) for c in df.columns] + [
        (F.col("_off") + F.col("_mid") - F.col("_first") + 1).cast("bigint").alias(out)]
    if total:
        cols.append(F.col("_total").cast("bigint").alias(total))
    return joined.select(*cols)
