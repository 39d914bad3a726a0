"""Daily review counts of every brand, kept current while scraped reviews arrive.

A review may be scraped again, and scrapes may arrive in any order; only the one with
the least ``seq`` counts. The stream keeps that row's share of the counts for each
review. When an earlier scrape arrives late, it takes back the share already given
and adds the right one. Corrections are appended to a table; the counts are its sums, so
they are the same for every order of arrival and every split into batches.

Reviews are dealt to shards by their key, and a shard's reviews are kept and compared
as one table. So the stream calls Python once a shard, not once a review.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelfscope.operators import reviews as review_steps

REVIEW = ["asin", "review_id"]
COUNTS = ["new_reviews", "negative_reviews", "high_star_negatives"]
CORRECTION = "brand string, day int, " + ", ".join(f"{c} bigint" for c in COUNTS)
MICROS_A_DAY = 86_400_000_000
#: A stream that goes on where it ended needs the number it began with.
SHARDS = 4096


def _packed(reviews: pd.DataFrame) -> bytes:
    table = pa.Table.from_pandas(reviews, preserve_index=False)
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def _corrections(arrived: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What the arrived scrapes of one shard's reviews change in the counts."""
    before = [pa.ipc.open_stream(state.get[0]).read_pandas()] if state.exists else []
    first = pd.concat([*before, *arrived]).sort_values("seq", kind="stable").drop_duplicates(REVIEW)
    state.update((_packed(first),))
    taken_back = [known.assign(**{c: -known[c] for c in COUNTS}) for known in before]
    changes = pd.concat([first, *taken_back]).groupby(["brand", "day"], dropna=False, as_index=False)[COUNTS].sum()
    yield changes[(changes[COUNTS] != 0).any(axis=1)]


def corrections(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """A stream of corrections from a stream of scraped reviews."""
    # Tasks carry this module's code, so executors need no installed copy.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    scored = review_steps.score_reviews(reviews, lexicon)
    negative = F.col("sentiment_bucket") == "Negative"
    shares = scored.select(
        F.pmod(F.xxhash64(*REVIEW), F.lit(SHARDS)).alias("shard"), "seq", *REVIEW, "brand",
        F.floor(F.unix_micros("scraped_at_utc") / MICROS_A_DAY).cast("int").alias("day"),
        F.lit(1).cast("bigint").alias("new_reviews"), negative.cast("bigint").alias("negative_reviews"),
        (negative & F.coalesce(F.col("rating") >= 4, F.lit(False))).cast("bigint").alias("high_star_negatives"))
    return shares.groupBy("shard").applyInPandasWithState(
        lambda _, arrived, state: _corrections((rows[["seq", *REVIEW, "brand", "day", *COUNTS]] for rows in arrived), state),
        CORRECTION, "reviews binary", "append", GroupStateTimeout.NoTimeout)


def start(reviews: DataFrame, lexicon: DataFrame, location: str, **trigger) -> StreamingQuery:
    """Keep the counts at ``location`` current. Started again, the job goes on where it ended."""
    return corrections(reviews, lexicon).writeStream.format("parquet").outputMode("append").option(
        "checkpointLocation", f"{location}/progress").trigger(**trigger).start(f"{location}/corrections")


def daily_counts(spark: SparkSession, location: str) -> DataFrame:
    """The current counts: one row per brand and day with reviews."""
    found = spark.read.schema(CORRECTION).parquet(f"{location}/corrections")
    sums = found.groupBy("brand", "day").agg(*[F.sum(c).alias(c) for c in COUNTS]).where("new_reviews > 0")
    return sums.withColumn("day", F.date_from_unix_date("day"))
