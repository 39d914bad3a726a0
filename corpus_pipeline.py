"""From raw documents to token ids: the cleaning steps of a training corpus, in order.

Each stage takes ``(spark, docs, folder)`` and returns the documents that it keeps;
the last one returns their tokens. ``run`` writes every stage's result before the
next one starts, so an interrupted run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import bpe, language
from shelfscope.llm.contamination import contamination
from shelfscope.llm.jobs import rank_file
from shelfscope.llm.line_dedup import without_repeated_lines
from shelfscope.llm.near_copies import near_copies
from shelfscope.sources.storage import stable


def _keyed(docs: DataFrame) -> DataFrame:
    """The documents with a key for each row, as ids may be missing or repeated: a hash
    of the row's place in its file. Documents that come from no file are written first."""
    try:
        return docs.select("*", F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_row"))
    except AnalysisException:
        return _keyed(stable(docs))


def _texts(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("_row").alias("doc_id"), "text")


def _folded(docs: DataFrame) -> DataFrame:
    """Id and text, all other columns in one, so that no operator's own columns clash with them."""
    others = [F.col(c) for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _unfolded(folded: DataFrame, columns: list[str]) -> DataFrame:
    return folded.select(*[F.col(c) if c in ("doc_id", "text") else F.col("_others").getField(c).alias(c) for c in columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without letters and those of which no language has half the words."""
    judged = language.identify(_folded(docs), language.train(docs))
    return _unfolded(judged.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("score") >= 0.5)), docs.columns)


def distinct_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out lines that repeat earlier ones, and documents of which nothing is left."""
    cleaned = without_repeated_lines(_folded(docs))
    left = _unfolded(cleaned.where((F.col("n_removed") == 0) | (F.trim("text") != "")), docs.columns)
    return left.withColumn("n_chars", F.char_length("text").cast("bigint")).select(docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates, that with the smallest id."""
    keyed = _keyed(docs)
    found = near_copies(_texts(keyed)).select(F.col("doc_id").alias("_row"), "component_id")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", "_row")
    kept = found.join(keyed.select("_row", "doc_id"), "_row").groupBy("component_id").agg(
        F.min_by("_row", order).alias("_row"))
    gone = found.join(kept, "_row", "left_anti")
    return keyed.join(gone.select("_row"), "_row", "left_anti").select(docs.columns)


def clean_of_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark passages."""
    keyed = _keyed(docs)
    found = contamination(_texts(keyed), spark.read.parquet(f"{folder}/benchmark.parquet"))
    gone = found.where("contaminated").select(F.col("doc_id").alias("_row"))
    return keyed.join(gone, "_row", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    encoded = bpe.encode(docs.select("doc_id", "text"), rank_file())
    return encoded.select("doc_id", "ids", F.size("ids").cast("bigint").alias("n_tokens"))


STAGES = [
    ("language", known_language),
    ("lines", distinct_lines),
    ("near duplicates", distinct_documents),
    ("benchmark", clean_of_benchmark),
    ("tokens", tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = stable(stage(spark, docs, folder))
    return docs
