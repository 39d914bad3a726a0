"""Runnable corpus jobs: each takes a SparkSession and the folder that holds the
input tables (``<folder>/<table>.parquet``) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.llm import bpe, contamination, language, licenses, main_text, neighbours, quality, resampling, toxicity
from shelfscope.llm.line_dedup import without_repeated_lines
from shelfscope.llm.near_copies import near_copies


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses named in every document."""
    return licenses.license_report(_table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat passages of the benchmark."""
    return contamination.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents and the one that stays of each."""
    return near_copies(_table(spark, folder, "documents"))


def _fold(of: int) -> Column:
    """A document's fold, from the checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % of


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    documents = _table(spark, folder, "documents")
    model = language.train(documents.where(_fold(5) != 0))
    texts = documents.select("doc_id", (_fold(5) == 0).alias("held_out"), "text")
    return language.identify(texts, model).drop("text")


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """A tokenizer's rank file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again."""
    return bpe.round_trip(_table(spark, folder, "documents"), rank_file())


def cleaned_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones."""
    return without_repeated_lines(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth vector."""
    return neighbours.nearest(_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every stored page."""
    return main_text.main_text(_table(spark, folder, "pages"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from two thirds of the labelled ones."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic")
    lexicon = toxicity.train(documents.where(_fold(3) != 1).select("doc_id", "text").join(labels, "doc_id"))
    texts = documents.select("doc_id", (_fold(3) == 1).alias("held_out"), "text")
    return toxicity.score(texts, lexicon).drop("text")


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The tenth of all documents that looks most like the benchmark, and the weights of all."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, folder, "documents")
    labels = _table(spark, folder, "labels").select("doc_id", F.col("quality").alias("good"))
    model = quality.train(documents.where(_fold(5) != 0), labels.where(_fold(5) != 0))
    texts = documents.select("doc_id", (_fold(5) == 0).alias("held_out"), "text")
    return quality.score(texts, model).drop("text")
