"""Stages of the corpus pipeline. All texts are made up for the tests."""

import corpus_pipeline

DOCS = "doc_id long, text string"
PASSAGE = " ".join(f"w{i}" for i in range(20))


def rows(found):
    return sorted(((r.doc_id, r.text) for r in found.collect()), key=str)


def test_copies_go_whatever_their_ids(spark):
    docs = [(None, PASSAGE), (7, PASSAGE), (3, PASSAGE), (3, "another text"), (5, "said twice"), (5, "said twice"), (None, None)]
    found = corpus_pipeline.distinct_documents(spark, spark.createDataFrame(docs, DOCS), "")
    assert rows(found) == sorted([(3, PASSAGE), (3, "another text"), (5, "said twice"), (None, None)], key=str)


def test_benchmark_passages_go_whatever_their_ids(spark, scratch):
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = [(None, PASSAGE), (1, PASSAGE), (1, "a clean text"), (None, "another clean text")]
    found = corpus_pipeline.clean_of_benchmark(spark, spark.createDataFrame(docs, DOCS), scratch)
    assert rows(found) == sorted([(1, "a clean text"), (None, "another clean text")], key=str)
