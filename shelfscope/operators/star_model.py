"""A sentiment model of review texts that learns from the reviews' own stars."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, SQLTransformer, Tokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.functions import text

SLOTS = 1 << 16
HELD_OUT_ONE_IN = 5


def star_sentiment(reviews: DataFrame, rounds: int = 20) -> DataFrame:
    """Per review its ``model_sentiment`` in [-1, 1], with the stars' verdict and whether it was held out.

    Reviews of four or five stars are good examples, those of one or two bad ones; both
    kinds weigh the same in total. A fifth of all reviews, by a hash of their id, takes no part
    in training, so the model can be judged on them. Words and word pairs are hashed, so
    the model has a fixed size however many reviews there are; training runs on all executors.
    Reviews without text get the score of an average one.
    """
    stars = F.when(F.col("rating") >= 4, 1.0).when(F.col("rating") <= 2, 0.0)
    words = text.normalized_text(F.coalesce("review_text", F.lit("")))
    rows = reviews.select(
        "seq", "asin", "review_id", "rating", stars.alias("good"), words.alias("words"),
        (F.pmod(F.xxhash64(F.coalesce("review_id", F.lit("")), "asin"), F.lit(HELD_OUT_ONE_IN)) == 0).alias("held_out"))
    known = rows.where(~F.col("held_out") & F.col("good").isNotNull())
    numbers = {r.good: r["count"] for r in known.groupBy("good").count().collect()}
    if len(numbers) < 2:
        return rows.select("seq", "asin", "review_id", "rating", "good", "held_out", F.lit(0.0).alias("model_sentiment"))
    weight = F.when(F.col("good") == 1, 0.5 / numbers[1.0]).otherwise(0.5 / numbers[0.0]) * sum(numbers.values())
    steps = [
        Tokenizer(inputCol="words", outputCol="single"), NGram(n=2, inputCol="single", outputCol="pairs"),
        SQLTransformer(statement="SELECT *, concat(single, pairs) AS terms FROM __THIS__"),
        HashingTF(numFeatures=SLOTS, binary=True, inputCol="terms", outputCol="features"),
        LogisticRegression(labelCol="good", weightCol="weight", maxIter=rounds, regParam=0.01),
    ]
    model = Pipeline(stages=steps).fit(known.withColumn("weight", weight))
    good = vector_to_array("probability")[1]
    return model.transform(rows).select(
        "seq", "asin", "review_id", "rating", "good", "held_out", (2 * good - 1).alias("model_sentiment"))
