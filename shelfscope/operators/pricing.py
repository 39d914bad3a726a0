"""Product price work: discount backfill, global price rank, quartile bands,
exact median and the value-for-money score.

The global rank avoids an unpartitioned window (which would pull every product
into one task): see ``ranking.ordered_number``. Ties on one very common price
still spread over several partitions because ``seq`` splits them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.config import PRICE_BANDS, ValueWeights
from shelfscope.operators.ranking import ordered_number


def backfill_discount(products: DataFrame) -> DataFrame:
    """Null discounts become the unrounded list/current ratio when both prices
    exist and list > 0; stored discounts stay as they are."""
    ratio = F.when(
        F.col("list_price").isNotNull() & F.col("current_price").isNotNull() & (F.col("list_price") > 0),
        ((F.col("list_price") - F.col("current_price")) / F.col("list_price")) * 100.0,
    )
    return products.withColumn("discount_pct", F.coalesce(F.col("discount_pct"), ratio))


def price_rank(products: DataFrame, price: str = "current_price", order: str = "seq") -> DataFrame:
    """Add ``price_rank``: 1..n over priced rows by (price, order); null price gives null.

    Also adds ``n_priced``, the number of priced rows, used by the bands.
    """
    priced = ordered_number(products.filter(F.col(price).isNotNull()), [], [price, order],
                            "price_rank", total="n_priced")
    unpriced = products.filter(F.col(price).isNull()).select(
        *[F.col(c) for c in products.columns],
        F.lit(None).cast("bigint").alias("price_rank"),
        F.lit(None).cast("bigint").alias("n_priced"),
    )
    return priced.unionByName(unpriced)


def band_of(rank: Column, n: Column, labels: tuple[str, ...] = PRICE_BANDS) -> Column:
    """Quartile label of rank r among n: ceil(4(r-1)/(n-1)), at least 1.

    This equals equal-frequency binning of the ranks, which ``ntile`` does not
    reproduce when n mod 4 is 2 or 3. One priced row gets the first label.
    """
    q = len(labels)
    num = F.lit(q) * (rank - 1) + n - 2
    idx = F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), F.floor(num / (n - 1)).cast("int")))
    return F.when(rank.isNotNull(), F.element_at(F.array(*[F.lit(x) for x in labels]), idx))


def price_band(ranked: DataFrame) -> DataFrame:
    return ranked.withColumn("price_band", band_of(F.col("price_rank"), F.col("n_priced")))


def median_price(ranked: DataFrame, price: str = "current_price") -> DataFrame:
    """Exact median from the distributed ranks: the mean of the one or two
    middle-ranked prices. One row with median_price and n_priced."""
    n = F.col("n_priced")
    lo = F.floor((n + 1) / 2)
    hi = F.ceil((n + 1) / 2)
    mids = ranked.filter(F.col("price_rank").isNotNull() & ((F.col("price_rank") == lo) | (F.col("price_rank") == hi)))
    agg = mids.agg(F.avg(price).alias("median_price"), F.max("n_priced").alias("n_priced"))
    return agg.select("median_price", F.coalesce(F.col("n_priced"), F.lit(0)).cast("bigint").alias("n_priced"))


def value_for_money(df: DataFrame, median: Column, w: ValueWeights = ValueWeights()) -> Column:
    """sentiment*50 + rating*10 + discount*0.2 - price/400, unclipped; a null
    price takes ``median``, other nulls count as 0."""
    return (
        F.coalesce(F.col("avg_sentiment_score"), F.lit(0.0)) * w.sentiment
        + F.coalesce(F.col("rating"), F.lit(0.0)) * w.rating
        + F.coalesce(F.col("discount_pct"), F.lit(0.0)) * w.discount
        - F.coalesce(F.col("current_price"), median) / w.price_divisor
    )


# Reference SQL (DuckDB) over the input tables.
_FIRST_PRODUCTS = """
WITH p AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY asin ORDER BY seq) AS rn FROM products
  ) WHERE rn = 1
)
"""

DISCOUNT_BACKFILL_SQL = _FIRST_PRODUCTS + """
SELECT asin,
       coalesce(discount_pct,
                CASE WHEN list_price IS NOT NULL AND current_price IS NOT NULL AND list_price > 0
                     THEN ((list_price - current_price) / list_price) * 100.0 END) AS discount_pct
FROM p
"""

MEDIAN_PRICE_SQL = _FIRST_PRODUCTS + """
SELECT median(current_price) AS median_price, count(current_price)::BIGINT AS n_priced FROM p
"""

PRICE_RANK_SQL = _FIRST_PRODUCTS + """
SELECT asin, current_price,
       CASE WHEN current_price IS NOT NULL
            THEN row_number() OVER (PARTITION BY current_price IS NULL ORDER BY current_price, seq) END
         ::BIGINT AS price_rank
FROM p
"""
