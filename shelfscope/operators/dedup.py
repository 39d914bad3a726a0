"""Keep the first row per key, where "first" follows an explicit order column.

Spark tables have no row order, so ``dropDuplicates`` would keep an arbitrary
row. ``min_by`` picks the values of the row with the least order value
deterministically, and as an aggregate it combines map-side before the
shuffle, so repeated keys shrink before they move. Null keys form one group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("seq",)) -> DataFrame:
    """One row per distinct ``keys``: the row with the least ``order`` value.

    Each column is its own ``min_by`` so that columns a caller never reads are
    pruned before the scan; rows that tie on the order value must be copies.
    """
    ordering = F.struct(*[F.col(c) for c in order]) if len(order) > 1 else F.col(order[0])
    picked = df.groupBy(*keys).agg(*[F.min_by(F.col(c), ordering).alias(c) for c in df.columns if c not in keys])
    return picked.select(*df.columns)


def dedup_products(products: DataFrame) -> DataFrame:
    """First scraped row of each asin across brand searches."""
    return first_per_key(products, ["asin"])


def dedup_reviews(reviews: DataFrame) -> DataFrame:
    """First scraped row of each (asin, review_id); a null id is one value."""
    return first_per_key(reviews, ["asin", "review_id"])


def distinct_rows(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per ``key`` for tables whose rows sharing the key are exact copies."""
    return df.dropDuplicates([key])


# Reference SQL (DuckDB) for the first-row rules, over tables named as inputs.
DEDUP_PRODUCTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY asin ORDER BY seq) AS rn FROM products
) WHERE rn = 1
"""

DEDUP_REVIEWS_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY asin, review_id ORDER BY seq) AS rn FROM reviews
) WHERE rn = 1
"""
