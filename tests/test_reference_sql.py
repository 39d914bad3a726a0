"""Queries compared with their reference SQL run by DuckDB on the same files."""

import math
import os

import duckdb
import pytest

from shelfscope.operators import classify, dedup, pricing, trends
from shelfscope.plans import jobs

CASES = [
    ("dedup_products", dedup.DEDUP_PRODUCTS_SQL, ["asin"]),
    ("dedup_reviews", dedup.DEDUP_REVIEWS_SQL, ["seq"]),
    ("discount_backfill", pricing.DISCOUNT_BACKFILL_SQL, ["asin"]),
    ("median_price", pricing.MEDIAN_PRICE_SQL, []),
    ("price_rank", pricing.PRICE_RANK_SQL, ["asin"]),
    ("classify_type", classify.CLASSIFY_TYPE_SQL, ["seq"]),
    ("classify_size", classify.CLASSIFY_SIZE_SQL, ["seq"]),
    ("classify_material", classify.CLASSIFY_MATERIAL_SQL, ["seq"]),
    ("price_history", trends.PRICE_HISTORY_SQL, ["asin", "period"]),
]


def _duck(folder, sql):
    con = duckdb.connect()
    for name in ("products", "reviews"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [dict(zip(cols, row)) for row in cur.fetchall()]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if hasattr(a, "timestamp") and hasattr(b, "timestamp"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name,sql,key", CASES, ids=[c[0] for c in CASES])
def test_query_matches_reference_sql(spark, request, which, name, sql, key):
    folder = request.getfixturevalue(which)
    ours = [r.asDict() for r in getattr(jobs, name)(spark, folder).collect()]
    ref = _duck(folder, sql)
    assert len(ours) == len(ref)
    sort = (lambda r: tuple(str(r[k]) for k in key)) if key else (lambda r: 0)
    for a, b in zip(sorted(ours, key=sort), sorted(ref, key=sort)):
        assert set(a) == set(b)
        for col in a:
            assert _same(a[col], b[col]), (name, col, a[col], b[col])
