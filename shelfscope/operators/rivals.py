"""The nearest-priced products of other brands, without comparing pairs of products.

1. Products of one type, size and price form a level. Whatever brand is left out, a
   level's best three rivals are among its first ``2 * n`` products by rating and asin, no
   brand counting more than ``n`` times.
2. Levels are put in order of price and cut into chunks. The same rule, nearest level
   first, sums up all levels below or above a place in one short list, and such lists can be
   joined. So each chunk is summed up, the sums are carried on from chunk to chunk, and
   then every level of a chunk gets its two lists.
3. A product chooses from the lists of its level.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.operators.ranking import ordered_number
from shelfscope.sources.storage import only_result, stable

CHUNK = 5_000
GROUP = ["luggage_type", "size_segment"]
RIVAL = "struct<asin:string,brand:string,rating:double,current_price:double,value_for_money_score:double>"


def _nearest(rivals: Iterable[dict], n: int) -> list[dict]:
    """The first ``2 * n`` rivals, none of the brands more than ``n`` times."""
    kept, brands = [], Counter()
    for rival in rivals:
        if brands[rival["brand"]] < n:
            brands[rival["brand"]] += 1
            kept.append(rival)
            if len(kept) == 2 * n:
                break
    return kept


def _running(lists: Iterable[list[dict]], start: list[dict], n: int) -> list[list[dict]]:
    """For each list what the lists before it sum up to, and at the end what all do."""
    sums = [_nearest(start, n)]
    for rivals in lists:
        sums.append(_nearest([*rivals, *sums[-1]], n))
    return sums


def _levels(products: DataFrame, n: int) -> DataFrame:
    best = [F.desc_nulls_last("rating"), F.asc("asin")]
    level = [*GROUP, "current_price"]
    of_brand = Window.partitionBy(*level, "brand").orderBy(*best)
    of_level = Window.partitionBy(*level).orderBy(*best)
    few = products.withColumn("_place", F.row_number().over(of_brand)).where(F.col("_place") <= n).withColumn(
        "_place", F.row_number().over(of_level)).where(F.col("_place") <= 2 * n)
    rival = F.struct("asin", "brand", "rating", "current_price", "value_for_money_score")
    return few.groupBy(*level).agg(F.transform(
        F.array_sort(F.collect_list(F.struct("_place", rival.alias("rival")))), lambda r: r["rival"]).alias("here"))


@only_result
def closest_rivals(products: DataFrame, n: int = 3) -> DataFrame:
    """Per product and rival: ``rival_rank``, the rival's asin, brand, price gap and both value scores.

    ``products`` has one row per asin with type, size, price, rating and value score; those
    without type, size or price take no part. Equal gaps go to the higher rating, then the
    least asin.
    """
    usable = stable(products.dropna(subset=[*GROUP, "current_price"]).select(
        "asin", "brand", *GROUP, "current_price", "rating", "value_for_money_score"))
    levels = stable(ordered_number(_levels(usable, n), GROUP, ["current_price"], "place").withColumn(
        "chunk", F.floor(F.col("place") / CHUNK)))

    def summed(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        here = list(rows.sort_values("current_price")["here"])
        return pd.DataFrame([[*key, _running(here, [], n)[-1], _running(here[::-1], [], n)[-1]]],
                            columns=[*GROUP, "chunk", "below", "above"])

    def carried(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("chunk")
        below, above = _running(rows["below"], [], n)[:-1], _running(rows["above"][::-1], [], n)[-2::-1]
        return rows.assign(below=below, above=above)

    def spread(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("current_price")
        below = _running(rows["here"], rows["below"].iloc[0], n)[:-1]
        above = _running(rows["here"][::-1], rows["above"].iloc[0], n)[-2::-1]
        near = [[*h, *b, *a] for h, b, a in zip(rows["here"], below, above)]
        return rows[[*GROUP, "current_price"]].assign(near=near)

    group = "luggage_type string, size_segment string"
    sides = f"{group}, chunk bigint, below array<{RIVAL}>, above array<{RIVAL}>"
    carry = levels.groupBy(*GROUP, "chunk").applyInPandas(summed, sides).groupBy(*GROUP).applyInPandas(carried, sides)
    near = levels.join(carry, [*GROUP, "chunk"]).groupBy(*GROUP, "chunk").applyInPandas(
        spread, f"{group}, current_price double, near array<{RIVAL}>")

    others = F.filter("near", lambda r: r["brand"] != F.col("brand"))
    in_order = F.array_sort(F.transform(others, lambda r: F.struct(
        F.abs(r["current_price"] - F.col("current_price")).alias("gap"), r["rating"].isNull().alias("unrated"),
        (-r["rating"]).alias("worse"), r["asin"].alias("asin"), r.alias("rival"))))
    chosen = usable.join(near, [*GROUP, "current_price"]).select(
        "asin", "current_price", "value_for_money_score", F.posexplode(F.slice(in_order, 1, n)).alias("rank", "found"))
    return chosen.select(
        "asin", (F.col("rank") + 1).cast("bigint").alias("rival_rank"), F.col("found.asin").alias("rival_asin"),
        F.col("found.rival.brand").alias("rival_brand"),
        (F.col("found.rival.current_price") - F.col("current_price")).alias("price_gap"),
        F.col("value_for_money_score").alias("value_score"),
        F.col("found.rival.value_for_money_score").alias("rival_value_score"))
