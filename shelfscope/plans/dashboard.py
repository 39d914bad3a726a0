"""The dashboard job: every view for every stored selection, from written tables.

The result tables are read with declared schemas (failing once, naming every
missing table); each view is computed for all selections together and the job
reports how many rows each view has per selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.operators.views import Views, facet_bounds, facet_values
from shelfscope.sources import files

PER_SELECTION = (
    "filter_products", "filter_reviews", "brand_view", "filtered_kpis", "aspect_pivot", "discount_ranking",
    "brand_comparison", "product_titles", "product_drilldown", "sentiment_mix", "review_excerpts", "product_card",
)


def views_from_results(selections: DataFrame, location: str) -> Views:
    """Views over the latest complete result tables at ``location``."""
    t = files.load_latest(selections.sparkSession, location)
    return Views(selections, lambda name: t["product_summary" if name == "catalog" else name])


def view_row_counts(selections: DataFrame, location: str) -> DataFrame:
    """sel_id, view, row_count for every selection and view (zeros included);
    the facet views appear once under sel_id 0."""
    v = views_from_results(selections, location)
    counts = None
    for name in PER_SELECTION:
        c = getattr(v, name)().groupBy("sel_id").agg(F.count(F.lit(1)).alias("row_count")).withColumn(
            "view", F.lit(name))
        counts = c if counts is None else counts.unionByName(c)
    grid = selections.select("sel_id").crossJoin(
        selections.sparkSession.createDataFrame([(n,) for n in PER_SELECTION], "view string"))
    per_sel = grid.join(counts, ["sel_id", "view"], "left").select(
        "sel_id", "view", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))
    facets = facet_values(v.catalog).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(0).cast("bigint").alias("sel_id"), F.lit("facet_values").alias("view"),
        F.col("row_count").cast("bigint"))
    bounds = facet_bounds(v.catalog).agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(0).cast("bigint").alias("sel_id"), F.lit("facet_bounds").alias("view"),
        F.col("row_count").cast("bigint"))
    return per_sel.unionByName(facets).unionByName(bounds)
