"""Snapshot jobs: ingest stored pages, write raw tables, run the analysis.

Each job takes the location it writes to. Its tables replace the earlier ones there
once all are complete, so a rerun after a failure starts over and readers see
either the old tables or the new ones.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscope.config import DEFAULT, AnalysisConfig, IngestRules
from shelfscope.operators import ingest
from shelfscope.plans.analysis import Analysis, row_counts
from shelfscope.sources import files, storage
from shelfscope.sources.tables import PRODUCTS, REVIEWS


class Ingest:
    """The ingest graph over stored search and product pages.

    Each step is planned when it is first read, so a job touches only the pages
    it needs. Both tables come as functions, called by the first step that reads them.
    """

    def __init__(self, search_pages: Callable[[], DataFrame], product_pages: Callable[[], DataFrame],
                 rules: IngestRules = DEFAULT.ingest, materialize: bool = False):
        """With ``materialize``, cards and page details are parsed once and kept in the
        checkpoint folder. That pays where several steps read them."""
        self._search_pages = search_pages
        self._product_pages = product_pages
        self.rules = rules
        self.materialize = materialize

    def _shared(self, df: DataFrame) -> DataFrame:
        return storage.stable(df) if self.materialize else df

    @cached_property
    def search_pages(self) -> DataFrame:
        pages, brands = self._search_pages(), self.rules.brands
        return pages if brands is None else pages.where(F.col("brand").isin(*brands))

    @cached_property
    def cards(self) -> DataFrame:
        return self._shared(ingest.listings(self.search_pages))

    @cached_property
    def eligible(self) -> DataFrame:
        return ingest.eligible(self.cards)

    @cached_property
    def per_page(self) -> DataFrame:
        return ingest.first_per_page(self.eligible)

    @cached_property
    def capped(self) -> DataFrame:
        return ingest.capped(self.per_page, self.rules)

    @cached_property
    def kept(self) -> DataFrame:
        return ingest.with_card_fields(self.capped, self.rules)

    @cached_property
    def details(self) -> DataFrame:
        return self._shared(ingest.details(self._product_pages()))

    @cached_property
    def nodes(self) -> DataFrame:
        return ingest.review_nodes(self.details, self.rules)

    @cached_property
    def valid(self) -> DataFrame:
        return ingest.page_reviews(self.nodes)

    @cached_property
    def merged(self) -> DataFrame:
        return self._shared(ingest.merged(self.kept, self.details))

    def products(self) -> DataFrame:
        return ingest.products_table(self.merged, self.search_pages)

    def reviews(self) -> DataFrame:
        return ingest.reviews_table(self.merged, self.search_pages, self.valid)


def write_raw(products: DataFrame, reviews: DataFrame, location: str) -> dict[str, DataFrame]:
    """Write both tables as headed CSV folders; returns them read back."""
    out, run = {}, storage.new_run(location)
    for name, df, schema in (("products", products, PRODUCTS), ("reviews", reviews, REVIEWS)):
        files.write_csv(df.select(*schema.fieldNames()), f"{run}/{name}")
        out[name] = files.read_csv(products.sparkSession, f"{run}/{name}", schema)
    storage.publish(products.sparkSession, location, {name: f"{run}/{name}" for name in out})
    return out


def scan_raw_csv(products: DataFrame, reviews: DataFrame, location: str) -> DataFrame:
    """Write both tables, read them back with declared schemas and compare."""
    back = write_raw(products, reviews, location)
    parts = []
    for name, original in (("products", products), ("reviews", reviews)):
        expected = files.blanks_as_null(original.select(*back[name].columns))
        same = files.same_rows(expected, files.blanks_as_null(back[name]))
        parts.append(back[name].agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                     .crossJoin(same).select(F.lit(name).alias("table_name"), "row_count", "same_rows"))
    return parts[0].unionByName(parts[1])


def analyze_csv(spark: SparkSession, products_csv: str, reviews_csv: str, location: str, lexicon: DataFrame,
                aspect_keywords: DataFrame, theme_stopwords: DataFrame, cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Run the whole analysis on products and reviews from CSV files (with a header row)
    and write the six result tables to ``location``; returns the brand summary.

    Empty fields are null; all other text, ``null`` and ``N/A`` included, stays as it is.
    """
    products = files.blanks_as_null(files.read_csv(spark, products_csv, PRODUCTS))
    reviews = files.blanks_as_null(files.read_csv(spark, reviews_csv, REVIEWS))
    job = Analysis(products, reviews, lexicon, aspect_keywords, theme_stopwords, cfg)
    return job.replace_results(location)["brand_summary"]


def refresh_catalog(search_pages: DataFrame, product_pages: DataFrame, location: str,
                    brands: tuple[str, ...] | None = None, listings_per_brand: int | None = None,
                    reviews_per_product: int | None = None) -> DataFrame:
    """Rebuild the products and reviews tables at ``location`` from stored pages.

    ``brands`` limits the run to these searched brands. The two caps keep the first
    listings of each brand and the first review nodes of each page; None keeps all.
    Returns the written products, each with its number of written ``reviews``.
    """
    rules = IngestRules(brands, listings_per_brand, reviews_per_product)
    job = Ingest(lambda: search_pages, lambda: product_pages, rules, materialize=True)
    written = storage.replace_tables(location, {"products": job.products(), "reviews": job.reviews()})
    counts = written["reviews"].groupBy("asin").agg(F.count(F.lit(1)).alias("reviews"))
    return written["products"].join(counts, "asin", "left").select(
        "asin", "brand", "title", "current_price", "list_price", "rating",
        F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"))


def full_refresh(spark: SparkSession, search_pages: DataFrame, product_pages: DataFrame, lexicon: DataFrame,
                 aspect_keywords: DataFrame, theme_stopwords: DataFrame, location: str,
                 cfg: AnalysisConfig = DEFAULT) -> DataFrame:
    """Ingest, write products and reviews, run the analysis on the written tables;
    returns row counts of all eight written tables."""
    job = Ingest(lambda: search_pages, lambda: product_pages, cfg.ingest, materialize=True)
    run = storage.new_run(location)
    written = {"products": storage.write_table(job.products(), f"{run}/products"),
               "reviews": storage.write_table(job.reviews(), f"{run}/reviews")}
    products, reviews = (written[name].select(*schema.fieldNames()) for name, schema in (
        ("products", PRODUCTS), ("reviews", REVIEWS)))
    written.update(Analysis(products, reviews, lexicon, aspect_keywords, theme_stopwords, cfg).run(run))
    storage.publish(spark, location, {name: f"{run}/{name}" for name in written})
    return row_counts(written)
