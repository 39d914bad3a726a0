"""Ingest: stored search and product pages into the products and reviews tables.

Flow (each step a Spark job; Python runs only inside the page extraction):

    search pages -> cards -> eligible -> first per (page, asin) -> first N per brand
    product pages -> details (+ review nodes) -> latest page per asin
    listings JOIN details ON asin -> merged records -> products (first per asin)
    merged records JOIN review nodes (first M per page, valid) -> reviews

Rows are numbered over all tasks, so neither the number of listings nor one
large brand is bounded by what a single task can sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscope.config import IngestRules
from shelfscope.functions import fields
from shelfscope.operators import classify, dedup
from shelfscope.operators.ranking import ordered_number
from shelfscope.sources import pages


def listings(search_pages: DataFrame) -> DataFrame:
    """One raw row per result card (sponsored and invalid cards included)."""
    return pages.extract_cards(search_pages)


def eligible(cards: DataFrame) -> DataFrame:
    """Cards with an asin, a title and a link, not sponsored, naming the searched brand."""
    keep = (
        (F.col("asin") != "") & F.col("title").isNotNull() & F.col("href").isNotNull() & ~F.col("is_ad")
        & F.contains(F.lower("title"), F.lower("brand"))
    )
    return cards.filter(keep)


def first_per_page(eligible_cards: DataFrame) -> DataFrame:
    """First eligible card of each asin on each page."""
    return dedup.first_per_key(eligible_cards, ["seq", "asin"], ["card_pos"])


def capped(kept: DataFrame, rules: IngestRules = IngestRules()) -> DataFrame:
    """First ``listings_per_brand`` cards per brand by (page seq, card position).

    The ``row_number`` filter is planned as a group limit that also runs before
    the shuffle, so a brand with many pages only moves its first rows. Without a
    cap all cards are numbered, over as many tasks as the table has partitions.
    """
    if rules.listings_per_brand is None:
        return ordered_number(kept, ["brand"], ["seq", "card_pos"], "listing_rank")
    w = Window.partitionBy("brand").orderBy("seq", "card_pos")
    return kept.withColumn("listing_rank", F.row_number().over(w).cast("bigint")).filter(
        F.col("listing_rank") <= rules.listings_per_brand)


def canonical_url(href: Column, root: str) -> Column:
    """Link cut at '?' and resolved against the site root."""
    cut = F.substring_index(href, "?", 1)
    base = root.rstrip("/")
    return (
        F.when(F.regexp_like(cut, F.lit("^[A-Za-z][A-Za-z0-9+.-]*:")), cut)
        .when(F.startswith(cut, F.lit("//")), F.concat(F.lit("https:"), cut))
        .when(F.startswith(cut, F.lit("/")), F.concat(F.lit(base), cut))
        .otherwise(F.concat(F.lit(base + "/"), cut))
    )


def with_card_fields(capped_cards: DataFrame, rules: IngestRules = IngestRules()) -> DataFrame:
    """Add product_url, search_query, badges and bought_recently to kept cards."""
    return capped_cards.select(
        "*",
        canonical_url(F.col("href"), rules.site_root).alias("product_url"),
        F.concat(F.col("brand"), F.lit(rules.query_suffix)).alias("search_query"),
        F.array_join(F.filter("badges", lambda b: b.isNotNull() & (b != "")), " | ").alias("badges_text"),
        F.get(F.filter("secondary", lambda s: F.contains(F.lower(s), F.lit("bought"))), 0).alias("bought_recently"),
    )


def details(product_pages: DataFrame) -> DataFrame:
    """Typed fields of each product page plus its raw review nodes."""
    raw = pages.extract_pages(product_pages)
    return raw.select(
        "page_id", "asin", "fetched_at", "title_raw", "title", "offscreen", "review_nodes",
        fields.clean_price(F.col("price_text")).alias("current_price"),
        fields.clean_price(F.col("list_price_text")).alias("list_price"),
        fields.clean_rating(F.col("rating_text")).alias("rating"),
        fields.clean_count(F.col("count_text")).alias("review_count"),
        "savings_text", "rating_text", "count_text",
    ).withColumn("discount_pct", fields.page_discount(F.col("current_price"), F.col("list_price"),
                                                      F.col("savings_text")))


def review_nodes(page_details: DataFrame, rules: IngestRules = IngestRules()) -> DataFrame:
    """The first ``reviews_per_page`` review nodes of each page, valid or not."""
    first = F.col("review_nodes") if rules.reviews_per_page is None else F.slice(
        "review_nodes", 1, rules.reviews_per_page)
    return page_details.select("page_id", F.inline(first))


def page_reviews(nodes: DataFrame) -> DataFrame:
    """Valid reviews among the capped nodes: non-empty id and a body."""
    return nodes.filter(F.col("node_id").isNotNull() & (F.col("node_id") != "") & F.col("body").isNotNull()).select(
        "page_id", "node_pos", F.col("node_id").alias("review_id"), "author",
        fields.first_number(F.col("rating_text")).alias("rating"), "title", "body", "review_date",
        "verified_purchase")


def _usable(page: Column, card: Column, numeric: bool) -> Column:
    bad = page.isNull() | ((page == 0) if numeric else (page == ""))
    return F.when(bad, card).otherwise(page)


def merged(kept_cards: DataFrame, page_details: DataFrame) -> DataFrame:
    """Each kept listing with its latest product page; listings without a page drop out."""
    latest = dedup.first_per_key(
        page_details.withColumn("_recency", -F.unix_micros("fetched_at")), ["asin"], ["_recency"]).drop("_recency")
    d = latest.select(
        "asin", "page_id", "fetched_at", F.col("title").alias("p_title"),
        F.col("current_price").alias("p_price"), F.col("list_price").alias("p_list"),
        F.col("rating").alias("p_rating"), F.col("review_count").alias("p_count"), "discount_pct")
    cards = kept_cards.select(
        "brand", "listing_rank", "seq", "card_pos", "asin", "title", "product_url", "search_query",
        "badges_text", "bought_recently",
        fields.clean_price(F.col("price_text")).alias("c_price"),
        fields.clean_price(F.col("list_price_text")).alias("c_list"),
        fields.clean_rating(F.col("rating_text")).alias("c_rating"),
        fields.clean_count(F.col("review_count_text")).alias("c_count"),
    )
    return cards.join(d, "asin").select(
        "brand", "listing_rank", "seq", "card_pos", "asin", "page_id", "product_url", "search_query",
        "badges_text", "bought_recently",
        _usable(F.col("p_title"), F.col("title"), False).alias("title"),
        _usable(F.col("p_price"), F.col("c_price"), True).alias("current_price"),
        _usable(F.col("p_list"), F.col("c_list"), True).alias("list_price"),
        "discount_pct",
        _usable(F.col("p_rating"), F.col("c_rating"), True).alias("rating"),
        _usable(F.col("p_count"), F.col("c_count"), True).alias("review_count"),
        F.col("fetched_at").alias("scraped_at_utc"),
    )


def ordered(merged_rows: DataFrame, search_pages: DataFrame) -> DataFrame:
    """Add batch order: brands by their first search page, rows by listing rank."""
    first_page = search_pages.groupBy("brand").agg(F.min("seq").alias("_batch"))
    return merged_rows.join(first_page, "brand")


def products_table(merged_rows: DataFrame, search_pages: DataFrame) -> DataFrame:
    """First row per asin in batch order, numbered by that order, with title classes."""
    rows = ordered(merged_rows, search_pages)
    first = dedup.first_per_key(rows, ["asin"], ["_batch", "listing_rank"])
    numbered = classify.classify(ordered_number(first.drop("seq"), [], ["_batch", "listing_rank"], "seq"))
    return numbered.select(
        "seq", "asin", "brand", "title", "product_url", "search_query", "current_price", "list_price",
        "discount_pct", "rating", "review_count", F.col("badges_text").alias("badges"), "bought_recently",
        "luggage_type", "size_segment", "material", "scraped_at_utc")


def reviews_table(merged_rows: DataFrame, search_pages: DataFrame, valid: DataFrame) -> DataFrame:
    """Reviews of each merged listing's page in batch order; first per (asin, review_id)."""
    rows = ordered(merged_rows, search_pages).select(
        "_batch", "listing_rank", "asin", "brand", F.col("title").alias("product_title"), "scraped_at_utc", "page_id")
    joined = rows.join(valid, "page_id")
    first = dedup.first_per_key(joined, ["asin", "review_id"], ["_batch", "listing_rank", "node_pos"])
    return ordered_number(first, [], ["_batch", "listing_rank", "node_pos"], "seq").select(
        "seq", "asin", "brand", "product_title", "review_id", "author", "rating", "title", "body", "review_date",
        "verified_purchase", "scraped_at_utc")


def listing_audit(cards: DataFrame, search_pages: DataFrame, product_pages: DataFrame) -> DataFrame:
    """Per searched brand, how many result cards were ingested or left out, and why.

    ``outcome`` is the first that applies: no asin, sponsored, no title or link, other
    brand (not named in the title), no page (of the product), repeated (an earlier card
    has the same product), ingested.
    """
    fetched = product_pages.select("asin").distinct().withColumn("fetched", F.lit(True))
    names_brand = F.coalesce(F.contains(F.lower("title"), F.lower("brand")), F.lit(False))
    outcome = (
        F.when(F.coalesce("asin", F.lit("")) == "", "no asin")
        .when(F.col("is_ad"), "sponsored")
        .when(F.col("title").isNull() | F.col("href").isNull(), "no title or link")
        .when(~names_brand, "other brand")
        .when(F.col("fetched").isNull(), "no page"))
    judged = cards.select("brand", "asin", "title", "href", "is_ad", "seq", "card_pos").join(fetched, "asin", "left").select(
        "brand", outcome.alias("outcome"), F.when(outcome.isNull(), F.col("asin")).alias("asin"), "seq", "card_pos")
    # Cards of one product and brand count together; only the first of all its cards is ingested.
    counted = judged.groupBy("brand", "outcome", "asin").agg(
        F.count(F.lit(1)).alias("cards"), F.min(F.struct("seq", "card_pos")).alias("place"))
    first_page = search_pages.groupBy(F.col("brand").alias("_brand")).agg(F.min("seq").alias("batch"))
    passed = counted.where(F.col("outcome").isNull()).join(first_page, F.col("brand").eqNullSafe(F.col("_brand")))
    by_product = Window.partitionBy("asin").orderBy("batch", "place", "brand")
    ingested = F.when(F.row_number().over(by_product) == 1, 1).otherwise(0)
    split = passed.withColumn("ingested", ingested).select("brand", F.inline(F.array(
        F.struct(F.lit("ingested").alias("outcome"), F.col("ingested").cast("bigint").alias("cards")),
        F.struct(F.lit("repeated").alias("outcome"), (F.col("cards") - F.col("ingested")).alias("cards")))))
    left_out = counted.where(F.col("outcome").isNotNull()).select("brand", "outcome", "cards")
    totals = left_out.unionByName(split.where("cards > 0")).groupBy("brand", "outcome").agg(F.sum("cards").alias("cards"))
    return totals.withColumn("card_share", F.col("cards") / F.sum("cards").over(Window.partitionBy("brand")))
