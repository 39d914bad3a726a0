"""Field cleaning of extracted page text, as Spark column expressions.

The rules are literal on purpose: ``Rs. 1,499`` keeps its dot and becomes
0.1499, ``50 this week`` becomes 50000 because it contains a ``k``, and
``32.3K`` becomes 32299 through double arithmetic and truncation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.text import collapse_ws

_NUMBER = r"(\d+(?:\.\d+)?)"


def clean_price(text: Column) -> Column:
    """Digits and dots only, read as a number; empty or unreadable gives null."""
    return F.nullif(F.regexp_replace(text, r"[^0-9.]", ""), F.lit("")).try_cast("double")


def first_number(text: Column) -> Column:
    """The first unsigned decimal in the text, or null."""
    return F.nullif(F.regexp_extract(text, _NUMBER, 1), F.lit("")).try_cast("double")


def clean_count(text: Column) -> Column:
    """First number after dropping commas; times 1000 when a 'k' appears; truncated."""
    low = F.lower(F.trim(F.regexp_replace(text, ",", "")))
    n = first_number(low)
    scaled = F.when(F.contains(low, F.lit("k")), n * 1000.0).otherwise(n)
    return scaled.cast("bigint")


def clean_rating(text: Column) -> Column:
    return first_number(text)


def clean_title(text: Column) -> Column:
    return collapse_ws(text)


def page_discount(current: Column, listed: Column, savings_text: Column) -> Column:
    """Percent off from the two prices (2 decimals) when both are set, non-zero and
    list > current; otherwise the number in the savings text."""
    from_prices = F.round(((listed - current) / listed) * 100.0, 2)
    usable = current.isNotNull() & listed.isNotNull() & (current != 0) & (listed != 0) & (listed > current)
    return F.when(usable, from_prices).otherwise(first_number(savings_text))
