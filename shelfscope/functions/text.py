"""Column expressions that prepare review text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. ``(?U)`` makes ``\\s`` match every Unicode white-space
character (tabs, newlines, no-break spaces), not just ASCII ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Every character that ``(?U)\s`` matches.
_WHITE_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029,
                                 0x202F, 0x205F, 0x3000]))


def strip_ws(c: Column) -> Column:
    """Remove Unicode white space from both ends."""
    return F.btrim(c, F.lit(_WHITE_SPACE))


def collapse_ws(c: Column) -> Column:
    """Turn every run of Unicode white space into one space and trim; blank gives null."""
    return F.nullif(strip_ws(F.regexp_replace(c, r"(?U)\s+", " ")), F.lit(""))


def review_text(title: Column, body: Column) -> Column:
    """Trimmed title + '. ' + trimmed body (nulls as empty), with dots and
    spaces stripped from both ends of the result. Never null."""
    joined = F.concat(strip_ws(F.coalesce(title, F.lit(""))), F.lit(". "),
                      strip_ws(F.coalesce(body, F.lit(""))))
    return F.btrim(joined, F.lit(". "))


def normalized_text(text: Column) -> Column:
    """Lower-case, replace each run of characters other than a-z and 0-9 by
    one space, trim."""
    return F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " "))


def word_count(text: Column) -> Column:
    """Number of runs of non-white-space characters; null counts as 0."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(r"(?U)\S+")).cast("bigint")


def has_text(c: Column) -> Column:
    """True when the value holds some non-white-space character."""
    return F.coalesce(F.regexp_like(c, F.lit(r"(?U)\S")), F.lit(False))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    Catalyst may copy a derived column's expression into every place that
    reads it; binding it as a lambda argument keeps an expensive value (a
    whole-review score, say) from being recomputed for each use.
    """
    return F.element_at(F.transform(F.array(value), body), 1)


WORD_SLOTS = 4096


def _slot(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(WORD_SLOTS)).cast("int")


def word_table(entries: DataFrame) -> Column:
    """A word list of any length as one value that every row can look words up in.

    ``entries`` has a column ``word``, each word once. They are dealt to slots by
    the word's hash, so ``word_entry`` looks at a few entries however long the list is.
    """
    filled = entries.groupBy(_slot(F.col("word")).alias("slot")).agg(
        F.collect_list(F.struct(*entries.columns)).alias("entries"))
    slots = entries.sparkSession.range(WORD_SLOTS).select(F.col("id").cast("int").alias("slot"))
    in_order = F.array_sort(F.collect_list(F.struct("slot", "entries")))
    return slots.join(filled, "slot", "left").select(F.transform(in_order, lambda s: s["entries"])).scalar()


def word_entry(table: Column, word: Column) -> Column:
    """The entry of ``word`` in a word table, or null."""
    return F.get(F.filter(F.get(table, _slot(word)), lambda e: e["word"] == word), F.lit(0))
