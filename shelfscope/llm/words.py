"""Words of a text as DataFrame expressions, without Python on the executors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _without_empty_ends(words: Column) -> Column:
    """Splitting leaves an empty first or last element where a separator begins or ends the text."""
    first = F.when(F.get(words, F.lit(0)) == "", 1).otherwise(0)
    last = F.when((F.size(words) > 1) & (F.element_at(words, -1) == ""), 1).otherwise(0)
    return F.slice(words, first + 1, F.size(words) - first - last)


def plain_words(text: Column) -> Column:
    """Runs of digits, letters and non-ASCII characters after lower-casing A-Z.
    A null text has no words.

    Only A-Z may change, so the text is lower-cased as the characters of its
    UTF-8 bytes. ASCII words come out as usual. In other words each byte is one
    character and lead bytes may be shifted, always in the same way: two words
    are equal here exactly if they were equal in the text.
    """
    as_bytes = F.decode(F.encode(F.coalesce(text, F.lit("")), "UTF-8"), "ISO-8859-1")
    split = F.array(F.split(F.lower(as_bytes), SEPARATORS))
    return F.get(F.transform(split, _without_empty_ends), F.lit(0))
