"""Product classes derived from the title by ordered substring rules.

Rules are tried in order and the first rule with any keyword inside the
lower-cased title wins, whatever the keyword's position. The rule lists are
parameters; they compile into one ``CASE WHEN`` expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.config import LUGGAGE_TYPE_RULES, MATERIAL_WORDS, SIZE_SEGMENT_RULES


def rule_class(title: Column, rules: Sequence[tuple[str, Sequence[str]]]) -> Column:
    low = F.lower(title)
    expr = None
    for label, words in rules:
        cond = None
        for w in words:
            c = F.contains(low, F.lit(w))
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(None).cast("string"))


def luggage_type(title: Column) -> Column:
    return rule_class(title, LUGGAGE_TYPE_RULES)


def size_segment(title: Column) -> Column:
    return rule_class(title, SIZE_SEGMENT_RULES)


def material(title: Column) -> Column:
    return rule_class(title, [(w[:1].upper() + w[1:].lower(), (w,)) for w in MATERIAL_WORDS])


def classify(df: DataFrame, title: str = "title") -> DataFrame:
    """Add luggage_type, size_segment and material."""
    t = F.col(title)
    return (
        df.withColumn("luggage_type", luggage_type(t))
        .withColumn("size_segment", size_segment(t))
        .withColumn("material", material(t))
    )


def rule_sql(column: str, rules: Sequence[tuple[str, Sequence[str]]]) -> str:
    """The same ordered rules as a DuckDB CASE expression."""
    arms = " ".join(
        "WHEN " + " OR ".join(f"contains(lower({column}), '{w}')" for w in words) + f" THEN '{label}'"
        for label, words in rules)
    return f"CASE {arms} ELSE NULL END"


# Reference SQL (DuckDB) for the title classes.
CLASSIFY_TYPE_SQL = f"SELECT seq, asin, {rule_sql('title', LUGGAGE_TYPE_RULES)} AS luggage_type FROM products"
CLASSIFY_SIZE_SQL = f"SELECT seq, asin, {rule_sql('title', SIZE_SEGMENT_RULES)} AS size_segment FROM products"
CLASSIFY_MATERIAL_SQL = (
    "SELECT seq, asin, "
    + rule_sql("title", [(w[:1].upper() + w[1:], (w,)) for w in MATERIAL_WORDS])
    + " AS material FROM products")
