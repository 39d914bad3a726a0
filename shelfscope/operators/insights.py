"""Rule-based insights: leading brands on five measures, the brand with the
most high-star but text-negative reviews, and one sentence for each.

The leader of a measure is one aggregate, ``min_by(brand, (measure is null,
-measure, brand))``: the largest value wins, nulls rank last and equal values
go to the least brand. The brand table holds one row per brand, so every step
here is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# (insight_type, measure column, ordinal) of the leader insights, in output order.
LEADER_MEASURES: tuple[tuple[str, str, int], ...] = (
    ("Positioning", "avg_price", 1),
    ("Sentiment Lead", "avg_sentiment_score", 2),
    ("Value", "value_for_money_score", 3),
    ("Promotion Dependence", "avg_discount_pct", 4),
    ("Risk", "durability_negative_share", 5),
)
ANOMALY = ("Anomaly", 6)

# Sentence templates; {b} is the brand, {P} price, {R} rating, {X} discount.
TEMPLATES: dict[str, str] = {
    "Positioning": "{b} sits at the highest average selling price (Rs {P}), making it the clearest "
                   "premium-positioned brand.",
    "Sentiment Lead": "{b} leads on sentiment while maintaining a solid {R} star average, suggesting customers "
                      "broadly feel the product promise matches reality.",
    "Value": "{b} delivers the strongest value-for-money score, balancing sentiment, star rating, and price "
             "better than peers.",
    "Promotion Dependence": "{b} relies most on discounting with an average markdown of {X}%, which may be "
                            "boosting appeal but can signal weaker full-price pricing power.",
    "Risk": "{b} shows the highest share of durability-related negative reviews, making after-sales trust a "
            "likely pressure point.",
    "Anomaly": "{b} has the most high-star but text-negative reviews, which often indicates customers like the "
               "look or price but still mention operational issues.",
}


def grouped_number(x: Column, decimals: int) -> Column:
    """Comma-grouped number with fixed decimals (half-even on the exact value)."""
    return F.format_number(x, decimals)


def plain_number(x: Column, decimals: int) -> Column:
    """Fixed decimals without grouping."""
    return F.regexp_replace(F.format_number(x, decimals), ",", "")


def brand_leaders(brand_summary: DataFrame) -> DataFrame:
    """insight_type, brand, measure: five rows, none for an empty brand table."""
    aggs = []
    for name, col, _ in LEADER_MEASURES:
        m = F.col(col)
        key = F.struct(m.isNull(), -m, F.col("brand"))
        aggs.append(F.min_by(F.struct(F.col("brand"), m.alias("measure")), key).alias(col))
    wide = brand_summary.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(ordinal).cast("bigint").alias("ordinal"), F.lit(name).alias("insight_type"),
                 F.col(col)["brand"].alias("brand"), F.col(col)["measure"].alias("measure"))
        for name, col, ordinal in LEADER_MEASURES
    ])
    return wide.filter(F.col(LEADER_MEASURES[0][1]).isNotNull()).select(F.inline(rows))


def anomaly_leader(anomaly_counts: DataFrame) -> DataFrame:
    """The brand with most anomalies, least brand on ties; no row when none."""
    best = anomaly_counts.agg(F.min_by(F.struct("brand", "anomaly_count"),
                                       F.struct(-F.col("anomaly_count"), F.col("brand"))).alias("b"))
    return best.filter(F.col("b").isNotNull()).select("b.brand", "b.anomaly_count")


def _sentence(kind: Column, brand: Column, price: Column, rating: Column, discount: Column) -> Column:
    def fill(template: str) -> Column:
        parts: list[Column] = []
        rest = template
        subs = {"{b}": brand, "{P}": grouped_number(price, 0), "{R}": plain_number(rating, 2),
                "{X}": plain_number(discount, 1)}
        while rest:
            hits = [(rest.find(k), k) for k in subs if rest.find(k) >= 0]
            if not hits:
                parts.append(F.lit(rest))
                break
            at, k = min(hits)
            if at:
                parts.append(F.lit(rest[:at]))
            parts.append(F.coalesce(subs[k], F.lit("")))
            rest = rest[at + len(k):]
        return F.concat(*parts)

    expr = None
    for name, template in TEMPLATES.items():
        expr = F.when(kind == name, fill(template)) if expr is None else expr.when(kind == name, fill(template))
    return expr


def insight_rows(brand_summary: DataFrame, anomaly_counts: DataFrame) -> DataFrame:
    """ordinal, insight_type, brand, insight for the leaders and the anomaly leader."""
    leaders = brand_leaders(brand_summary).select("ordinal", "insight_type", "brand")
    anomaly = anomaly_leader(anomaly_counts).select(
        F.lit(ANOMALY[1]).cast("bigint").alias("ordinal"), F.lit(ANOMALY[0]).alias("insight_type"), "brand")
    facts = brand_summary.select(
        F.col("brand").alias("_b"), F.col("avg_price").alias("_p"), F.col("avg_rating").alias("_r"),
        F.col("avg_discount_pct").alias("_x"))
    rows = leaders.unionByName(anomaly).join(facts, F.col("brand") == F.col("_b"), "left")
    return rows.select(
        "ordinal", "insight_type", "brand",
        _sentence(F.col("insight_type"), F.col("brand"), F.col("_p"), F.col("_r"), F.col("_x")).alias("insight"),
    )


def insight_text(brand_summary: DataFrame, anomaly_counts: DataFrame) -> DataFrame:
    return insight_rows(brand_summary, anomaly_counts).select("insight_type", "brand", "insight")


def insights(brand_summary: DataFrame, anomaly_counts: DataFrame) -> DataFrame:
    """The agent_insights table: ordinal, brand, insight_type, insight.

    The anomaly row only appears next to leader rows: no brands, no insights.
    """
    has_brands = brand_summary.select(F.count(F.lit(1)).alias("_n"))
    rows = insight_rows(brand_summary, anomaly_counts).crossJoin(F.broadcast(has_brands)).filter(F.col("_n") > 0)
    return rows.select("ordinal", "brand", "insight_type", "insight")
