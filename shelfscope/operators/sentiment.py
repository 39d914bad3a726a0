"""Lexicon sentiment of review text, blended with the star rating.

The text score follows the rule-based model of Hutto and Gilbert (ICWSM 2014)
over a replaceable ``(token, valence)`` lexicon table:

* tokens are maximal runs of ASCII letters and digits, looked up lower-cased;
* a degree word just before a sentiment word adds ``degree_boost`` in its sign;
* an all-capital word (two or more letters) in text that also has lower-case
  letters adds ``caps_boost`` in its sign;
* a negator among the three preceding tokens multiplies by ``negation_factor``;
* with a contrast word ("but"), words before its first occurrence are scaled
  by ``before_contrast`` and words after it by ``after_contrast``;
* exclamation marks (up to a cap) add emphasis in the sign of the sum;
* the sum ``s`` is normalised to ``s / sqrt(s^2 + alpha)``.

The lexicon becomes one value, read once, in which each row looks up its words
by hash, so scoring is a narrow projection with no shuffle. Of lexicon entries
that differ only in case, the one with the strongest valence counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscope.config import BlendRules, SentimentRules
from shelfscope.functions.text import let, word_entry, word_table

_TOKEN = "[A-Za-z0-9]+"


def _token_weight(rules: SentimentRules, tok: Column, prevs: list[Column], v: Column, pos: Column,
                  mixed_case: Column, contrast_at: Column) -> Column:
    """Adjusted valence of the token ``tok`` at 1-based ``pos`` with raw valence
    ``v``; ``prevs`` are the lower-cased preceding tokens, nearest first."""
    sign = F.signum(v)
    boosted = (
        v
        + F.when(prevs[0].isin(*rules.degree_words), sign * rules.degree_boost).otherwise(0.0)
        + F.when(
            mixed_case
            & ~F.regexp_like(tok, F.lit("[a-z]"))
            & (F.regexp_count(tok, F.lit("[A-Z]")) >= 2),
            sign * rules.caps_boost,
        ).otherwise(0.0)
    )
    negated = F.lit(False)
    for p in prevs[: rules.negation_window]:
        negated = negated | F.coalesce(p.isin(*rules.negations), F.lit(False))
    after_neg = boosted * F.when(negated, rules.negation_factor).otherwise(1.0)
    contrast = (
        F.when(contrast_at == 0, 1.0)
        .when(pos < contrast_at, rules.before_contrast)
        .when(pos > contrast_at, rules.after_contrast)
        .otherwise(1.0)
    )
    return after_neg * contrast


def _finish(rules: SentimentRules, s: Column, text: Column) -> Column:
    """Exclamation emphasis and normalisation of the raw sum ``s``."""
    bangs = F.least(F.regexp_count(text, F.lit("!")), F.lit(rules.exclamation_cap))

    emphasised = let(s, lambda x: x + F.signum(x) * bangs * rules.exclamation_boost)
    return let(emphasised, lambda e: F.round(e / F.sqrt(e * e + rules.alpha), rules.digits))


def _tokens(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(_TOKEN), 0)


def _prevs(low: Column, i: Column, rules: SentimentRules) -> list[Column]:
    return [F.get(low, i - k) for k in range(1, max(1, rules.negation_window) + 1)]


def inline_score(text: Column, lex: Column, rules: SentimentRules = SentimentRules()) -> Column:
    """The text score of one review, with the lexicon as a word table ``lex``.

    Token arrays, the contrast position and the case flag are bound once as
    lambda arguments.
    """
    mixed_case = F.regexp_like(text, F.lit(r"\p{Ll}"))

    def over_tokens(toks: Column) -> Column:
        def over_lower(low: Column) -> Column:
            def with_context(ctx: Column) -> Column:
                weights = F.transform(toks, lambda t, i: F.coalesce(
                    _token_weight(rules, t, _prevs(low, i, rules), word_entry(lex, F.get(low, i))["valence"], i + 1,
                                  ctx["mixed"], ctx["contrast"]),
                    F.lit(0.0)))
                return F.aggregate(weights, F.lit(0.0), lambda acc, w: acc + w)

            ctx = F.struct(mixed_case.alias("mixed"),
                           F.array_position(low, rules.contrast_word).alias("contrast"))
            return let(ctx, with_context)

        return let(F.transform(toks, lambda t: F.lower(t)), over_lower)

    return _finish(rules, let(_tokens(text), over_tokens), text)


def text_sentiment(df: DataFrame, lexicon: DataFrame, text_col: str = "review_text",
                   out: str = "text_sentiment", rules: SentimentRules = SentimentRules()) -> DataFrame:
    """Add the lexicon score of ``text_col``."""
    words = lexicon.where(F.col("token").isNotNull()).groupBy(F.lower("token").alias("word")).agg(
        F.max_by("valence", F.struct(F.abs("valence"), "valence")).alias("valence"))
    with_lex = df.withColumn("_lex", word_table(words))
    return with_lex.withColumn(out, inline_score(F.col(text_col), F.col("_lex"), rules)).drop("_lex")


def rating_adjustment(rating: Column, rules: BlendRules = BlendRules()) -> Column:
    """((stars - 3) / 2) * weight; a missing rating counts as zero stars."""
    stars = F.coalesce(rating, F.lit(0.0))
    return ((stars - rules.neutral_stars) / rules.stars_half_range) * rules.rating_weight


def clip_unit(x: Column) -> Column:
    """Clip to [-1, 1]."""
    return F.least(F.lit(1.0), F.greatest(F.lit(-1.0), x))


def sentiment_bucket(score: Column, rules: BlendRules = BlendRules()) -> Column:
    """Positive at or above the upper cut-off, Negative at or below the lower, else Neutral."""
    return let(score, lambda x: (
        F.when(x >= rules.positive_at, "Positive")
        .when(x <= rules.negative_at, "Negative")
        .otherwise("Neutral")
    ))


def blend(df: DataFrame, rules: BlendRules = BlendRules()) -> DataFrame:
    """Add rating_adjustment, sentiment_score and sentiment_bucket to a scored frame."""
    return (
        df.withColumn("rating_adjustment", rating_adjustment(F.col("rating"), rules))
        .withColumn("sentiment_score", clip_unit(F.col("text_sentiment") + F.col("rating_adjustment")))
        .withColumn("sentiment_bucket", sentiment_bucket(F.col("sentiment_score"), rules))
    )
