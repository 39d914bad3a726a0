"""Tunable parameters of the analysis and of ingest.

Vocabularies that come as tables (lexicon, aspect keywords, theme stop
words) are passed to the jobs as DataFrames; everything else that shapes a
result lives here so a deployment can change it in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class SentimentRules:
    """Rule weights of the lexicon sentiment score (after Hutto and Gilbert,
    ICWSM 2014): degree words, capitals, negation, contrast and emphasis."""

    # Words that intensify the following sentiment word.
    degree_words: tuple[str, ...] = ("very", "really", "extremely", "so", "quite")
    degree_boost: float = 0.293
    # All-capital sentiment words in mixed-case text.
    caps_boost: float = 0.733
    # Negators looked for among the three preceding tokens.
    negations: tuple[str, ...] = ("not", "no", "never", "without")
    negation_window: int = 3
    negation_factor: float = -0.74
    # Contrast word: damps what comes before it and stresses what follows.
    contrast_word: str = "but"
    before_contrast: float = 0.5
    after_contrast: float = 1.5
    # Exclamation marks add emphasis up to a cap.
    exclamation_boost: float = 0.292
    exclamation_cap: int = 4
    # Normalisation constant of s / sqrt(s^2 + alpha).
    alpha: float = 15.0
    digits: int = 4


@dataclass(frozen=True)
class BlendRules:
    """How the star rating shifts the text score, and the bucket cut-offs."""

    neutral_stars: float = 3.0
    stars_half_range: float = 2.0
    rating_weight: float = 0.35
    positive_at: float = 0.25
    negative_at: float = -0.2


@dataclass(frozen=True)
class ValueWeights:
    """Weights of the value-for-money score."""

    sentiment: float = 50.0
    rating: float = 10.0
    discount: float = 0.2
    price_divisor: float = 400.0


@dataclass(frozen=True)
class ThemeRules:
    """Phrase mining: vocabulary cap per group and accepted themes per group."""

    vocabulary_cap: int = 300
    per_product: int = 4
    per_brand: int = 5
    min_word_length: int = 2
    min_words: int = 2


# Ordered title rules: the first rule with any keyword inside the lower-cased
# title names the class.
LUGGAGE_TYPE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Duffel", ("duffel",)),
    ("Backpack", ("backpack",)),
    ("Luggage Set", ("set",)),
    ("Hard Case", ("hard case", "hard side")),
    ("Soft Case", ("soft",)),
    ("Suitcase", ("trolley", "suitcase")),
)

SIZE_SEGMENT_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Cabin", ("cabin", "carry-on", "carry on")),
    ("Medium", ("medium",)),
    ("Large", ("large",)),
    ("Multi-size Set", ("set",)),
)

# Shell materials in match order; the label is the word with a capital first letter.
MATERIAL_WORDS: tuple[str, ...] = (
    "polycarbonate", "polypropylene", "abs", "fabric", "nylon", "aluminium",
)

# Price quartile labels, cheapest first.
PRICE_BANDS: tuple[str, ...] = ("Value", "Mid", "Premium", "Luxury")

# Display labels of a product's mean sentiment.
LABEL_STRONG = "Strong positive"
LABEL_LEANING = "Leaning positive"
LABEL_NEGATIVE = "Negative"
LABEL_MIXED = "Mixed"
LABEL_STRONG_AT = 0.25
LABEL_LEANING_AT = 0.05
LABEL_NEGATIVE_AT = -0.2


@dataclass(frozen=True)
class IngestRules:
    """Brands, caps and fixed strings of the page ingest; None stands for every brand or no cap."""

    brands: tuple[str, ...] | None = None
    listings_per_brand: int | None = 10
    reviews_per_page: int | None = 8
    site_root: str = "https://shop.example.in/"
    query_suffix: str = " luggage trolley"


@dataclass(frozen=True)
class AnalysisConfig:
    sentiment: SentimentRules = field(default_factory=SentimentRules)
    blend: BlendRules = field(default_factory=BlendRules)
    value: ValueWeights = field(default_factory=ValueWeights)
    themes: ThemeRules = field(default_factory=ThemeRules)
    ingest: IngestRules = field(default_factory=IngestRules)


DEFAULT = AnalysisConfig()

# Names of the six analysis result tables, in write order.
RESULT_TABLES: tuple[str, ...] = (
    "reviews_enriched",
    "product_summary",
    "brand_summary",
    "aspect_summary",
    "overview",
    "agent_insights",
)
