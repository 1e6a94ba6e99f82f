"""Extract an item's recipe and serving variants from ``sku`` and ``mod_product_name``."""

from __future__ import annotations

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    initcap,
    lit,
    lower,
    nullif,
    regexp_extract,
    when,
)

# Menu option phrases for each variant column. They contain only letters, digits and spaces.
SERVING_PHRASES = {
    "variantAvailablein": ("iced", "hot", "whole bean", "fine grind"),
    "variantIce": (
        "without ice",
        "less ice",
        "regular ice",
        "extra ice",
        "separate ice",
        "ice",
    ),
    "variantSize": ("small", "regular", "large"),
}
RECIPE_PHRASES = {
    "variantMilkType": (
        "fresh milk",
        "oat milk",
        "almond milk",
        "soy milk",
        "coconut milk",
        "nonfat milk",
    ),
    "variantSugarLevel": ("less sugar", "normal sugar", "more sugar", "no sugar"),
    "variantExtraSyrup": (
        "vanilla syrup",
        "caramel syrup",
        "honey syrup",
        "aren syrup",
        "butterscotch syrup",
    ),
    "variantExtraShot": ("1 shot", "2 shots", "extra shot"),
    "variantTopping": ("oreo", "whipped cream", "caramel sauce", "boba"),
    "variantBean": ("arabica", "robusta", "blend"),
    "variantFoam": ("salted foam", "cheese foam", "seasalt foam"),
    "variantFlavour": ("vanilla", "caramel", "honey", "no flavour"),
}
PHRASES = {**SERVING_PHRASES, **RECIPE_PHRASES}

# Patterns that override phrase matches. Each group is listed in order of precedence.
ICED_OPTION = "ICED/"
SKU_TEMPERATURE_PATTERN = "-(iced|hot)-"
SKU_SIZES = {"-s": "Small", "-r": "Regular", "-l": "Large"}
SWEETNESS = {
    "less sweet": "Less Sugar",
    "normal sweet": "Normal Sugar",
    "extra sweet": "More Sugar",
}


@cache
def variant(name: str) -> Column:
    """Return the value of the variant column ``name``, or null if nothing matches.

    Unless an override applies, use the leftmost matching phrase in the modifier names. Matching
    is case-insensitive and ignores word boundaries, so "Juice" matches "Ice".
    """
    return coalesce(
        *_variant_overrides(name), _first_matching_phrase(PHRASES[name])
    ).alias(name)


def _first_matching_phrase(phrases: tuple[str, ...]) -> Column:
    text = lower("mod_product_name")
    # Prefilter on each phrase's last word so most rows skip the much slower regex search.
    last_words = dict.fromkeys(phrase.split()[-1] for phrase in phrases)
    may_match = reduce(or_, map(text.contains, last_words))
    matched = when(may_match, initcap(regexp_extract(text, "|".join(phrases), 0)))
    return nullif(matched, lit(""))


def _variant_overrides(name: str) -> list[Column]:
    sku = lower("sku")
    modifiers = col("mod_product_name")
    if name == "variantAvailablein":
        sku_temperature = nullif(
            regexp_extract(sku, SKU_TEMPERATURE_PATTERN, 1), lit("")
        )
        return [when(modifiers.contains(ICED_OPTION), "Iced"), initcap(sku_temperature)]
    if name == "variantSize":
        return [when(sku.endswith(suffix), size) for suffix, size in SKU_SIZES.items()]
    if name == "variantSugarLevel":
        modifiers_lower = lower(modifiers)
        return [
            when(modifiers_lower.contains(phrase), level)
            for phrase, level in SWEETNESS.items()
        ]
    return []
