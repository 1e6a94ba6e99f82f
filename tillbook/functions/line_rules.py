"""Column expressions that classify raw order lines and identify their products."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    substring,
    when,
)

PLAIN = "plain"
BUNDLE = "bundle"
MODIFIER = "modifier"
COMPONENT = "component"

# A product is a bundle if its SKU or name matches one of these LIKE patterns.
BUNDLE_SKU_PATTERNS = ("BND%",)
BUNDLE_NAME_PATTERNS = ("%Buy 1%Get 1%", "%Solo Meal%+%")

PRODUCT_CODE_LENGTH = 7


def is_product() -> Column:
    """Return whether the line is a product rather than a modifier of another line."""
    return col("product_modifier_id").isNull()


def has_parent() -> Column:
    return col("parent_order_detail_id").isNotNull()


@cache
def is_bundle() -> Column:
    """Return whether the line is a product made of components. Never null."""
    matches = lit(False)
    for column, patterns in (
        ("sku", BUNDLE_SKU_PATTERNS),
        ("product_name", BUNDLE_NAME_PATTERNS),
    ):
        for pattern in patterns:
            matches |= col(column).like(pattern)
    return is_product() & coalesce(matches, lit(False))


def line_role() -> Column:
    """Classify the line as ``MODIFIER``, ``BUNDLE`` or ``PLAIN``."""
    return when(~is_product(), MODIFIER).when(is_bundle(), BUNDLE).otherwise(PLAIN)


def modifier_join_key(line_id_col: str) -> Column:
    """Build the key that joins a product to its modifiers from its line ID, order ID and SKU."""
    disambiguators = (length(line_id_col), length("order_id"), col("sku").isNull())
    return concat_ws(" ", line_id_col, "order_id", "sku", *disambiguators)


def bundle_join_key(bundle_id_col: str) -> Column:
    """Build the key that joins a bundle to its components, regardless of their ``order_id``."""
    return concat(bundle_id_col, lit(" bundle"))


def product_code() -> Column:
    """Return the SKU without its variant suffix, matching the product master's ``sic`` column."""
    return substring("sku", 1, PRODUCT_CODE_LENGTH)
