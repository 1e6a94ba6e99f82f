"""Parse the JSON arrays that POS terminals embed in string columns.

The JSON is often malformed, so parsing is strict about the array and lenient about its entries:

* a string that isn't exactly one complete JSON array yields no entries;
* every element is an entry and keeps its position, even if it isn't an object;
* missing, null and nested fields are read as null;
* an amount is a finite JSON number or a quoted plain decimal; anything else is null.

A typed ``from_json`` can't do this: one mismatched element nulls the whole result, and it returns
nested values as strings. Entries are therefore parsed as variants, which keep each value's type.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache
from secrets import token_hex

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    concat,
    from_json,
    get,
    lit,
    octet_length,
    schema_of_variant,
    struct,
    substring,
    transform,
    when,
)

AMOUNT_FIELDS = frozenset({"amount", "discount_amount", "promotion_amount"})

# Stricter than Spark's cast to double, which also accepts "5d", "1e3", "NaN" and padded strings.
_DECIMAL_PATTERN = r"\A[+-]?(\d+(\.\d*)?|\.\d+)\z"
# Randomly generated to avoid collisions with input data.
_END_SENTINEL = token_hex(8)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
}


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate keys, which are valid JSON but which Spark treats as malformed by default."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: Column, data_type: str = "array<variant>") -> Column:
    """Parse ``text`` as a variant or variant array; null unless it is exactly one such JSON value.

    Spark's parser stops after the first value and ignores trailing content. To detect this, a
    sentinel is appended to the text, and the result is valid only if the parser reaches it.
    """

    def has_sentinel(parsed: Column) -> Column:
        return get(get(parsed, 1).try_cast("array<string>"), 0) == _END_SENTINEL

    wrapped_json = concat(lit("["), text, lit(f',["{_END_SENTINEL}"]]'))
    parsed = from_json(wrapped_json, f"array<{data_type}>", _STRICT_JSON_OPTIONS)
    return with_parsed(
        parsed, lambda values: when(has_sentinel(values), get(values, 0))
    )


def as_text(value: Column) -> Column:
    """Cast a variant to a string, returning null for JSON null, objects and arrays."""
    is_nested = substring(schema_of_variant(value), 1, 6).isin("OBJECT", "ARRAY<")
    return when(~is_nested, value.try_cast("string"))


def as_amount(value: Column) -> Column:
    """Cast a numeric or decimal-string variant to a finite double; otherwise return null."""
    variant_type = schema_of_variant(value)
    is_plain_decimal = value.try_cast("string").rlike(_DECIMAL_PATTERN)
    amount = when(
        is_plain_decimal | (variant_type == "DOUBLE"), value.try_cast("double")
    )
    return when(F.abs(value.try_cast("double")) < float("inf"), amount)


def may_have_entries(column: str) -> Column:
    """Return false for "[]" and empty strings, so that these most common values skip parsing."""
    return octet_length(column) > 2


@cache
def entries(column: str, *fields: str) -> Column:
    """Parse a JSON array column into a non-null array of structs with the given ``fields``."""
    fields_ddl = ", ".join(f"{field}: variant" for field in fields)

    def cast_entry(entry: Column) -> Column:
        converters = {
            field: as_amount if field in AMOUNT_FIELDS else as_text for field in fields
        }
        return struct(
            *(
                convert(entry[field]).alias(field)
                for field, convert in converters.items()
            )
        )

    parsed = transform(
        parse_json_strict(col(column)).try_cast(f"array<struct<{fields_ddl}>>"),
        cast_entry,
    )
    return coalesce(when(may_have_entries(column), parsed), array())


def entry_count(column: str) -> Column:
    """Return the number of entries in a JSON array column."""
    return coalesce(array_size(parse_json_strict(col(column))), lit(0))


@cache
def is_damaged(column: str) -> Column:
    """Return whether the value is malformed: non-null and not a complete JSON array."""
    text = col(column)
    return text.isNotNull() & (text != "[]") & parse_json_strict(text).isNull()


def with_parsed(parsed: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(parsed)``, parsing once per row however often ``func`` references it."""
    return get(transform(array(parsed), func), 0)


def sum_amounts(amounts: Column) -> Column:
    """Sum an array of amounts, treating null elements as 0."""
    return aggregate(amounts, lit(0.0), lambda acc, x: acc + coalesce(x, lit(0.0)))
