"""Strict JSON parsing using Spark's variant type.

`from_json` coerces numbers to strings and cannot distinguish a missing key from an explicit null. With a variant,
a missing key is SQL null, an explicit null is a variant null, and every value keeps its JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    lit,
    schema_of_variant,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

OBJECT_START_PATTERN = r"^[ \t\r\n]*\{"


def parse_json_with_sentinel(text: Column) -> Column:
    """Parse `text` as `[text, sentinel]`, where the sentinel is a hash of the text.

    Spark ignores trailing content after the first JSON value. The sentinel is only parsed if the text
    is exactly one value. The document itself is at `$[0]`.
    """
    return try_parse_json(
        concat(lit("["), text, lit(","), xxhash64(text).cast("string"), lit("]"))
    )


def is_valid_json_object(text: Column, parsed: Column) -> Column:
    """Check that `text` is exactly one JSON object, given `parsed` from `parse_json_with_sentinel`. Never null."""
    sentinel_matches = try_variant_get(parsed, "$[1]", "bigint").eqNullSafe(
        xxhash64(text)
    )
    return sentinel_matches & text.rlike(OBJECT_START_PATTERN)


def string_value(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def number_value(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type. Casting via text is faster than a variant cast."""
    return to_json(value).try_cast("double")


def is_true(value: Column) -> Column:
    """Check whether the value is JSON `true`. Never null."""
    return schema_of_variant(value).eqNullSafe("BOOLEAN") & value.try_cast("boolean")


def is_string_or_null(value: Column) -> Column:
    """Check whether the value is a JSON string or an explicit null. Return null for a missing key."""
    return schema_of_variant(value).isin("STRING", "VOID")


def is_number_or_null(value: Column) -> Column:
    """Check whether the value is a JSON number or an explicit null. Return null for a missing key."""
    return left(schema_of_variant(value), lit(len("DECIMAL"))).isin(
        "DECIMAL", "BIGINT", "DOUBLE", "VOID"
    )
