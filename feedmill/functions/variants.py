"""Typed accessors for variant columns, whose JSON type can vary between records.

Spark casts the JSON string "4.5" and the boolean true to numbers. These functions check the
value's actual type before casting.
"""

from pyspark.sql import Column
from pyspark.sql.functions import is_variant_null, schema_of_variant, to_json, when

# JSON representations of all falsy values: null, zero, false and empty strings or containers.
_FALSY_JSON_VALUES = ("null", "0", "0.0", "-0.0", "false", '""', "[]", "{}")


def is_present(value: Column) -> Column:
    """Check whether a field is present and is not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_number(value: Column) -> Column:
    """Check whether a value is a JSON number. Never returns null."""
    return value.isNotNull() & schema_of_variant(value).rlike(
        "^(?:BIGINT|DECIMAL|DOUBLE)"
    )


def is_truthy(value: Column) -> Column:
    """Check whether a value is present and not null, zero, false or empty. Never returns null."""
    return value.isNotNull() & ~to_json(value).isin(*_FALSY_JSON_VALUES)


def json_number(value: Column, as_type: str = "double") -> Column:
    """Cast a JSON number to ``as_type``, or return null. Integer types truncate toward zero."""
    return when(is_number(value), value.try_cast(as_type))


def json_whole_number(value: Column) -> Column:
    """Cast an integral JSON number (5 or 5.0, not 4.5) to bigint, or return null."""
    truncated = value.try_cast("bigint")
    return when(schema_of_variant(value) == "BIGINT", truncated).when(
        json_number(value) == truncated, truncated
    )


def json_string_or_null(value: Column) -> Column:
    """Return the value of a JSON string, or null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))
