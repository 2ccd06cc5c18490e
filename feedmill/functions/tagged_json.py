"""Cast well-formed JSON to a declared schema, one value at a time.

Spark's parser can return any value as a string, regardless of size or duplicate keys, but strings
are then indistinguishable from numbers and objects. To preserve types, the document is tagged
first: every string gets a prefix, and every number is quoted, which also preserves its precision.
The first character of a parsed value then identifies its JSON type.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    from_json,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    reverse,
    struct,
    substr,
    to_variant_object,
    transform,
    transform_keys,
    transform_values,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRING_TAG = "'"
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_STRING_PATTERN = rf'"({_STRING_CONTENT_PATTERN})"'
_NEXT_NUMBER_PATTERN = rf'\G((?:"{_STRING_CONTENT_PATTERN}"|[^"\d-]++)*+)([\d.eE+-]++)'
_TAGGED_SCALAR_PATTERN = rf'"(?:{_STRING_TAG}({_STRING_CONTENT_PATTERN})(")|([^"]*+)")'


def parse_tagged_elements(json_array: Column) -> Column:
    """Parse a well-formed JSON array into tagged strings for ``cast_tagged_value``."""
    tagged_json = regexp_replace(json_array, _STRING_PATTERN, f'"{_STRING_TAG}$1"')
    return from_json(
        regexp_replace(tagged_json, _NEXT_NUMBER_PATTERN, '$1"$2"'), "array<string>"
    )


def cast_tagged_value(value: Column, target_type: DataType) -> Column:
    """Cast a tagged value to ``target_type``, returning null if it is incompatible.

    If an object has duplicate keys, the last value is used.
    """
    if isinstance(target_type, ArrayType):
        elements = from_json(when(value.startswith("["), value), "array<string>")
        return transform(
            elements,
            lambda element: cast_tagged_value(element, target_type.elementType),
        )
    if isinstance(target_type, StructType):
        string_schema = StructType(
            [
                StructField(_STRING_TAG + name, StringType())
                for name in target_type.names
            ]
        )

        def cast_fields(fields: Column) -> Column:
            typed_fields = [
                cast_tagged_value(fields[_STRING_TAG + f.name], f.dataType).alias(
                    f.name
                )
                for f in target_type
            ]
            return struct(*typed_fields)

        return when(
            value.startswith("{"),
            _evaluate_once(from_json(value, string_schema), cast_fields),
        )
    if isinstance(target_type, VariantType):
        return _tagged_to_variant(value)
    return _tagged_to_string(value).try_cast(target_type)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if it is referenced repeatedly."""
    return transform(array(value), func)[0]


def _tagged_to_string(value: Column) -> Column:
    untagged = regexp_replace(value, _TAGGED_SCALAR_PATTERN, "$2$1$2$3")
    return when(value.startswith(_STRING_TAG), substr(value, lit(2))).otherwise(
        untagged
    )


def _tagged_to_variant(value: Column) -> Column:
    """Convert a tagged scalar, array or object to a variant. Nested containers stay JSON text."""

    def to_scalar_variant(element: Column) -> Column:
        keep_as_string = element.rlike(rf"^[{_STRING_TAG}\[{{]")
        return when(
            keep_as_string, _tagged_to_string(element).cast("variant")
        ).otherwise(try_parse_json(element))

    def deduplicate_keys(entries: Column) -> Column:
        keys = entries["key"]
        return F.filter(
            entries, lambda entry, i: array_position(keys, entry["key"]) == i + 1
        )

    reversed_entries = reverse(map_entries(from_json(value, "map<string, string>")))
    fields = map_from_entries(_evaluate_once(reversed_entries, deduplicate_keys))
    fields_by_name = transform_keys(fields, lambda key, _: _tagged_to_string(key))
    variant_map = transform_values(
        fields_by_name, lambda _, element: to_scalar_variant(element)
    )
    variant_array = transform(from_json(value, "array<string>"), to_scalar_variant)
    return (
        when(value.startswith("{"), to_variant_object(variant_map))
        .when(value.startswith("["), to_variant_object(variant_array))
        .otherwise(to_scalar_variant(value))
    )
