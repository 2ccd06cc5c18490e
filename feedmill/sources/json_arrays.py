"""Lenient decoding of documents that each contain a single JSON array."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    json_array_length,
    lit,
    regexp_replace,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

from feedmill.functions.tagged_json import cast_tagged_value, parse_tagged_elements
from feedmill.operators.columns import build_struct, with_columns_computed_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "irregular",
}

# Matches the end of a field name followed by a number. A quote after a word character can only
# close a string, so this never matches inside a string literal.
_NUMERIC_FIELD_PATTERN = (
    r'("(?<=\w")\s*+:\s*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)'
)


def quote_numeric_fields(body: Column) -> Column:
    """Quote a document's numeric fields so that 1.50 decodes as '1.50' rather than '1.5'."""
    return regexp_replace(body, _NUMERIC_FIELD_PATTERN, '$1"$2"')


def decode_arrays(
    documents_df: DataFrame, body: Column | str, element_type: str
) -> DataFrame:
    """Parse ``body`` into an ``items`` array of ``element_type`` and add ``body_status``.

    The status is 'ok' or the reason ``items`` is null: 'missing', 'malformed' or 'not_array'.
    Malformed bodies yield no partial results. An element or field that doesn't match the schema
    becomes null without affecting the others. Declare a field as ``variant`` if its type varies.
    """
    target_type = DataType.fromDDL(element_type)

    def cast_tagged_elements(elements: Column) -> Column:
        return transform(
            elements, lambda element: cast_tagged_value(element, target_type)
        )

    return _decode(
        documents_df, body, element_type, lambda items: items, cast_tagged_elements
    )


def decode_tuples(
    documents_df: DataFrame, body: Column | str, **element_types: str
) -> DataFrame:
    """Decode arrays like ``decode_arrays``, with a name and type for each leading element.

    ``items`` is a struct of those elements. Missing or mismatched elements become null.
    """
    indexed_fields = list(enumerate(element_types.items()))

    def cast_variants(items: Column) -> Column:
        return build_struct(
            **{
                name: try_variant_get(get(items, i), "$", ddl)
                for i, (name, ddl) in indexed_fields
            }
        )

    def cast_tagged_elements(elements: Column) -> Column:
        typed_fields = {
            name: cast_tagged_value(get(elements, i), DataType.fromDDL(ddl))
            for i, (name, ddl) in indexed_fields
        }
        return build_struct(**typed_fields)

    return _decode(documents_df, body, "variant", cast_variants, cast_tagged_elements)


def _decode(
    documents_df: DataFrame,
    body: Column | str,
    element_type: str,
    convert_typed: Callable[[Column], Column],
    convert_tagged: Callable[[Column], Column],
) -> DataFrame:
    """Parse each body with the typed parser, falling back to parsing value by value.

    The typed parser is faster, but rejects the whole array on a single mismatched element,
    oversized variant or, depending on session config, duplicate key. Only those bodies are
    reparsed.
    """
    json_text = col("_body")
    # Spark ignores content after the first JSON value. Trailing content could be valid inside an
    # enclosing object or an enclosing array, but never both, so wrap the body both ways.
    wrapped_json = concat(lit('{"items":'), json_text, lit(',"closed":true}'))
    is_single_value = json_array_length(concat(lit("["), json_text, lit("]"))) == 1

    def parse_wrapped(fields_ddl: str) -> Column:
        return from_json(
            wrapped_json,
            f"{fields_ddl} closed boolean, irregular string",
            _STRICT_JSON_OPTIONS,
        )

    typed, tagged = col("_typed"), col("_tagged")
    matches_schema = (
        typed["items"].isNotNull()
        & typed["closed"].isNotNull()
        & typed["irregular"].isNull()
    )
    status = (
        when(json_text.isNull(), "missing")
        .when(matches_schema, "ok")
        .when(typed.isNull() | parse_wrapped("")["closed"].isNull(), "malformed")
        .when(json_text.rlike(r"\A\s*+\["), "ok")
        .otherwise("not_array")
    )
    needs_fallback = ~matches_schema & (col("body_status") == "ok")
    items = when(matches_schema, convert_typed(typed["items"])).when(
        needs_fallback, convert_tagged(tagged)
    )

    df = with_columns_computed_once(
        documents_df, _body=col(body) if isinstance(body, str) else body
    )
    df = with_columns_computed_once(
        df, _typed=when(is_single_value, parse_wrapped(f"items array<{element_type}>,"))
    )
    df = with_columns_computed_once(df, body_status=status)
    df = with_columns_computed_once(
        df, _tagged=when(needs_fallback, parse_tagged_elements(json_text))
    )
    return with_columns_computed_once(df, items=items).drop(
        "_body", "_typed", "_tagged"
    )
