"""String helpers for key normalization, list formatting and substring search."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    lit,
    md5,
    regexp_replace,
    substr,
    translate,
    upper,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_TO_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def remove_whitespace(text: Column) -> Column:
    """Remove all Unicode whitespace characters."""
    return regexp_replace(text, f"{_WHITESPACE_PATTERN}+", "")


def strip_byte_order_mark(text: Column) -> Column:
    """Strip the leading byte order mark (BOM) that spreadsheet applications add."""
    return when(text.startswith(BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


def is_blank(text: Column) -> Column:
    """Check whether text is null, empty or only Unicode whitespace."""
    return text.isNull() | text.rlike(rf"\A{_WHITESPACE_PATTERN}*+\z")


def normalize_key(text: Column) -> Column:
    """Uppercase a key and remove all whitespace: ' a bc ' becomes 'ABC'."""
    return remove_whitespace(upper(text))


def trim_key(text: Column) -> Column:
    """Uppercase a key and trim surrounding whitespace: ' a bc ' becomes 'A BC'."""
    return regexp_replace(
        upper(text), rf"\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z", ""
    )


def surrogate_key(natural_key: Column) -> Column:
    """Return the natural key's MD5 hex digest, which any table can derive without a join."""
    return md5(natural_key.cast("string"))


def list_text(items: Column) -> Column:
    """Join the non-null array elements with ', ', preserving their order."""
    return array_join(items, ", ")


def contains_word(text: Column, word: str) -> Column:
    """Check whether text contains ``word`` as a literal substring, ignoring ASCII case only."""
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return lowercased.contains(word.translate(_TO_ASCII_LOWER))
