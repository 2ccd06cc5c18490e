"""Parse CSV content stored in a string column, one file per row."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    when,
)

from feedmill.functions.text import strip_byte_order_mark

# A field is an optional quoted part followed by anything up to a comma or line ending. Possessive
# quantifiers prevent backtracking, so a field of any length is matched in a single pass.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"


def split_csv_records(csv_text: Column) -> Column:
    """Split CSV text into raw records, skipping the header and empty lines."""
    records = regexp_extract_all(strip_byte_order_mark(csv_text), lit(_RECORD))
    return F.slice(array_remove(records, ""), 2, octet_length(csv_text))


def split_raw_fields(record: Column) -> Column:
    """Split a record into fields, preserving the original quoting."""
    return regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),"))


def field_value(field: Column) -> Column:
    """Unquote and unescape a field, returning null if it is empty."""
    unquoted = field.substr(lit(2), length(field) - 2)
    is_quoted = field.like('"%"')
    text = when(is_quoted, replace(unquoted, lit('""'), lit('"'))).otherwise(field)
    return when(~field.isin("", '""'), text)
