"""Parse CSV content stored in a string column.

Spark's CSV reader maps columns by position and does not report a record's field count, but
each input file has its own header and may contain ragged rows.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    concat,
    lit,
    nullif,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    reverse,
    size,
    split,
    substr,
    transform,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long values.
_QUOTED = r'"(?:[^"]++|"")*+"'
# A quote opens a quoted field only at the start of the field; elsewhere it is a literal character.
_RECORD = rf'(?:[^"\r\n]++|(?<![^,\r\n]){_QUOTED}|")++'
_VALUE_AFTER_COMMA = rf",((?:{_QUOTED})?+[^,]*+)"
_ENCLOSED = r'(?s)\A"(.*)"\z'


def split_records(content: Column) -> Column:
    """Split file content into an array of records, header first. Empty lines are skipped."""
    return regexp_extract_all(_strip_bom(content), lit(_RECORD), 0)


def parse_header(content: Column) -> Column:
    """Return the fields of the first record, or null if the file has no records."""
    return split_values(regexp_substr(_strip_bom(content), lit(_RECORD)))


def split_values(record: Column) -> Column:
    """Split a record into an array of unquoted field values."""
    quoted_values = regexp_extract_all(
        concat(lit(","), record), lit(_VALUE_AFTER_COMMA), 1
    )
    return when(record.contains('"'), transform(quoted_values, _unquote)).otherwise(
        split(record, ",")
    )


def find_last_index(header: Column, name: Column) -> Column:
    """Return the zero-based index of the last occurrence of `name` in `header`, or null if it is missing."""
    return (size(header) - nullif(array_position(reverse(header), name), lit(0))).cast(
        "int"
    )


def _strip_bom(content: Column) -> Column:
    return when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))).otherwise(
        content
    )


def _unquote(value: Column) -> Column:
    unquoted = replace(regexp_replace(value, _ENCLOSED, "$1"), lit('""'), lit('"'))
    return when(value.startswith('"'), unquoted).otherwise(value)
