"""Strict number parsing and arithmetic that yields null or 0 rather than failing a job."""

from functools import reduce
from math import inf

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    nullif,
    substring,
    try_add,
    try_divide,
    when,
)

from fenceline.schemas import LogSource


def parse_number(text: Column, sql_type: str) -> Column:
    """Parse `text` as an int, bigint or finite decimal double. Return null for invalid or whitespace-padded input."""
    # A plain cast also accepts whitespace, literals such as NaN and type suffixes. Checking the first and last
    # characters rejects those much more cheaply than a regex; ':' is the character after '9'.
    has_numeric_ends = text.between("+", ":") & lit("0123456789.").contains(
        substring(text, -1, 1)
    )
    if sql_type != "double":
        return when(has_numeric_ends, text).try_cast(sql_type)
    is_hex = text.contains("x") | text.contains("X")
    parsed = when(has_numeric_ends & ~is_hex, text).try_cast(sql_type)
    return nullif(nullif(parsed, lit(inf)), lit(-inf))


def record_bytes(source: LogSource) -> Column:
    """Return the total bytes transferred for a log record, or null if any of its byte fields is null."""
    return reduce(try_add, map(col, source.byte_fields))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning 0 if the denominator is zero or either operand is null."""
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
