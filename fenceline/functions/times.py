"""Parse and format log timestamps. They are timezone-naive, so nothing here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    octet_length,
    regexp_replace,
    replace,
    substring,
    when,
)

MINUTE = 60
HOUR = 3600
DAY = 86400

# Accepted formats: year-first with a whitespace or T separator, and day-first with slashes.
_YEAR = r"(?!0000)\d{4}"
_YEAR_FIRST = rf"({_YEAR})-(\d\d?)-(\d\d?)(?:[Tt]|\s+)"
_DAY_FIRST = rf"(\d\d?)/(\d\d?)/({_YEAR})\s+"
_TIME = rf"\A(?:{_YEAR_FIRST}|{_DAY_FIRST})(\d\d?:\d\d?:\d\d?)\z"
_DATE = rf"\A{_YEAR}-\d\d-\d\d\z"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_time(text: Column) -> Column:
    """Parse `text` as a `timestamp_ntz`, returning null if it is invalid."""
    return coalesce(_parse_standard_timestamp(text), _parse_timestamp_with_regex(text))


def normalize_timestamp(text: Column) -> Column:
    """Reformat valid timestamps as YYYY-MM-DDThh:mm:ss, leaving invalid values unchanged."""
    reformatted = coalesce(
        format_iso_timestamp(_parse_timestamp_with_regex(text)), text
    )
    return when(
        _parse_standard_timestamp(text).isNotNull(), _use_iso_separator(text)
    ).otherwise(reformatted)


def parse_date(text: Column) -> Column:
    """Parse `text` as a YYYY-MM-DD date, returning null if it is invalid."""
    return when(text.rlike(_DATE), text).try_cast("date")


def format_iso_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as YYYY-MM-DDThh:mm:ss.

    Avoids `date_format`, which shifts timestamps that fall in a DST gap of the session time zone.
    """
    return _use_iso_separator(timestamp.cast("string"))


def extract_date_string(timestamp: Column | str) -> Column:
    """Return the date prefix of a normalized timestamp. Invalid values are also truncated, so they still count."""
    return substring(timestamp, 1, len("YYYY-MM-DD"))


def extract_hour_string(timestamp: Column | str) -> Column:
    """Truncate a normalized timestamp to YYYY-MM-DDThh, handling invalid values like `extract_date_string`."""
    return substring(timestamp, 1, len("YYYY-MM-DDThh"))


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timestamp to epoch seconds. Assumes no fractional seconds, which holds for all log timestamps."""
    return (timestamp - expr(_EPOCH)).cast("bigint")


def floor_to_epoch_seconds(timestamp: Column) -> Column:
    """Round a timestamp down to epoch seconds. Slower than `to_epoch_seconds`, but handles fractional seconds."""
    return floor((timestamp - expr(_EPOCH)).cast("decimal(18, 6)")).cast("bigint")


def format_epoch_seconds(epoch_seconds: Column) -> Column:
    """Format epoch seconds as YYYY-MM-DDThh:mm:ss."""
    return format_iso_timestamp(expr(_EPOCH) + epoch_seconds.cast("interval second"))


def format_epoch_hours(epoch_hours: Column) -> Column:
    """Format hours since the epoch as YYYY-MM-DDThh."""
    return extract_hour_string(format_epoch_seconds(epoch_hours * HOUR))


def to_time_bucket(epoch_seconds: Column, bucket_seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing `epoch_seconds` (negative before 1970)."""
    return floor(epoch_seconds / bucket_seconds)


def epoch_seconds_to_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a date."""
    return date_from_unix_date(to_time_bucket(epoch_seconds, DAY).cast("int"))


def _parse_standard_timestamp(text: Column) -> Column:
    """Parse the common zero-padded, year-first format. This fast path avoids a regex."""
    is_iso = (
        (octet_length(text) == len("YYYY-MM-DD hh:mm:ss"))
        & (substring(text, 5, 1) == "-")
        & (text >= "0001")
    )
    # Appending ".0" makes the cast reject values with a time zone, fractional seconds or missing seconds.
    return when(is_iso, concat(text, lit(".0"))).try_cast("timestamp_ntz")


def _parse_timestamp_with_regex(text: Column) -> Column:
    # Each date part has one capture group per format; the group for the unmatched format is empty.
    year_first = regexp_replace(text, _TIME, "$1$6-$2$5-$3$4 $7")
    return when(text.rlike(_TIME), year_first).try_cast("timestamp_ntz")


def _use_iso_separator(text: Column) -> Column:
    return replace(text, lit(" "), lit("T"))
