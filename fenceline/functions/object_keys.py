"""Validate, route and build object keys (paths relative to the storage root)."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    forall,
    lit,
    octet_length,
    split,
    substr,
    transform,
    when,
)

from fenceline.schemas import SOURCES, LogSource

# Storage zone prefixes and the extension of ingested files.
LANDING = "landing/"
RAW = "raw/"
PROCESSED = "processed/"
CSV_SUFFIX = ".csv"

# Matches empty, `.` and `..` segments, which resolve to a different path, and NUL, which terminates a path.
_INVALID_PATH_PATTERN = r"(?:\A|/)\.{0,2}(?:/|\z)|\x00"
_MAX_NAME_BYTES = 255


def is_raw_file(key: Column) -> Column:
    """Check whether the key refers to a CSV file anywhere in the raw zone."""
    return key.startswith(RAW) & key.endswith(CSV_SUFFIX)


def is_plain_path(key: Column) -> Column:
    """Check whether the key is a normalized relative path that cannot escape the root."""
    return ~key.rlike(_INVALID_PATH_PATTERN)


def can_be_created(key: Column) -> Column:
    """Check whether the key is a normalized path whose segments fit the file name length limit."""
    return is_plain_path(key) & forall(
        split(key, "/"), lambda segment: octet_length(segment) <= _MAX_NAME_BYTES
    )


def get_parent_prefixes(key: Column) -> Column:
    """Return an array of the key's parent directory prefixes."""
    return transform(
        split(key, "/"),
        lambda _, depth: call_function("substring_index", key, lit("/"), depth),
    )


def matches_source(key: Column, source: LogSource) -> Column:
    """Check whether the key contains `/<source>/` or starts with `raw/<source>`."""
    return key.contains(f"/{source.name}/") | key.startswith(RAW + source.name)


def route(key: Column) -> Column:
    """Return the first source that matches a raw file's key, or null if there is none."""
    matches = (when(matches_source(key, source), source.name) for source in SOURCES)
    return when(is_raw_file(key), coalesce(*matches))


def infer_landing_source(key: Column) -> Column:
    """Return the source of a file named `landing/<source>_*.csv`, or null for any other key."""
    matches = (
        when(key.startswith(f"{LANDING}{source.name}_"), source.name)
        for source in SOURCES
    )
    return when(key.endswith(CSV_SUFFIX), coalesce(*matches))


def build_raw_key(landing_key: Column, source: Column) -> Column:
    """Build the raw-zone destination key for a landing file."""
    return concat(lit(RAW), source, lit("/"), _strip_zone_prefix(landing_key, LANDING))


def processed_key(raw_key: Column) -> Column:
    """Build the processed-zone key reported as a raw file's output."""
    return concat(lit(PROCESSED), _strip_zone_prefix(raw_key, RAW))


def _strip_zone_prefix(key: Column, zone: str) -> Column:
    return substr(key, lit(len(zone) + 1))
