"""Column expressions for multi-source tables, where the `source` column identifies each row's log source."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, split, when

from fenceline.schemas import SOURCES, LogSource


def lookup_by_source(values: Mapping[LogSource, Column]) -> Column:
    """Select the expression in `values` that matches the row's source."""
    return coalesce(
        *(when(col("source") == source.name, value) for source, value in values.items())
    )


def expected_fields() -> Column:
    """Return the field names for the row's source, in schema order."""
    return lookup_by_source(
        {source: split(lit(",".join(source.fields)), ",") for source in SOURCES}
    )
