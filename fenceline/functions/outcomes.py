"""Normalize device-specific actions and statuses to canonical outcomes."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, create_map, lit, try_element_at, upper

# Maps device-specific values to canonical outcomes.
SYNONYMS = {
    "ACCEPT": "ALLOW",
    "REJECT": "DENY",
    "DROP": "DENY",
    "AUTH_SUCCESS": "SUCCESS",
    "AUTH_FAIL": "FAIL",
}
# All recognized outcomes, and the subsets that count as denied or allowed.
KNOWN_OUTCOMES = (
    "ALLOW",
    "DENY",
    "RESET",
    "SUCCESS",
    "FAIL",
    "SESSION_START",
    "SESSION_END",
)
DENIED_OUTCOMES = ("DENY", "FAIL")
ALLOWED_OUTCOMES = ("ALLOW", "SUCCESS")


def replace_values(text: Column, mapping: Mapping[str, str]) -> Column:
    """Replace values using `mapping`, leaving unmapped values unchanged."""
    lookup = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return coalesce(try_element_at(lookup, text), text)


def normalize_outcome(text: Column) -> Column:
    """Uppercase an action or status and map it to its canonical outcome. Unknown values and whitespace are kept."""
    # A lookup miss evaluates `upper` a second time, so map the common values to themselves.
    return replace_values(
        upper(text),
        {value: value for value in (*ALLOWED_OUTCOMES, *DENIED_OUTCOMES)} | SYNONYMS,
    )
