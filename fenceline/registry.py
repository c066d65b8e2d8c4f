"""Registry of query functions, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from fenceline.models import queries as model_queries
from fenceline.plans import queries as batch_queries
from fenceline.quality import queries as quality_queries
from fenceline.reports import queries as report_queries
from fenceline.streaming import queries as streaming_queries
from fenceline.threats import queries as threat_queries

_MODULES = (
    batch_queries,
    report_queries,
    quality_queries,
    threat_queries,
    model_queries,
    streaming_queries,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
