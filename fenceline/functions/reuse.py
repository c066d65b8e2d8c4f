"""Memoization of large column expressions, which take hundreds of JVM calls to build."""

from collections.abc import Callable, Hashable
from functools import cache, wraps
from typing import TypeVar

from pyspark import SparkContext

T = TypeVar("T")


def built_once(build: Callable[..., T]) -> Callable[..., T]:
    """Cache the columns returned by `build`, keyed by SparkContext and arguments."""

    @cache
    def build_cached(_context: SparkContext, *args: Hashable) -> T:
        return build(*args)

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return build_cached(SparkContext.getOrCreate(), *args)

    return wrapper
