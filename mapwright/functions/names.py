"""Decorator that lets expression builders accept column names, like Spark's built-in functions."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark.sql import Column
from pyspark.sql.functions import col

Built = TypeVar("Built")


def takes_name(build: Callable[..., Built]) -> Callable[..., Built]:
    """Accept a column name as the first argument and cache the expression built for that name.

    Building a large expression takes thousands of JVM calls. Caching pays that cost only once when
    a job reuses the expression across layers, or a streaming query across micro-batches.
    """

    @lru_cache(maxsize=64)
    def build_cached(name: str, *args: object) -> Built:
        return build(col(name), *args)

    @wraps(build)
    def wrapper(column: Column | str, *args: object, **kwargs: object) -> Built:
        if not isinstance(column, str):
            return build(column, *args, **kwargs)
        if kwargs or any(isinstance(arg, Column) for arg in args):
            return build(col(column), *args, **kwargs)
        return build_cached(column, *args)

    return wrapper
