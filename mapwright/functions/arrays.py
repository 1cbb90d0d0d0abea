"""Helper expressions for array columns."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    lit,
    sequence,
    transform,
    try_element_at,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark does no subexpression elimination inside lambdas, so an expensive expression referenced
    in one would otherwise be recomputed for every element. Aggregating an empty array passes the
    initial value directly to the finish function, which is by far the cheapest way to bind it.
    """
    return aggregate(expr("array()"), value, lambda acc, _: acc, lambda acc: body(acc))


def let_all(values: Sequence[Column], body: Callable[..., Column]) -> Column:
    """Bind multiple values with ``let`` and pass them to ``body`` as separate arguments."""
    if not values:
        return body()
    return let(values[0], lambda bound: let_all(values[1:], partial(body, bound)))


def is_any(value: Column, options: Iterable[object]) -> Column:
    """Emulate ``Column.isin`` with equality checks, which are several times faster in a lambda."""
    return reduce(or_, (value == option for option in options))


def first(values: Column) -> Column:
    """Return the first element, or null if the array is empty."""
    return get(values, 0)


def last(values: Column) -> Column:
    """Return the last element, or null if the array is empty."""
    return try_element_at(values, lit(-1))


def rest(values: Column) -> Column:
    """Return all elements except the first."""
    return F.slice(values, 2, F.size(values))


def map_adjacent_pairs(
    values: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each pair of adjacent elements."""
    return let(
        values,
        lambda items: transform(
            rest(items), lambda item, index: func(items[index], item)
        ),
    )


def drop_consecutive_duplicates(values: Column) -> Column:
    """Drop every element that equals the previous element."""
    return let(
        values,
        lambda items: F.filter(
            items, lambda item, index: ~item.eqNullSafe(get(items, index - 1))
        ),
    )


def chunks(values: Column, size: int) -> Column:
    """Split an array into consecutive chunks of at most ``size`` elements."""

    def split(items: Column) -> Column:
        starts = sequence(lit(1), greatest(F.size(items), lit(1)), lit(size))
        slices = transform(starts, lambda start: F.slice(items, start, size))
        return F.filter(slices, lambda chunk: F.size(chunk) > 0)

    return let(values, split)


def count_at_most(sorted_values: Column, value: Column, max_length: int) -> Column:
    """Count the elements less than or equal to ``value`` using binary search.

    The array must be sorted ascending and have at most ``max_length`` elements. Returns 0 if
    ``value`` is null.
    """
    steps = [2**power for power in reversed(range(max(max_length, 1).bit_length()))]
    return aggregate(
        lit(steps),
        lit(0),
        lambda count, step: when(
            get(sorted_values, count + step - 1) <= value, count + step
        ).otherwise(count),
    )


def nested_literal(value: object, data_type: str) -> Column:
    """Build a literal from nested lists and dicts, avoiding ``lit``'s JVM call per element."""
    return from_json(lit(json.dumps(value)), data_type)


def flat_map(values: Column, func: Callable[..., Column]) -> Column:
    """Apply ``func`` to each element and concatenate the resulting arrays."""
    return flatten(transform(values, func))


def total(values: Column, func: Callable[[Column], Column] = lambda x: x) -> Column:
    """Return the sum of ``func`` over the elements, or 0 for an empty array."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + func(x))


def min_of(values: Column, func: Callable[[Column], Column]) -> Column:
    """Return the minimum of ``func`` over the elements."""
    return array_min(transform(values, func))


def max_of(values: Column, func: Callable[[Column], Column]) -> Column:
    """Return the maximum of ``func`` over the elements."""
    return array_max(transform(values, func))
