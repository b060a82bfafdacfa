"""Small helpers for composing columns."""

import operator
from collections.abc import Callable, Hashable, Iterable, Mapping
from functools import cache, reduce, wraps

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def null_to_empty(text: ColumnOrName) -> Column:
    return F.coalesce(text, F.lit(""))


def map_lookup(key: ColumnOrName, mapping: Mapping[object, object]) -> Column:
    """Look up ``key`` in a small literal map, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry)), key
    )


def built_once[T](build: Callable[..., T]) -> Callable[..., T]:
    """Memoize a column builder per SparkContext, since columns live in the JVM and each subexpression costs a call."""
    cached_build = cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> T:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper
