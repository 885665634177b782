"""Helpers for quoting column names and combining predicates."""

import operator
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote `name` as a single identifier. Column names from source files may contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, F.lit(False))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would otherwise recompute it in each conditional branch."""
    return F.transform(F.array(value), func)[0]


def file_name(path: Column | str) -> Column:
    """Return the last segment of `path`."""
    return F.substring_index(path, "/", -1)
