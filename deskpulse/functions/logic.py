"""Helpers for combining predicates and binding values within an expression."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``func``.

    Otherwise Spark would re-evaluate it for each element of any array that ``func`` iterates over.
    """
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)
