"""Null-safe comparisons and history-array accessors."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def differs(a: Column, b: Column) -> Column:
    """True when ``a`` and ``b`` differ, treating NULL as equal to NULL."""
    return ~a.eqNullSafe(b)


def any_differs(pairs: Iterable[tuple[Column, Column]]) -> Column:
    return reduce(lambda x, y: x | y, (differs(a, b) for a, b in pairs))


def first_item(history: Column) -> Column:
    """First element of an array, NULL when the array is empty or NULL."""
    return F.try_element_at(history, F.lit(1))


def last_item(history: Column) -> Column:
    """Last element of an array, NULL when the array is empty or NULL."""
    return F.try_element_at(history, F.lit(-1))
