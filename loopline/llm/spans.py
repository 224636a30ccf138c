"""Built-in expressions over long arrays of text positions.

Appending to an array copies it. Running totals are therefore made in blocks of
about the square root of the array's length, so that texts with very many hits
stay affordable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def blocks(items: Column) -> Column:
    """The array cut into arrays of about the square root of its length; none if it is empty."""

    def cut(items: Column) -> Column:
        size = F.ceil(F.sqrt(F.size(items))).cast("int")
        starts = F.filter(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.greatest(size, F.lit(1))), lambda at: at <= F.size(items))
        return F.transform(starts, lambda at: F.slice(items, at, size))

    return bound(items, cut)


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number of an int array combined with all before it; 0 must leave a number as it is."""

    def add(done: Column, x: Column) -> Column:
        return F.concat(done, F.array(combine(F.coalesce(F.try_element_at(done, F.lit(-1)), F.lit(0)), x)))

    def within(block: Column) -> Column:
        return F.aggregate(block, F.array().cast("array<int>"), add)

    def across(parts: Column) -> Column:
        earlier = F.concat(F.array(F.lit(0)), within(F.transform(parts, lambda part: F.element_at(part, -1))))
        return bound(earlier, lambda before: F.flatten(F.transform(parts, lambda part, i: F.transform(part, lambda x: combine(before[i], x)))))

    return bound(F.transform(blocks(numbers), within), across)
