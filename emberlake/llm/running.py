"""Running values over an array, as Spark expressions.

``aggregate`` returns only its last state, and an array that keeps all states
is copied for each one added.  Here, a first pass keeps only the state before each
short block, and a second pass gathers the states within each block.  So an array of n items costs
about n ** (4 / 3) copied states, not n ** 2.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` reads it."""
    return F.transform(F.array(value), body)[0]


def running(items: Column, first: Column, step: Callable[[Column, Column], Column]) -> Column:
    """The state after each item: ``step`` of the state before it (at first ``first``) and the item."""

    def after(block: Column, before: Column) -> Column:
        return F.aggregate(block, before, step)

    def extended(states: Column, state_after: Callable[[Column], Column]) -> Column:
        return F.concat(states, F.array(state_after(F.element_at(states, -1))))

    def within(block: Column, before: Column) -> Column:
        states = F.aggregate(block, F.array(before), lambda done, item: extended(done, lambda last: step(last, item)))
        return F.slice(states, F.lit(2), F.size(block))

    def of_blocks(blocks: Column) -> Column:
        befores = F.aggregate(blocks, F.array(first), lambda done, block: extended(done, lambda last: after(block, last)))
        return F.flatten(F.zip_with(blocks, F.slice(befores, F.lit(1), F.size(blocks)), within))

    def cut(every: Column) -> Column:
        n = F.greatest(F.size(every), F.lit(1))
        size = F.ceil(F.cbrt(n)).cast("int")
        return F.transform(F.sequence(F.lit(1), n, size), lambda at: F.slice(every, at, size))

    return bound(bound(items, cut), of_blocks)
