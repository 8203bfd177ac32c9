"""Column expressions for the operators that run without Python on the executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    greatest,
    lit,
    sequence,
    size,
    split,
    transform,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once.

    An expression that is merely named inside a lambda is computed again for every element.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def text_or_empty() -> Column:
    """The column ``text``, with null as the empty text."""
    return coalesce("text", lit(""))


def split_on(text: Column | str, separator: str = r"\s+") -> Column:
    """The non-empty pieces between separators. Java's ``\\s`` is the six ASCII blanks."""
    return array_remove(split(text, separator), "")


def windows(
    items: Column, width: int, each: Callable[[Column, Column], Column]
) -> Column:
    """``each(window, start)`` for every run of ``width`` items; the first starts at 1."""

    def slide(bound: Column) -> Column:
        count = greatest(size(bound) - width + 1, lit(0))
        starts = F.slice(sequence(lit(1), count + 1), 1, count)
        return transform(
            starts, lambda start: each(F.slice(bound, start, width), start)
        )

    return let(items, slide)
