"""Heuristic quality rules: a table of thresholds, compiled into one projection.

The metrics follow Rae et al., "Scaling Language Models" (2021), appendix A. There are no shuffles
or UDFs, so the cost is a single scan.
"""

from __future__ import annotations

import math
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    col,
    concat_ws,
    get,
    length,
    lit,
    lower,
    regexp_count,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from bugmart.llm.expressions import let, split_on, text_or_empty, windows

REPEAT_WINDOW = 8

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset(
    "a and are as at be by for from have in is it not of on that the this to was with "
    "au ce dans de des du en est et il la le les ne par pas pour que qui sur un une "
    "als auf das dem den der die ein eine für im ist mit nicht sich und von zu "
    "al con del el es las lo los no para por se su una y".split()
)


class Rule(NamedTuple):
    """Threshold rule that passes if ``count``, divided by ``per`` if given, is within the bounds.

    Both refer to fields of ``text_counts``. A ratio with a zero denominator evaluates to 0.
    """

    name: str
    count: str
    per: str | None = None
    least: float = 0
    most: float = math.inf

    def is_broken(self) -> Column:
        value = (
            zeroifnull(try_divide(self.count, self.per))
            if self.per
            else col(self.count)
        )
        return ~value.between(self.least, self.most)


BASE_RULES = (
    Rule("length", "n_words", least=20),
    Rule("repetition", "n_repeat_words", per="n_words", most=0.3),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", least=3, most=10),
    Rule("symbols", "n_symbols", per="n_words", most=0.1),
    Rule("capitals", "n_capitals", per="word_chars", most=0.4),
    Rule("stop_words", "n_stop_words", per="n_words", least=0.02),
    Rule("duplicate_lines", "n_dup_lines", per="n_lines", most=0.5),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", most=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``text_counts`` fields, ``failed_rules`` and ``kept`` flag.

    Rows are evaluated independently, so duplicate rows and null ids pass through. Null or empty
    text has counts of 0. Bounds are inclusive. Runs in O(n log n) time in the length of a text.
    """
    counts = text_counts(text_or_empty(), stop_words).alias("counts")
    rule_results = array(*(when(rule.is_broken(), rule.name) for rule in rules))
    failed_rules = array_compact(rule_results.cast("array<string>"))
    return (
        docs.select("doc_id", counts)
        .select("doc_id", "counts.*")
        .select(
            "*",
            failed_rules.alias("failed_rules"),
            (size(failed_rules) == 0).alias("kept"),
        )
    )


def text_counts(text: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    """Return a struct of all the metrics available to rules. Blank lines are not counted."""

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": size(
                F.filter(words, lambda w: lower(w).isin(sorted(stop_words)))
            ),
            "n_lines": size(lines),
            "n_bullet_lines": _count_matching_lines(lines, r"\A\s*[-*•‣◦]\s"),
            "n_ellipsis_lines": _count_matching_lines(lines, r"(?:\.\.\.|…)\s*\z"),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    return let(
        split_on(text),
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _count_matching_lines(lines: Column, pattern: str) -> Column:
    return size(F.filter(lines, lambda line: line.rlike(pattern)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a window that occurs more than once in the text.

    In most texts all window hashes are distinct, which short-circuits to 0. Only the remaining
    texts have their windows built as strings and sorted to make duplicates adjacent.
    """
    hashes = windows(words, REPEAT_WINDOW, lambda window, _: xxhash64(window))
    all_distinct = size(array_distinct(hashes)) > size(words) - REPEAT_WINDOW
    text_windows = windows(
        words,
        REPEAT_WINDOW,
        lambda window, start: struct(
            concat_ws(" ", window).alias("words"), start.alias("start")
        ),
    )
    covered_count = let(
        let(sort_array(text_windows), _repeated_window_starts), _count_covered_words
    )
    return when(all_distinct, 0).otherwise(covered_count)


def _repeated_window_starts(ordered: Column) -> Column:
    def is_duplicate(window: Column, index: Column) -> Column:
        prev_words, next_words = (
            get(ordered, index + offset)["words"] for offset in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    return sort_array(F.filter(ordered, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the windows at the sorted ``starts``, counting overlaps once."""
    increments = transform(
        starts,
        lambda start, index: F.least(
            get(starts, index + 1) - start, lit(REPEAT_WINDOW)
        ),
    )
    return aggregate(increments, lit(0), lambda acc, x: acc + x)
