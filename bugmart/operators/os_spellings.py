"""Canonicalization of free-text operating system names and versions.

Spellings that differ only in case and spaces share a normalized *form*. Names are also
fuzzy-matched at edit distance 1. Short names and digits distinguish real systems, so both forms
must have at least five code points, the same first code point and the same digits. Versions are
never fuzzy-matched.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    lower,
    regexp_replace,
    replace,
    struct,
)

from bugmart.operators.lookup import lookup
from bugmart.operators.pointers import find_roots
from bugmart.schema import UNKNOWN_MATCH
from bugmart.storage import Materializer, materialize

SPELLING_COLUMNS = ("os_name", "os_version")
MIN_FUZZY_MATCH_LENGTH = 5
MAPPING_TABLE = "os_spellings"


def build_spelling_mapping(
    df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Map each name and version pair to its ``staged_rows``, ``usual_name`` and ``usual_version``.

    Each normalized name points to the most frequent form within edit distance 1, including itself.
    The canonical name is the most frequent spelling of the form at the root of that chain. The
    canonical version is the most frequent spelling of the normalized version under that name. Ties
    are broken by ascending code-point order.
    """
    pairs_df = materializer(
        df.groupBy(*SPELLING_COLUMNS).agg(count("*").alias("staged_rows"))
    )
    normalized_df = pairs_df.withColumns(
        {
            "form": _normalize_text("os_name"),
            "version_form": _normalize_text("os_version"),
        }
    )
    forms_df = normalized_df.groupBy("form").agg(
        F.sum("staged_rows").alias("staged_rows")
    )
    roots_df = find_roots(
        materializer(_find_fuzzy_matches(forms_df)), materializer
    ).toDF("form", "last_form")
    names_df = materializer(
        _get_most_frequent(normalized_df, "os_name", per=["form"]).toDF(
            "form", "usual_name"
        )
    )
    corrected_df = lookup(normalized_df, roots_df, "form").withColumn(
        "form", coalesce("last_form", "form")
    )
    canonical_df = materializer(lookup(corrected_df, names_df, "form"))
    version_keys = ["usual_name", "version_form"]
    versions_df = materializer(
        _get_most_frequent(canonical_df, "os_version", per=version_keys).toDF(
            *version_keys, "usual_version"
        )
    )
    return lookup(canonical_df, versions_df, *version_keys).select(
        *SPELLING_COLUMNS, "staged_rows", "usual_name", "usual_version"
    )


def apply_spelling_mapping(df: DataFrame, mapping_df: DataFrame) -> DataFrame:
    """Replace OS names and versions with canonical spellings, leaving unmapped pairs unchanged."""
    col_map = {"os_name": "usual_name", "os_version": "usual_version"}
    joined_df = lookup(
        df, mapping_df.select(*SPELLING_COLUMNS, *col_map.values()), *SPELLING_COLUMNS
    )
    corrected_df = joined_df.withColumns(
        {old: coalesce(new, old) for old, new in col_map.items()}
    )
    return corrected_df.select(df.columns)


def _find_fuzzy_matches(forms_df: DataFrame) -> DataFrame:
    """Map each form to the most frequent form within edit distance 1, omitting self-matches.

    Each position after the first code point yields two blocking keys: one with that code point
    removed and one with a gap for an insertion. Forms in a block are all one edit apart, so only
    the top-ranked form is needed and no candidate pairs are generated. Block size is bounded by
    the size of the alphabet.
    """
    eligible_df = forms_df.where(
        f"length(form) >= {MIN_FUZZY_MATCH_LENGTH} AND form != '{UNKNOWN_MATCH}'"
    )
    exploded_df = (
        eligible_df.selectExpr("*", "explode(sequence(1, length(form))) AS kept")
        .selectExpr("*", "explode(array(0, 1)) AS left_out")
        .where("kept + left_out <= length(form)")
    )
    block_window = Window.partitionBy(
        regexp_replace("form", "[^0-9]", ""),
        expr("left(form, kept)"),
        expr("substring(form, kept + left_out + 1)"),
    )
    return (
        exploded_df.select(
            "form", F.min(_frequency_sort_key("form")).over(block_window).alias("best")
        )
        .groupBy("form")
        .agg(F.min("best")["form"].alias("commoner"))
        .where("commoner != form")
    )


def _get_most_frequent(
    pairs_df: DataFrame, column: str, per: Sequence[str]
) -> DataFrame:
    counts_df = pairs_df.groupBy(*per, column).agg(
        F.sum("staged_rows").alias("staged_rows")
    )
    return counts_df.groupBy(*per).agg(F.min(_frequency_sort_key(column))[column])


def _frequency_sort_key(column: str) -> Column:
    return struct((-col("staged_rows")).alias("rarity"), column)


def _normalize_text(column: str) -> Column:
    return replace(lower(column), lit(" "))
