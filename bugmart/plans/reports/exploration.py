"""Drill-down, slice and crosstab reports that vary the measures' groupings, filters and roles.

Subtotals are exact distinct counts, so a bug in two child groups counts once in their parent.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from bugmart.model import measures as m
from bugmart.model.attributes import FIXED, HIERARCHIES, OPEN_STATES, RESOLVED
from bugmart.model.measure import distinct_count
from bugmart.model.slices import count_slices, build_slice_summaries
from bugmart.model.summarize import TOTAL, cube, rollup, summarize
from bugmart.operators.os_spellings import (
    MAPPING_TABLE,
    SPELLING_COLUMNS,
    apply_spelling_mapping,
    build_spelling_mapping,
)
from bugmart.schema import OS, VERSION
from bugmart.sources.revisions import publish, read_published
from bugmart.sources.tables import read_star
from bugmart.storage import materialize, scratch

_SEVERE = {"severity_name": ["major", "crash", "block"]}
_OPEN = {"status_name": OPEN_STATES}
_RECENT = {"submit_year": [2023, 2024, 2025]}
DEFAULT_SLICES = {
    "all": {},
    "severe": _SEVERE,
    "open": _OPEN,
    "recent": _RECENT,
    "combined": _SEVERE | _OPEN | _RECENT,
}
_SUMMARY_TABLE = "slice_summaries"


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bug counts by submission day, month and year, with a grand total."""
    calendar_levels = HIERARCHIES["calendar"]
    return summarize(
        read_star(spark, data_dir),
        {
            "history_rows": m.HISTORY_ROWS,
            "all_bugs": m.ALL_BUGS,
            "current_bugs": m.CURRENT_BUGS,
            "resolved_bugs": m.RESOLVED_BUGS,
        },
        by=calendar_levels,
        subtotals=rollup(calendar_levels),
        depth="depth",
    )


def os_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up bug counts and reproducibility by OS version, OS and platform, with a grand total."""
    os_levels = HIERARCHIES["os"]
    return summarize(
        read_star(spark, data_dir),
        {
            "history_rows": m.HISTORY_ROWS,
            "all_bugs": m.ALL_BUGS,
            "current_bugs": m.CURRENT_BUGS,
            "always_reproducible": m.ALWAYS_REPRODUCIBLE,
            "always_ratio": m.ALWAYS_REPRODUCIBLE_RATIO,
        },
        by=os_levels,
        subtotals=rollup(os_levels),
        depth="depth",
    )


def usual_os_rollup(
    spark: SparkSession, data_dir: str, mapping_dir: str | None = None
) -> DataFrame:
    """Roll up bug counts by OS family and canonical name and version, merging spelling variants.

    Uses the mapping that ``normalize_os_spellings`` wrote to ``mapping_dir``. If no directory is
    given, the mapping is built the same way from the spellings referenced by the facts.
    """
    star = read_star(spark, data_dir)
    os_levels = ("os_family", *SPELLING_COLUMNS)
    if mapping_dir:
        mapping_df = read_published(spark, MAPPING_TABLE, mapping_dir)
    else:
        mapping_df = build_spelling_mapping(
            star.spell_out(star.facts, *SPELLING_COLUMNS)
            .select(*SPELLING_COLUMNS)
            .dropna()
        )
    normalized_star = star.with_members(
        OS, materialize(apply_spelling_mapping(star.dimension(OS), mapping_df))
    )
    measures = {
        "all_bugs": m.ALL_BUGS,
        "current_bugs": m.CURRENT_BUGS,
        "open_bugs": m.OPEN_BUGS,
    }
    return summarize(
        normalized_star,
        measures,
        by=os_levels,
        subtotals=rollup(os_levels),
        depth="depth",
    )


def slice_and_dice_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a cube of the main measures over project, category, severity and priority.

    A null name means all members of that dimension, so reports can select any slice with a filter.
    """
    cube_columns = ("project_name", "category_name", "severity_name", "priority_name")
    cube_df = summarize(
        read_star(spark, data_dir).current(),
        {
            "current_bugs": m.CURRENT_BUGS,
            "open_bugs": m.OPEN_BUGS,
            "reporters": m.REPORTERS,
            "avg_resolution_days": m.AVG_RESOLUTION_DAYS,
        },
        by=cube_columns,
        subtotals=cube(cube_columns),
    )
    return publish(cube_df.where("current_bugs IS NOT NULL"), "bug_cube", output_dir)


def exact_slice_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    slices: Mapping[str, Mapping[str, Any]] = DEFAULT_SLICES,
    refresh: bool = True,
) -> DataFrame:
    """Compute exact row, bug and reporter counts for multi-value filters from a summary table.

    A slice can filter on project, severity, status and ``submit_year``. With ``refresh``, the
    summaries are written first. Otherwise those in ``output_dir`` are reused and no facts are read.
    """
    if refresh:
        with scratch(spark) as materializer:
            summaries_df = build_slice_summaries(
                read_star(spark, data_dir), keep=materializer
            )
            published_df = publish(summaries_df, _SUMMARY_TABLE, output_dir)
    else:
        published_df = read_published(spark, _SUMMARY_TABLE, output_dir)
    return count_slices(published_df, slices, by=["project_name"], subtotals=TOTAL)


def filter_override(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group measures by resolution, letting a measure's own resolution filter override the row's.

    ``resolved_bugs`` and ``open_bugs`` therefore repeat the project's totals on each of its rows,
    while ``resolved_here`` applies both filters.
    """
    return summarize(
        read_star(spark, data_dir),
        {
            "current_bugs": m.CURRENT_BUGS,
            "resolved_bugs": m.RESOLVED_BUGS,
            "open_bugs": m.OPEN_BUGS,
            "resolved_here": m.CURRENT_BUGS.within(resolution_name=RESOLVED),
            "correction_rate": m.CORRECTION_RATE,
        },
        by=["project_name", "resolution_name"],
    )


def status_resolution_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bugs by visibility, status and resolution, with each resolution's share of a status."""
    return summarize(
        read_star(spark, data_dir).current(),
        {
            "current_bugs": m.CURRENT_BUGS,
            "share_of_status": m.CURRENT_BUGS
            / m.CURRENT_BUGS.ignoring("resolution_name"),
        },
        by=["view_status_name", "status_name", "resolution_name"],
    )


def os_family_share(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Group the free-text operating system names into families and compare their shares of bugs."""
    return summarize(
        read_star(spark, data_dir).submitted_in(year).current(),
        {
            "current_bugs": m.CURRENT_BUGS,
            "share": m.CURRENT_BUGS / m.CURRENT_BUGS.ignoring("os_family"),
            "os_names": distinct_count("os_name"),
        },
        by=["os_family"],
    )


def version_fix_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the bugs fixed in each version with those reported against it, over all history."""
    star = read_star(spark, data_dir)
    measures = {
        "reported_bugs": m.CREATED_TREND,
        "fixed_in_bugs": m.FIXED_IN_VERSION,
        "fix_ratio": m.VERSION_FIX_RATIO,
    }
    return (
        summarize(star, measures, by=["version_id"])
        .join(star.dimension(VERSION), "version_id", "left")
        .select("version_id", "version_name", *measures)
    )


def fix_version_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fixed bugs by affected version and fix version to show what an upgrade fixes."""
    return summarize(
        read_star(spark, data_dir).current(),
        {
            "fixed_bugs": m.FIXED_BUGS,
            "share_of_fixes": m.FIXED_BUGS
            / m.FIXED_BUGS.ignoring("version_fixed_name"),
            "avg_resolution_days": m.AVG_RESOLUTION_DAYS,
        },
        by=["product_version_name", "version_fixed_name"],
        where={"resolution_name": FIXED},
        keep_filters=True,
    )
