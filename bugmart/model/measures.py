"""Built-in measures. ``BY_NAME`` registers each one under its lowercase name."""

from __future__ import annotations

from bugmart.model.attributes import CLOSED, FIXED, RESOLVED
from bugmart.model.measure import (
    Measure,
    average,
    distinct_count,
    other_than,
    row_count,
)
from bugmart.schema import UNKNOWN_KEY

# Volume.
ALL_BUGS = distinct_count("bug_id")
HISTORY_ROWS = row_count().or_zero()
CURRENT_BUGS = ALL_BUGS.where(is_current=True)
CREATED_BUGS = CURRENT_BUGS.using(calendar="submitted")
ASSIGNED_BUGS = CURRENT_BUGS.where(is_assigned=True)
REPORTERS = (
    distinct_count("reporter_id").within(reporter_id=other_than(UNKNOWN_KEY)).or_zero()
)

# Outcome. Based on the resolution only, so a closed duplicate still counts as open.
OPEN_BUGS = CURRENT_BUGS.where(resolution_name=other_than(*RESOLVED))
RESOLVED_BUGS = CURRENT_BUGS.where(resolution_name=RESOLVED)
FIXED_BUGS = CURRENT_BUGS.where(resolution_name=FIXED)
REOPENED_BUGS = CURRENT_BUGS.where(resolution_name="reopened")
RESOLVED_BY_DEVELOPER = RESOLVED_BUGS.where(is_assigned=True)
CORRECTION_RATE = RESOLVED_BUGS / CREATED_BUGS
AVG_RESOLUTION_DAYS = average("fix_days")

# Reproducibility. The numerator includes historical versions of a bug, so the ratio can exceed 1.
ALWAYS_REPRODUCIBLE = ALL_BUGS.where(reproducibility_name="always")
ALWAYS_REPRODUCIBLE_RATIO = ALWAYS_REPRODUCIBLE / CURRENT_BUGS

# Closure: a narrower definition of "done". Durations have no one-day minimum.
CLOSED_BUGS = CURRENT_BUGS.where(resolution_name=CLOSED)
UNCLOSED_BUGS = CURRENT_BUGS.where(resolution_name=other_than(*CLOSED))
OPEN_CLOSED_RATIO = UNCLOSED_BUGS / CLOSED_BUGS
AVG_CLOSURE_DAYS = average("age_days").within(is_current=True, resolution_name=CLOSED)

# Trends and versions, over the full history. To get fixes per version, group by `version_id`.
CREATED_TREND = ALL_BUGS.using(calendar="submitted")
RESOLVED_TREND = ALL_BUGS.where(resolution_name=CLOSED).using(calendar="updated")
FIXED_IN_VERSION = (
    ALL_BUGS.within(version_id=other_than(UNKNOWN_KEY))
    .ignoring("version_name")
    .using(version="version_fixed")
)
VERSION_FIX_RATIO = FIXED_IN_VERSION / CREATED_TREND
EVER_FIXED_BUGS = ALL_BUGS.where(resolution_name="fixed")
EVER_FIXED_BY_ASSIGNEE = EVER_FIXED_BUGS.using(user="assignee")
UNFIXED_BUGS = (ALL_BUGS - EVER_FIXED_BUGS).where(is_current=True)

# KPIs. Each bug counts once, even if corrupt history gives it multiple current rows.
KPI_TOTAL = row_count().per_bug().or_zero()
KPI_FIXED = KPI_TOTAL.within(is_fixed=True)
KPI_OPEN = KPI_TOTAL.within(is_open=True)
KPI_FIX_RATE = KPI_FIXED * 100 / KPI_TOTAL
KPI_RESOLUTION_DAYS = average("time_to_resolution_days").per_bug()
KPI_ASSIGNED_RATE = KPI_TOTAL.within(is_assigned=True) * 100 / KPI_TOTAL

BY_NAME: dict[str, Measure] = {
    name.lower(): value
    for name, value in dict(vars()).items()
    if isinstance(value, Measure)
}

# The main measures, keyed by the names used in published reports.
MAIN: dict[str, Measure] = {
    "current_bugs": CURRENT_BUGS,
    "history_rows": HISTORY_ROWS,
    "assigned_bugs": ASSIGNED_BUGS,
    "open_bugs": OPEN_BUGS,
    "resolved_bugs": RESOLVED_BUGS,
    "fixed_bugs": FIXED_BUGS,
    "resolved_assigned_bugs": RESOLVED_BY_DEVELOPER,
    "always_reproducible": ALWAYS_REPRODUCIBLE,
    "correction_rate": CORRECTION_RATE,
    "always_ratio": ALWAYS_REPRODUCIBLE_RATIO,
    "avg_resolution_days": AVG_RESOLUTION_DAYS,
}
# Variant for reporting tools, which show every count as blank when a total has no facts.
PUBLISHED: dict[str, Measure] = MAIN | {"history_rows": row_count()}
