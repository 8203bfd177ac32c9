"""Attributes available for grouping, filtering and aggregating facts.

An attribute is one of:

* a fact column, such as ``is_current`` or ``assignee_id``;
* a dimension column in a specific role, such as ``resolution_name`` or ``updated_cal_year``;
* a value derived from those, such as ``fix_days`` (see ``DERIVED_ATTRIBUTES``);
* a column of a shared (role-playing) dimension in its active role, such as ``cal_year`` (see
  ``SHARED_ATTRIBUTES``).
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import col, expr

from bugmart.functions.dates import UNKNOWN_DATE, date_from_key
from bugmart.functions.text import os_family, to_sql_literals
from bugmart.schema import (
    CALENDAR,
    ROLES,
    STATUS,
    UNKNOWN_KEY,
    USER,
    VERSION,
    Dimension,
    get_dimension_roles,
)

# Resolutions for the three definitions of "done", and the workflow states that count as open.
RESOLVED = (
    "fixed",
    "resolved",
    "won't fix",
    "unable to reproduce",
    "no change required",
)
FIXED = ("fixed", "resolved")
CLOSED = ("fixed", "closed", "resolved", "verified")
OPEN_STATES = ("new", "open")


class DerivedAttribute(NamedTuple):
    """A row-level derived column. ``needs`` lists the attributes it depends on."""

    needs: tuple[str, ...]
    column: Callable[[], Column]


def _derive_from_sql(expression: str, *dependencies: str) -> DerivedAttribute:
    return DerivedAttribute(dependencies, lambda: expr(expression))


DERIVED_ATTRIBUTES = {
    "started_on": DerivedAttribute((), lambda: date_from_key("start_date_id")),
    "submitted_on": DerivedAttribute((), lambda: date_from_key("date_submitted_id")),
    "updated_on": DerivedAttribute((), lambda: date_from_key("date_updated_id")),
    "submit_year": _derive_from_sql(
        f"coalesce(year(submitted_on), {UNKNOWN_DATE.year})", "submitted_on"
    ),
    "submit_month": _derive_from_sql(
        f"coalesce(month(submitted_on), {UNKNOWN_DATE.month})", "submitted_on"
    ),
    "os_family": DerivedAttribute(("os_name",), lambda: os_family(col("os_name"))),
    "is_resolved": _derive_from_sql(
        f"resolution_name IN ({to_sql_literals(RESOLVED)})", "resolution_name"
    ),
    "is_open": _derive_from_sql(
        f"status_name IN ({to_sql_literals(OPEN_STATES)})", "status_name"
    ),
    "is_fixed": _derive_from_sql("resolution_name = 'fixed'", "resolution_name"),
    "is_assigned": _derive_from_sql(f"assignee_id != {UNKNOWN_KEY}"),
    "is_self_assigned": _derive_from_sql("assignee_id = reporter_id"),
    "age_days": _derive_from_sql(
        "datediff(updated_on, submitted_on)", "submitted_on", "updated_on"
    ),
    "time_to_resolution_days": _derive_from_sql(
        "IF(is_fixed, age_days, NULL)", "is_fixed", "age_days"
    ),
    # There is no resolution date, so use the last update as a proxy. Same-day fixes count as 1 day.
    "fix_days": _derive_from_sql(
        f"IF(is_current AND resolution_name IN ({to_sql_literals(FIXED)}) AND age_days >= 0,"
        " greatest(age_days, 1), NULL)",
        "resolution_name",
        "age_days",
    ),
}

ROLE_BY_COLUMN = {column: role for role in ROLES.values() for column in role.columns}

# Name attributes, each mapped to the SQL expression for the normalized value used in matching.
NAMES = {
    name: name for name, role in ROLE_BY_COLUMN.items() if role.dimension != CALENDAR
}
NAMES["os_family"] = "lower(os_family)"

# Attributes whose cardinality grows with the data.
HIGH_CARDINALITY_ATTRIBUTES = {"bug_fact_key", "bug_id", "summary"} | {
    name for role in get_dimension_roles(USER) for name in (role.key, *role.columns)
}

# Maps each shared-dimension attribute to its dimension and column position. The dimension key
# is at position 0.
SHARED_ATTRIBUTES: dict[str, tuple[Dimension, int]] = {
    attribute: (dimension, position)
    for dimension, attributes in {
        CALENDAR: (CALENDAR.key, *CALENDAR.columns),
        USER: ("user_id", "user_name"),
        VERSION: ("version_id", "version_name"),
        STATUS: ("state_id", "state_name"),
    }.items()
    for position, attribute in enumerate(attributes)
}

DEFAULT_ROLES = {
    "calendar": "submitted",
    "user": "assignee",
    "version": "product_version",
    "status": "resolution",
}

HIERARCHIES = {
    "calendar": ("cal_year", "cal_month", "cal_day"),
    "os": ("os_platform", "os_name", "os_version"),
}


def resolve_roles(*overrides: Mapping[str, str]) -> dict[str, str]:
    """Apply ``overrides`` to the default dimension roles. Later overrides take precedence."""
    roles = dict(DEFAULT_ROLES)
    for override in overrides:
        for dimension, role in override.items():
            if role not in ROLES or ROLES[role].dimension.name != dimension:
                raise ValueError(
                    f"{role!r} is not a role of the {dimension} dimension."
                )
            roles[dimension] = role
    return roles


def resolve_attribute(attribute: str, roles: Mapping[str, str]) -> str:
    """Resolve a shared attribute to its role-specific column. Return others unchanged."""
    if attribute not in SHARED_ATTRIBUTES:
        return attribute
    dimension, position = SHARED_ATTRIBUTES[attribute]
    role = ROLES[roles[dimension.name]]
    return (role.key, *role.columns)[position]
