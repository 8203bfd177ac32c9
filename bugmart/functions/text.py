"""String expressions for missing values, name normalization and concatenation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_set,
    concat_ws,
    expr,
    lit,
    lower,
    nullif,
    rtrim,
    size,
    sort_array,
    when,
)

# Strings treated as null in a dump. Matching is exact, because "none" is a valid priority.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Regex for each OS family, applied to the lowercase name. The first match wins, which prevents
# "darwin" from being classified as Windows.
OS_FAMILIES = {
    "Unknown": r"\A(unknown)?\z",
    "macOS": "mac|os x|osx|darwin",
    "Windows": "win",
    "Linux": "linux|ubuntu|debian|fedora|suse|mint|gentoo|centos",
}


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as escaped, comma-separated SQL literals."""
    escaped = (value.replace("\\", "\\\\").replace("'", "\\'") for value in values)
    return ", ".join(f"'{value}'" for value in escaped)


def null_if_missing(column: str, markers: Iterable[str] = MISSING_MARKERS) -> Column:
    """Replace empty strings and ``markers`` in the named column with null."""
    marker_literals = to_sql_literals(sorted({"", *markers}))
    return expr(f"CASE WHEN `{column}` NOT IN ({marker_literals}) THEN `{column}` END")


def match_form(name: Column | str) -> Column:
    """Normalize a name for comparison by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(name))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true, sorted and comma-separated; null if none."""
    matching_names = (when(conditions[name], name) for name in sorted(conditions))
    return nullif(concat_ws(",", *matching_names), lit(""))


def concat_distinct(column: Column | str, separator: str) -> Column:
    """Aggregate a low-cardinality column's sorted distinct values into a string; null if none."""
    distinct_values = sort_array(collect_set(column))
    return when(size(distinct_values) > 0, array_join(distinct_values, separator))


def os_family(os_name: Column) -> Column:
    """Map an OS name, already normalized by ``match_form``, to its family."""
    matches = (
        when(os_name.rlike(pattern), family) for family, pattern in OS_FAMILIES.items()
    )
    return coalesce(*matches, lit("Other"))
