"""Parse dates in dumps and file names, and convert to and from the warehouse's yyyyMMdd keys.

The column expressions never raise on invalid values or depend on the session time zone.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    expr,
    lit,
    regexp_extract,
    replace,
    rlike,
    sequence,
    substring_index,
    transform,
    trunc,
    try_to_timestamp,
    when,
)

from bugmart.schema import UNKNOWN_KEY

UNKNOWN_DATE = datetime.date(1900, 1, 1)

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIMESTAMP_PATTERN = (
    rf"\A(?!0000){_DATE_PATTERN}( [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?)?\z"
)


def parse_timestamp(text: Column, fallback_formats: Iterable[str] = ()) -> Column:
    """Parse yyyy-MM-dd with an optional time, then try ``fallback_formats``; null if invalid."""
    standard = when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    fallbacks = (
        try_to_timestamp(text, lit(pattern)).cast("timestamp_ntz")
        for pattern in fallback_formats
    )
    return coalesce(standard, *fallbacks)


def format_timestamp(timestamp: Column) -> Column:
    """Format as yyyy-MM-dd HH:mm:ss. Avoids ``date_format``, which shifts times in a DST gap."""
    return substring_index(timestamp.cast("string"), ".", 1)


def contains_date(file_name: Column | str) -> Column:
    """Check whether a file name contains a yyyy-MM-dd pattern, valid date or not."""
    return rlike(file_name, lit(_DATE_PATTERN))


def snapshot_date(file_name: Column | str, fetched_at: Column) -> Column:
    """Return the first date in a file name (null if invalid), or the fetch date if it has none."""
    # Spark accepts the year 0000, so strip it to make such dates cast to null.
    file_date = replace(
        regexp_extract(file_name, _DATE_PATTERN, 0), lit("0000")
    ).try_cast("date")
    return coalesce(file_date, when(~contains_date(file_name), fetched_at.cast("date")))


def is_date_in(column: str, dates: Iterable[datetime.date]) -> Column:
    """Check whether the named date column is in ``dates``, which must not be empty."""
    literals = ", ".join(f"DATE '{date}'" for date in dates)
    return expr(f"`{column}` IN ({literals})")


def date_key(date: Column | str) -> Column:
    """Convert a date column to a yyyyMMdd key, preserving nulls."""
    return (F.year(date) * 10000 + F.month(date) * 100 + dayofmonth(date)).cast(
        "bigint"
    )


def date_key_or_unknown(date: Column | str) -> Column:
    """Convert a date column to a yyyyMMdd key, mapping nulls to the Unknown key."""
    return coalesce(date_key(date), lit(UNKNOWN_KEY))


def as_date(value: datetime.date | str) -> datetime.date:
    """Parse a yyyy-MM-dd string, or return a Python date unchanged."""
    return datetime.date.fromisoformat(value) if isinstance(value, str) else value


def to_date_key(date: datetime.date) -> int:
    """Convert a Python date to a yyyyMMdd key."""
    return date.year * 10000 + date.month * 100 + date.day


def previous_day_key(date: Column | str) -> Column:
    """Return the key of the previous day, used as the end date of a bug's previous version."""
    return date_key(date_sub(date, 1))


def date_from_key(column: str) -> Column:
    """Convert the named yyyyMMdd key column to a date; null for 0 and for invalid dates.

    The year and month are clamped so that ``make_date`` cannot fail. An out-of-range day or month
    is then detected as a month mismatch.
    """
    month = f"`{column}` div 100 % 100"
    year = f"least(greatest(`{column}` div 10000, 1), 9999)"
    month_start = f"make_date({year}, least(greatest({month}, 1), 12), 1)"
    date = f"date_add({month_start}, int(`{column}` % 100) - 1)"
    return expr(
        f"CASE WHEN month({date}) = {month} AND {year} = `{column}` div 10000 THEN {date} END"
    )


def monday_on_or_before(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return trunc(date, "week")


def monday_on_or_after(date: Column | str) -> Column:
    """Return the Monday on or after a date."""
    return monday_on_or_before(date_add(date, 6))


def weekly_sequence(start: Column | str, end: Column | str) -> Column:
    """Return every seventh day from ``start`` through ``end``; null if ``end`` is earlier."""
    num_days = datediff(end, start)
    offsets = when(num_days >= 0, sequence(lit(0), num_days, lit(7)))
    return transform(offsets, lambda offset: date_add(start, offset))
