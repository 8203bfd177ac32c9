"""Build the bug version history as a type 2 slowly changing dimension (SCD2).

Every snapshot that contains a bug starts a version, whether or not the bug changed. A version ends
the day before the bug's next version, and a bug missing from later snapshots stays current.

Rows are deduplicated by bug and day before any window over a bug, so window partition size is
bounded by the number of days, however often a load was replayed.
"""

from __future__ import annotations

import datetime
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    lag,
    lead,
    least,
    lit,
    max_by,
    row_number,
    struct,
    try_element_at,
    when,
)

from bugmart.functions.dates import (
    date_key,
    previous_day_key,
    date_from_key,
    to_date_key,
)
from bugmart.operators.lookup import lookup

VERSION_KEY = ("bug_id", "start_date_id")

_MIN_SKETCH_SIZE = 16


def version_window(start: str = "start_date_id") -> WindowSpec:
    """Return a window over each bug's versions, oldest first."""
    return Window.partitionBy("bug_id").orderBy(start)


def next_non_null(
    expression: str, key_col: str = "bug_id", start: str = "start_date_id"
) -> Column:
    """Return the first non-null value of a SQL expression among a bug's later versions."""
    window_sql = f"PARTITION BY {key_col} ORDER BY {start}"
    return expr(f"lead({expression}) IGNORE NULLS OVER ({window_sql})")


def with_validity_end(df: DataFrame, next_start: Column) -> DataFrame:
    """End each row the day before the date ``next_start``, or mark it current if that is null."""
    return (
        df.withColumn("_next", next_start)
        .withColumns(
            {"end_date_id": previous_day_key("_next"), "is_current": isnull("_next")}
        )
        .drop("_next")
    )


def backfill(staged: DataFrame) -> DataFrame:
    """Build the full history from a series of staged snapshots, numbering each bug's versions."""
    window = version_window("snapshot_date")
    numbered = staged.withColumn("version_no", row_number().over(window))
    return with_validity_end(numbered, lead("snapshot_date").over(window)).withColumn(
        "start_date_id", date_key("snapshot_date")
    )


def get_full_versions(facts: DataFrame) -> DataFrame:
    """Return the same rows as ``Star.versions``, for jobs that need every column.

    Comparing entire rows halves the shuffle but prevents column pruning.
    """
    cols = [
        name for name in facts.columns if name not in ("bug_fact_key", *VERSION_KEY)
    ]
    return (
        facts.where(date_from_key("start_date_id").isNotNull())
        .groupBy(*VERSION_KEY)
        .agg(
            F.max(struct("bug_fact_key", *cols)).alias("last"),
            count("*").alias("copies"),
        )
        .select(*VERSION_KEY, "last.*", "copies")
    )


def rebuild_validity_intervals(versions: DataFrame) -> DataFrame:
    """Recompute end dates and current flags from start dates, which must be unique per bug."""
    return with_validity_end(
        versions, lead(date_from_key("start_date_id")).over(version_window())
    )


def merge_unchanged_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Collapse each run of a bug's consecutive versions with equal ``columns`` to its first row.

    ``run_no`` numbers a bug's runs and ``merged_versions`` counts the versions in a run.
    ``last_seen_date_id`` is the start of its last version and ``next_run_on`` the next run's start.
    """
    window = version_window()
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    tracked_values = expr(f"struct({', '.join(columns)})")
    run_starts = versions.withColumns(
        {
            "_unchanged": lag(tracked_values).over(window).eqNullSafe(tracked_values),
            "_version_no": row_number().over(window),
            "_previous_start": lag("start_date_id").over(window),
            "_after_last_no": count("*").over(full_window) + 1,
            "_last_start": F.max("start_date_id").over(full_window),
        }
    ).where("NOT _unchanged")

    def lead_or_default(column: str, default_col: str) -> Column:
        return coalesce(lead(column).over(window), default_col)

    run_length = lead_or_default("_version_no", "_after_last_no") - col("_version_no")
    return run_starts.select(
        *versions.columns,
        row_number().over(window).alias("run_no"),
        run_length.alias("merged_versions"),
        lead_or_default("_previous_start", "_last_start").alias("last_seen_date_id"),
        lead(date_from_key("start_date_id")).over(window).alias("next_run_on"),
    )


def apply_snapshot(
    history: DataFrame,
    snapshot: DataFrame,
    version_keys: DataFrame | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Apply a single snapshot that is newer than the entire history.

    Closes the current rows of its bugs and inserts its rows as current. ``action`` records the
    outcome for each row: kept, closed or inserted. ``version_keys`` is an optional, cheaper source
    of the snapshot's bug IDs and start date. Pass ``num_buckets`` for a history bucketed by bug to
    avoid shuffling it.
    """
    incoming = _repartition_by_bug(
        snapshot if version_keys is None else version_keys, num_buckets
    )
    incoming = incoming.select(
        "bug_id", date_from_key("start_date_id").alias("_closed_on")
    )
    existing = _close_versions(
        _left_join_by_bug(history, incoming, num_buckets), col("is_current")
    )
    inserted = snapshot.selectExpr("*", "true AS is_current", "'inserted' AS action")
    return existing.unionByName(inserted, allowMissingColumns=True)


def merge_versions(
    history: DataFrame,
    versions: DataFrame,
    version_keys: DataFrame,
    num_buckets: int | None = None,
    min_start_key: int = 0,
    max_inherited_key: int = 0,
) -> DataFrame:
    """Upsert new, late-arriving and redelivered versions into a history.

    ``versions`` has one row per bug and start date, none before ``min_start_key``, and no end date
    or current flag. Each version replaces existing rows with the same bug and start date, and
    closes those valid on that date. Other rows are unchanged, even if inconsistent. See
    ``apply_snapshot`` for ``version_keys``, ``num_buckets`` and ``action``.

    ``replaced`` says whether an inserted version replaced a row. If so, it reuses that row's
    surrogate key, which makes reloads idempotent. Keys up to ``max_inherited_key`` are not reused,
    because they distinguish the warehouse's initial rows from loaded ones.
    """
    incoming = _repartition_by_bug(version_keys, num_buckets).groupBy("bug_id")
    incoming = incoming.agg(collect_list("start_date_id").alias("_starts"))
    retained = (
        _left_join_by_bug(history, incoming, num_buckets)
        .where("array_contains(_starts, start_date_id) IS NOT TRUE")
        .withColumn("_cut", _next_start("_starts"))
        .withColumn("_closed_on", date_from_key("_cut"))
    )
    existing = _close_versions(
        retained, expr("is_current OR end_date_id >= _cut")
    ).drop("_starts", "_cut")

    # For a new week this filter matches nothing, so the scan can skip files using their statistics.
    existing_keys = (
        history.where(col("start_date_id") >= min_start_key)
        .where(date_from_key("start_date_id").isNotNull())
        .groupBy(*VERSION_KEY)
        .agg(F.max("bug_fact_key").alias("key"))
        .groupBy("bug_id")
        .agg(
            expr(
                "map_from_entries(collect_list(struct(start_date_id, key))) AS _stored"
            )
        )
    )
    matched_key = try_element_at("_stored", col("start_date_id"))
    next_incoming_start = lead("start_date_id").over(version_window())
    upserts = versions.join(existing_keys.hint("merge"), "bug_id", "left").withColumns(
        {
            "bug_fact_key": coalesce(
                when(matched_key > max_inherited_key, matched_key), "bug_fact_key"
            ),
            "action": lit("inserted"),
            "replaced": matched_key.isNotNull(),
            "_next_start": least(next_incoming_start, _next_start("map_keys(_stored)")),
        }
    )
    inserted = with_validity_end(upserts, date_from_key("_next_start")).drop(
        "_stored", "_next_start"
    )
    return existing.unionByName(inserted, allowMissingColumns=True)


def withdraw(history: DataFrame, day: datetime.date) -> DataFrame:
    """Roll back the snapshot for ``day``, as if it had never been loaded.

    Rows that it closed inherit the end date and current flag of the removed version. Only these
    rows are shuffled. Their ``action`` is ``extended``; all other rows get ``kept``.
    """
    is_withdrawn = col("start_date_id") == to_date_key(day)
    ends_prev_day = col("end_date_id").eqNullSafe(
        to_date_key(day - datetime.timedelta(days=1))
    )
    validity = struct("end_date_id", "is_current")
    successors = (
        history.where(is_withdrawn)
        .groupBy("bug_id")
        .agg(max_by(validity, "bug_fact_key").alias("_next"))
    )
    restored_validity = coalesce("_next", validity)
    closed = lookup(
        history.where(~is_withdrawn & ends_prev_day), successors, "bug_id"
    ).withColumns(
        {
            "end_date_id": restored_validity["end_date_id"],
            "is_current": restored_validity["is_current"],
            "action": expr("IF(_next IS NULL, 'kept', 'extended')"),
        }
    )
    unchanged = history.where(~is_withdrawn & ~ends_prev_day).withColumn(
        "action", lit("kept")
    )
    return unchanged.unionByName(closed.drop("_next"))


def change_counters(days: Sequence[datetime.date]) -> dict[str, Column]:
    """Build aggregates over the merge result for ``days``, to pass to ``extract_load_counts``.

    Each sketch has capacity for every day, so counts are exact and two cover any number of days.
    """
    end_date_keys = ", ".join(str(_previous_day_key(day)) for day in days)
    key_exprs = {
        "starts": "IF(action = 'inserted', start_date_id, 0)",
        "ends": f"IF(action != 'kept' AND end_date_id IN ({end_date_keys}), end_date_id, 0)",
    }
    size = max(len(days) + 1, _MIN_SKETCH_SIZE)
    return {
        name: expr(f"approx_top_k({key}, {size}, {size})")
        for name, key in key_exprs.items()
    }


def extract_load_counts(
    days: Sequence[datetime.date], counters: Mapping[str, Any]
) -> list[tuple[datetime.date, int, int]]:
    """Return (day, inserted count, closed count) for each day from ``change_counters`` results."""
    inserted = dict(counters["starts"])
    closed = dict(counters["ends"])
    return [
        (day, inserted.get(to_date_key(day), 0), closed.get(_previous_day_key(day), 0))
        for day in days
    ]


def _previous_day_key(day: datetime.date) -> int:
    """Return the previous day's date key, avoiding an overflow for ``datetime.date.min``."""
    return (
        to_date_key(day - datetime.timedelta(days=1))
        if day > datetime.date.min
        else 1231
    )


def _repartition_by_bug(df: DataFrame, num_buckets: int | None) -> DataFrame:
    return df.repartition(num_buckets, "bug_id") if num_buckets else df


def _left_join_by_bug(
    history: DataFrame, per_bug: DataFrame, num_buckets: int | None
) -> DataFrame:
    """Left join the history to ``per_bug``, which has at most one row per bug."""
    if not num_buckets:
        return lookup(history, per_bug, "bug_id")
    # A broadcast join would disable the bucketed scan, which the writer also relies on.
    return history.join(per_bug.hint("merge"), "bug_id", "left")


def _next_start(starts_expr: str) -> Column:
    return expr(f"array_min(filter({starts_expr}, start -> start > start_date_id))")


def _close_versions(df: DataFrame, is_open: Column) -> DataFrame:
    """Close open rows with a non-null ``_closed_on``, ending them the day before that date."""
    should_close = col("_closed_on").isNotNull() & is_open
    end_date_key = previous_day_key("_closed_on")
    return df.withColumns(
        {
            "end_date_id": when(should_close, end_date_key).otherwise(
                col("end_date_id")
            ),
            "is_current": when(should_close, False).otherwise(col("is_current")),
            "action": when(should_close, "closed").otherwise("kept"),
        }
    ).drop("_closed_on")
