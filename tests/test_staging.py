"""Tests for cleaning, rejecting and exporting raw rows."""

from __future__ import annotations

import csv
import datetime as dt

import pytest
from bugmart.operators import staging
from bugmart.operators.staging import find_rejected, stage_rows
from bugmart.plans.ingest.staging import quarantine_dump_rows
from bugmart.schema import FIELDS, STAGED_KEY
from bugmart.sources.revisions import read_published
from bugmart.sources.staging_export import read_staging_files, write_staging_files
from bugmart.sources.tables import read_table
from bugmart.storage import materialize
from tests.awkward import SUMMARIES
from tests.builders import make_df, raw_row, write_tables
from tests.comparing import collect_sorted


def test_values_are_defaulted_lowercased_and_parsed_but_not_trimmed(spark):
    raw = raw_row(
        1, priority="ÜBER ", severity="N/A", os="", os_version="22.10", updated="soon"
    )
    (row,) = stage_rows(make_df(spark, "dump_rows", [raw])).collect()
    assert (row.priority_name, row.severity_name) == ("über ", "unknown")
    assert (row.os_name, row.os_version, row.assignee_name) == (
        "Unknown",
        "22.10",
        "Unknown",
    )
    assert (row.date_submitted, row.date_updated) == (dt.datetime(2025, 9, 1), None)
    assert row.snapshot_date == dt.date(2025, 10, 6)


def test_every_raw_row_is_staged_deduplicated_or_rejected_with_reason(spark):
    rows = [
        raw_row(1, priority="High"),
        raw_row(1, "2025-10-06-again", priority="HIGH", updated="2025-09-02 00:00"),
        raw_row(2, reporter="Mo"),
        raw_row(2, reporter="Mo"),
        raw_row(2, reporter="MO"),
        raw_row(3, summary="🐞" * 500),
        raw_row(3, summary="🐞" * 501, os="x" * 101),
        raw_row(4, "2025-11-31", summary="x" * 501),
        raw_row(5, updated=None),
        raw_row(5),
        raw_row(6, project="ab", reporter="c"),
        raw_row(6, project="a", reporter="bc"),
        raw_row(None, "2025-11-31"),
    ]
    raw_df = make_df(spark, "dump_rows", rows)
    assert collect_sorted(stage_rows(raw_df), "bug_id") == [(1,), (3,)]
    assert collect_sorted(
        find_rejected(raw_df), "bug_id", "reason", "long_columns"
    ) == [
        (None, "no_id", None),
        *[(2, "conflict", None)] * 3,
        (3, "too_long", "os,summary"),
        (4, "bad_date", "summary"),
        *[(5, "conflict", None)] * 2,
        *[(6, "conflict", None)] * 2,
    ]


@pytest.mark.parametrize("columns", [[], ["summary"], ["os_name", "date_updated"]])
def test_conflicts_are_detected_regardless_of_selected_columns(spark, columns):
    day = "2025-01-01"
    pairs = [({}, {field.raw: day}) for field in FIELDS[1:]]
    pairs.append(
        ({"date_submitted": day, "updated": ""}, {"date_submitted": "", "updated": day})
    )
    pairs.append(
        ({"reporter": "a", "assigned_to": "b"}, {"reporter": "b", "assigned_to": "a"})
    )
    rows = [
        raw_row(bug_id, **values)
        for bug_id, pair in enumerate(pairs, start=1)
        for values in pair
    ]
    raw_df = make_df(spark, "dump_rows", [raw_row(0), raw_row(0, status="NEW"), *rows])
    staged = collect_sorted(stage_rows(raw_df, columns))
    assert len(staged) == 1 and staged == collect_sorted(
        stage_rows(raw_df), *STAGED_KEY, *columns
    )


def test_selecting_non_staged_column_raises(spark):
    with pytest.raises(ValueError, match="assigned_to"):
        stage_rows(make_df(spark, "dump_rows", []), ["assigned_to"])


def test_rerun_overwrites_quarantine_and_preserves_raw_columns(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data", dump_rows=[raw_row(None, os="Haiku"), raw_row(1)]
    )
    for _ in range(2):
        quarantine_dump_rows(spark, data_dir, str(tmp_path))
    quarantine_df = read_published(spark, "quarantine", str(tmp_path))
    assert collect_sorted(quarantine_df, "os", "reason") == [("Haiku", "no_id")]


def test_export_is_idempotent_and_writes_standard_csv(spark, tmp_path, monkeypatch):
    def export(*rows):
        write_staging_files(
            stage_rows(make_df(spark, "dump_rows", rows)), str(tmp_path)
        )

    summaries = [*SUMMARIES, "lone\rreturn", "#hash"]
    snapshot_rows = [
        raw_row(n, "2025-10-13", summary=text) for n, text in enumerate(summaries)
    ]
    export(*snapshot_rows[2:])
    export(*snapshot_rows)
    # Simulate a new process, which never deletes files written by this one.
    monkeypatch.setattr("bugmart.storage._MADE_HERE", set())
    export(*snapshot_rows)
    with pytest.raises(FileExistsError, match="snapshot=2025-10-13"):
        export(*snapshot_rows[1:], raw_row(1, "2025-10-06", updated=None))

    expected = [
        ("2025-10-06", "Crash"),
        *sorted(("2025-10-13", text) for text in summaries),
    ]
    assert (
        collect_sorted(
            read_staging_files(spark, str(tmp_path)), "snapshot_date", "summary"
        )
        == expected
    )
    csv_rows = []
    for path in tmp_path.glob("**/*.csv"):
        with path.open(newline="", encoding="utf-8") as file:
            csv_rows += [
                (path.parent.name, row["summary"]) for row in csv.DictReader(file)
            ]
    assert sorted(csv_rows) == [(f"snapshot={day}", text) for day, text in expected]
    (null_date_file,) = tmp_path.glob("snapshot=2025-10-06/*.csv")
    assert '""' not in null_date_file.read_text()


@pytest.fixture
def mostly_lone(spark):
    """Return 300 bugs in one snapshot, three with a duplicate key, plus some invalid rows."""
    duplicate_key_rows = [
        raw_row(1),
        raw_row(2, summary="Other"),
        raw_row(3, os="x" * 101),
    ]
    invalid_rows = [raw_row(None), raw_row(4, "2025-11-31"), raw_row(300, os="x" * 101)]
    return make_df(
        spark,
        "dump_rows",
        [*map(raw_row, range(300)), *duplicate_key_rows, *invalid_rows],
    )


@pytest.mark.parametrize("most_files", [0, 100])
def test_per_file_lookup_assigns_correct_snapshot_date_to_each_row(
    spark, monkeypatch, most_files
):
    monkeypatch.setattr(staging, "BROADCAST_FILES", most_files)
    before_midnight = dt.datetime(2025, 12, 1, 23, 59)
    midnight = dt.datetime(2025, 12, 2)
    cases = [
        ("dump-2025-10-06.csv", before_midnight, dt.date(2025, 10, 6)),
        ("dump-2025-10-06.csv", midnight, dt.date(2025, 10, 6)),
        ("dump-2025-10-06.csv", None, dt.date(2025, 10, 6)),
        ("latest.csv", before_midnight, before_midnight.date()),
        ("latest.csv", midnight, midnight.date()),
        ("latest.csv", None, None),
        ("dump-2025-11-31.csv", before_midnight, None),
        (None, before_midnight, None),
    ]
    rows = [
        raw_row(n, file_name=name, fetched_at=ts)
        for n, (name, ts, _) in enumerate(cases)
    ]
    raw_df = make_df(spark, "dump_rows", rows)
    dated_df = staging.with_snapshot_date_by_file(
        raw_df, materialize(staging.arrivals(raw_df))
    )
    expected = [(n, day) for n, (*_, day) in enumerate(cases)]
    assert collect_sorted(dated_df, "bug_id", "snapshot_date") == expected
