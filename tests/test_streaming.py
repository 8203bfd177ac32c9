"""Tests that streaming matches batch regardless of order, batch boundaries, restarts or replays."""

from __future__ import annotations

import datetime as dt
import random
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from bugmart.functions.text import MISSING_MARKERS
from bugmart.model.attributes import RESOLVED
from bugmart.operators.staging import sound_rows
from bugmart.plans.loads.versions import scd2_backfill
from bugmart.schema import USER
from bugmart.sources.dump_folder import DumpFolder
from bugmart.sources.feed import read_dump_row_stream
from bugmart.sources.tables import read_star, read_table
from bugmart.storage import materialize
from bugmart.streaming.alerts import ResolutionAlerts
from bugmart.streaming.arrivals import ArrivalMonitor
from bugmart.streaming.bugs import CurrentStateSink, HistorySink
from bugmart.streaming.users import NewUsersSink
from tests import brute_force
from tests.builders import (
    make_arrow_table,
    csv_text,
    make_df,
    raw_row,
    read_table_rows,
    write_files,
)
from tests.comparing import sort_rows, collect_sorted


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Stream the edge-case rows in three randomized batches, with a restart and a replayed batch.

    The fixture is a callable that returns the sink and its output from before the restart.
    """

    def run(sink_factory):
        rows = read_table_rows(awkward_dir, "dump_rows")
        random.Random(5).shuffle(rows)
        inbox = tmp_path / "inbox"
        location = str(tmp_path / "job")
        inbox.mkdir()

        def process_batches(*batch_ids):
            for i in batch_ids:
                pq.write_table(
                    make_arrow_table("dump_rows", rows[i::3]), inbox / f"{i}.parquet"
                )
            sink = sink_factory(spark, location)
            sink.catch_up(read_dump_row_stream(spark, str(inbox), files_per_batch=1))
            return sink

        before_restart = process_batches(0, 1).read().collect()
        sink = process_batches(2)
        before_replay = collect_sorted(sink.read())
        assert len(list(Path(location, "progress", "commits").glob("[0-9]*"))) == 3
        sink.add_batch(spark.read.parquet(str(inbox / "2.parquet")), 2)
        assert collect_sorted(sink.read()) == before_replay
        return sink, before_restart

    return run


def test_streamed_history_matches_scd2_backfill(spark, awkward_dir, feed):
    sink, before_restart = feed(HistorySink)
    expected = scd2_backfill(spark, awkward_dir).drop("version_no")
    assert before_restart and collect_sorted(
        sink.read(), *expected.columns
    ) == collect_sorted(expected)


def test_retracted_version_reopens_previous_version_and_is_not_reinserted(
    spark, tmp_path
):
    sink = HistorySink(spark, str(tmp_path))
    batches = [
        [raw_row(1, "2025-09-08"), raw_row(1, "2025-12-01")],
        [raw_row(1, "2025-12-01", summary="Another text")],
        [raw_row(1, "2025-12-01")],
        [raw_row(1, "2025-02-30")],
    ]
    for batch_id, rows in enumerate(batches):
        sink.add_batch(make_df(spark, "dump_rows", rows), batch_id)
    history = collect_sorted(sink.read(), "start_date_id", "end_date_id", "is_current")
    assert history == [(20250908, None, True)]


def test_current_state_keeps_latest_row_per_bug(spark, awkward_dir, feed):
    sink, _ = feed(CurrentStateSink)
    valid_df = sound_rows(read_table(spark, awkward_dir, "dump_rows"))
    latest_by_bug = {
        row[0]: row for row in collect_sorted(valid_df, *CurrentStateSink.TYPES)
    }
    assert collect_sorted(sink.read()) == list(latest_by_bug.values())


def test_upsert_writes_only_bugs_in_batch_and_compacts_superseded_rows(spark, tmp_path):
    sink = CurrentStateSink(spark, str(tmp_path))
    num_batches = CurrentStateSink.BATCHES_PER_FOLD + 2
    sink.add_batch(make_df(spark, "dump_rows", map(raw_row, range(100))), 0)
    rows = [
        raw_row(1, "2025-10-13", summary="New"),
        raw_row(2, "2025-09-29", summary="Old"),
    ]
    row_counts = []
    for batch_id in range(1, num_batches + 1):
        sink.add_batch(make_df(spark, "dump_rows", rows), batch_id)
        sink.tidy_up()
        row_counts.append(
            sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet"))
        )
    assert collect_sorted(sink.read(), "bug_id", "summary")[:3] == [
        (0, "Crash"),
        (1, "New"),
        (2, "Crash"),
    ]
    assert (row_counts[0], row_counts[-1]) == (102, 104)


def test_alerts_semi_join_to_batch_before_shuffle(spark, awkward_dir, capsys):
    batch_df = materialize(spark.range(3).toDF("bug_id"))
    read_star(spark, awkward_dir).latest(among=batch_df).facts.explain()
    plan = capsys.readouterr().out
    assert (
        plan.rindex("partial_max_by") < plan.index("LeftSemi") < plan.index("FileScan")
    )


def test_py4j_calls_for_single_file_batch_do_not_grow_with_folder_size(
    spark, tmp_path, monkeypatch
):
    calls = []
    gateway = spark.sparkContext._gateway._gateway_client
    original_send = gateway.send_command

    def record_and_send(command, *args, **kwargs):
        calls.append(command.startswith("c\n"))
        return original_send(command, *args, **kwargs)

    def count_py4j_calls(num_files):
        contents = {
            f"tracker-dump-[{n}].csv": csv_text([raw_row(n)]) for n in range(num_files)
        }
        folder = DumpFolder(
            spark, write_files(tmp_path, contents | {"tracker-dump-.csv": ""})
        )
        calls.clear()
        records_df = folder.records(
            folder.files().where("size = 0 OR name = 'tracker-dump-[0].csv'")
        )
        call_count = sum(calls)
        assert collect_sorted(records_df, "bug_id") == [(None,), (0,)]
        assert not [path for path in records_df.inputFiles() if path.endswith(".csv")]
        return call_count

    monkeypatch.setattr(gateway, "send_command", record_and_send)
    assert count_py4j_calls(2) >= count_py4j_calls(200) > 0


def test_arrivals_are_counted_by_week_and_snapshot(awkward_dir, feed):
    sink, _ = feed(ArrivalMonitor)
    groups, seen = {}, set()
    for row in sorted(
        read_table_rows(awkward_dir, "dump_rows"), key=lambda row: row["fetched_at"]
    ):
        snapshot = brute_force.snapshot_date(row)
        day = row["fetched_at"].date()
        if snapshot:
            is_first = (
                row["bug_id"] is not None and (snapshot, row["bug_id"]) not in seen
            )
            seen.add((snapshot, row["bug_id"]))
            group = groups.setdefault((day - dt.timedelta(day.weekday()), snapshot), [])
            group.append((row["bug_id"] is None, is_first, (day - snapshot).days))
    expected = [
        (
            *key,
            len(null_id_flags),
            sum(null_id_flags),
            sum(first_seen_flags),
            max(delays),
        )
        for key, group in groups.items()
        for null_id_flags, first_seen_flags, delays in [zip(*group)]
    ]
    assert collect_sorted(sink.read()) == sort_rows(expected)


def test_each_new_user_gets_one_stable_surrogate_key(spark, awkward_dir, feed):
    users_df = read_star(spark, awkward_dir).dimension(USER)
    sink, before_restart = feed(partial(NewUsersSink, stored=users_df))

    existing_names = {row.username.lower().rstrip(" ") for row in users_df.collect()}
    first_fetched = {}
    for row in sorted(
        read_table_rows(awkward_dir, "dump_rows"), key=lambda row: row["fetched_at"]
    ):
        for name in filter(None, (row["reporter"], row["assigned_to"])):
            match_name = name.lower().rstrip(" ")
            if (
                name not in MISSING_MARKERS
                and len(name) <= 100
                and match_name not in existing_names
            ):
                first_fetched.setdefault(match_name, row["fetched_at"])
    assert collect_sorted(sink.read(), "match_name", "first_fetched_at") == sorted(
        first_fetched.items()
    )

    sink.add_batch(make_df(spark, "dump_rows", [raw_row(None, reporter="Zoe ")]), 3)
    keys = dict(collect_sorted(sink.read(), "match_name", "user_id"))
    assert sorted(keys.values()) == list(range(8, 8 + len(keys)))
    assert keys["zoe"] == max(keys.values())
    assert all(keys[row.match_name] == row.user_id for row in before_restart)
    assert set(collect_sorted(users_df)) | {(keys["zoe"], "Zoe ")} < set(
        collect_sorted(sink.users.read())
    )


def test_each_resolved_or_reopened_bug_emits_one_alert(spark, awkward_dir, feed):
    star = read_star(spark, awkward_dir)
    sink, before_restart = feed(partial(ResolutionAlerts, stored=star))

    columns = (
        "bug_fact_key",
        "bug_id",
        "start_date_id",
        "assignee_id",
        "resolution_name",
    )
    current_by_bug = {
        row[1]: row[2:] for row in collect_sorted(star.current().select(*columns))
    }
    dates_by_alert = {}
    for row in sound_rows(read_table(spark, awkward_dir, "dump_rows")).collect():
        start, assignee, resolution = current_by_bug.get(
            row.bug_id, (99999999, None, None)
        )
        is_resolved = row.resolution_name.rstrip(" ") in RESOLVED
        if int(f"{row.snapshot_date:%Y%m%d}") > start and is_resolved != (
            resolution in RESOLVED
        ):
            alert = (row.bug_id, "resolved" if is_resolved else "reopened", assignee)
            dates_by_alert.setdefault(alert, set()).add(row.snapshot_date)

    alerts = collect_sorted(sink.read())
    assert [alert[:3] for alert in alerts] == sorted(dates_by_alert)
    assert all(alert[3] in dates_by_alert[alert[:3]] for alert in alerts)
    assert before_restart and set(map(tuple, before_restart)) <= set(alerts)
