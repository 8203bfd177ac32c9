"""Tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from bugmart.cli import main
from bugmart.plans.catalog import STANDARD_REPORTS
from bugmart.plans.reports.dashboards import dashboard_general_activity
from bugmart.refresh import Publication
from bugmart.sources.revisions import read_published
from bugmart.sources.tables import read_star
from bugmart.sources.warehouse import Warehouse
from bugmart.streaming.bugs import CurrentStateSink
from tests.builders import (
    make_arrow_table,
    csv_text,
    make_fact,
    raw_row,
    write_files,
    write_tables,
)
from tests.comparing import collect_sorted


def test_run_accepts_parameters_and_saves_result(spark, tmp_path):
    facts = [make_fact(1, 1, 20240101, 20240107), make_fact(2, 1, 20240108)]
    data_dir = write_tables(tmp_path / "data", fact_bug=facts)
    output_dir = str(tmp_path / "saved")
    options = ["--set", "day=2024-01-07", "--save", output_dir]
    assert main(["run", "bugs_as_of_date", data_dir, *options]) == 0
    assert collect_sorted(spark.read.parquet(output_dir), "bug_fact_key") == [(1,)]


def test_publish_refreshes_standard_or_selected_reports(spark, awkward_dir, tmp_path):
    report_name = "dashboard_general_activity"
    output_dir = str(tmp_path)
    for options, year in (([], None), (["--job", report_name, "--year", "2024"], 2024)):
        assert main(["publish", awkward_dir, output_dir, *options]) == 0
        expected_df = dashboard_general_activity(spark, awkward_dir, year)
        assert collect_sorted(
            read_published(spark, report_name, output_dir)
        ) == collect_sorted(expected_df)
    assert {path.name for path in tmp_path.iterdir()} == set(STANDARD_REPORTS)


def test_load_fails_on_malformed_file_but_loaded_data_is_queryable(
    spark, tmp_path, capsys
):
    valid_csv = csv_text([raw_row(1, os="Debian")])
    files = {"bugs-2025-10-06.csv": valid_csv, "bugs-2025-10-13.csv": "Busy"}
    input_dir = write_files(tmp_path / "dumps", files)
    warehouse_dir = str(tmp_path / "warehouse")
    assert main(["load", input_dir, warehouse_dir, "--pattern", "bugs-*.csv"]) == 1
    assert main(["run", "os_family_share", warehouse_dir]) == 0
    assert "Linux" in capsys.readouterr().out


def test_watch_supports_custom_csv_format_and_url_encoded_file_names(spark, tmp_path):
    text = csv_text([raw_row(1, os="-", updated="02.09.2025")])
    input_dir = write_files(
        tmp_path / "dumps", {"tracker-dump-2025-10-06T08%3A00+1.csv": text}
    )
    warehouse_dir = str(tmp_path / "warehouse")
    options = [
        "--missing=-",
        "--date-format",
        "dd.MM.yyyy",
        "--encoded-names",
        "--readable=1",
    ]
    assert main(["watch", input_dir, warehouse_dir, *options]) == 0
    assert collect_sorted(
        Warehouse(spark, warehouse_dir).facts(), "file_name", "os_id", "date_updated_id"
    ) == [("tracker-dump-2025-10-06T08:00+1.csv", 0, 20250902)]


def test_add_and_correct_load_rows_and_superseded_lists_old_versions(
    spark, tmp_path, monkeypatch, capsys
):
    warehouse_dir = Warehouse(spark, str(tmp_path / "warehouse")).create().location
    corrected_row = raw_row(2, replaces_file=raw_row(2)["file_name"])
    rows = [raw_row(1), raw_row(2, os="x" * 101)]
    write_tables(tmp_path, dump_rows=rows, corrected_rows=[corrected_row])
    for command, table in (("add", "dump_rows"), ("correct", "corrected_rows")):
        assert main([command, str(tmp_path / f"{table}.parquet"), warehouse_dir]) == 0

    # Simulate a new process, which does not delete files written by this one.
    monkeypatch.setattr("bugmart.storage._MADE_HERE", set())
    files_before = set(tmp_path.rglob("*.parquet"))
    assert main(["superseded", warehouse_dir, "--readable=1"]) == 0
    superseded_paths = [
        line.partition("generation-1/")[2] for line in capsys.readouterr().out.split()
    ]
    assert [path.partition("/")[0] for path in superseded_paths] == [
        "fact_bug_revisions",
        "quarantine",
    ]
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert collect_sorted(Warehouse(spark, warehouse_dir).facts(), "bug_id") == [
        (1,),
        (2,),
    ]


def test_reorganize_refresh_and_sql_commands_run_on_warehouse(spark, tmp_path, capsys):
    star = read_star(
        spark, write_tables(tmp_path / "data", fact_bug=[make_fact(1, 1, 20240101)])
    )
    warehouse_dir = Warehouse(spark, str(tmp_path / "warehouse")).create(star).location
    assert main(["reorganize", warehouse_dir]) == 0
    assert main(["refresh", warehouse_dir, str(tmp_path / "out")]) == 0
    assert collect_sorted(
        Publication(spark, str(tmp_path / "out")).report(), "open_bugs"
    ) == [(1,), (1,)]
    assert (
        main(["sql", warehouse_dir, "SELECT concat(value, ' open') FROM open_bugs()"])
        == 0
    )
    assert "|1 open" in capsys.readouterr().out


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("dump_rows", [raw_row(7)]), tmp_path / "inbox" / "rows.parquet"
    )
    stream_dirs = [str(tmp_path / "inbox"), str(tmp_path / "job")]
    assert main(["stream", "state", *stream_dirs]) == 0
    assert collect_sorted(CurrentStateSink(spark, stream_dirs[1]).read(), "bug_id") == [
        (7,)
    ]
    with pytest.raises(SystemExit, match="--stored"):
        main(["stream", "alerts", *stream_dirs])
