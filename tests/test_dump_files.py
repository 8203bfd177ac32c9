"""Tests for CSV dump parsing and validation, using the standard library's reader as a reference."""

from __future__ import annotations

import csv
import datetime as dt
import os
import random

import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from bugmart.operators.csv_records import SPLIT_BYTES, records_from_texts
from bugmart.operators.file_checks import deduplicate_bugs_per_file, file_verdicts
from bugmart.plans.ingest.files import validate_dump_files
from bugmart.schema import FIELDS
from bugmart.sources.dump_folder import DumpFolder
from bugmart.sources.tables import read_table
from bugmart.storage import materialize
from tests import brute_force
from tests.builders import (
    HEADERS,
    csv_text,
    make_dump_file,
    make_df,
    raw_row,
    read_table_rows,
    write_files,
)
from tests.comparing import assert_same_rows, collect_sorted

RECORD_COLUMNS = ["file_name", *(field.raw for field in FIELDS)]


def expected_records(files):
    return [
        (file["file_name"], *record.values())
        for file in brute_force.dumps(files)
        for record in brute_force.records(file)
    ]


def expected_verdicts(files):
    return [
        (
            file["file_name"],
            brute_force.snapshot_date(file),
            brute_force.verdict(file),
            len(brute_force.records(file)),
        )
        for file in brute_force.dumps(files)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_archived_file_verdicts_match_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = expected_verdicts(read_table_rows(data_dir, "dump_files"))
    assert_same_rows(validate_dump_files(spark, data_dir).collect(), expected)


def test_verdicts_are_unchanged_when_large_files_are_split(spark, awkward_dir):
    expected = expected_verdicts(read_table_rows(awkward_dir, "dump_files"))
    assert_same_rows(
        validate_dump_files(spark, awkward_dir, split_bytes=1_500).collect(), expected
    )


def test_edge_case_files_cover_expected_verdicts(awkward_dir):
    verdicts = {
        row[2] for row in expected_verdicts(read_table_rows(awkward_dir, "dump_files"))
    }
    assert verdicts == {
        "bad_date",
        "missing_column",
        "bad_id",
        "too_long",
        "conflict",
        "ok",
    }


@pytest.mark.parametrize(
    ("split_bytes", "broadcast_bytes"),
    [(10**9, "10MB"), (3_000, "10MB"), (0, "10MB"), (0, "-1")],
    ids=["whole", "mixed", "in_blocks", "in_blocks_without_broadcasts"],
)
def test_whole_file_and_block_reads_match_reference(
    spark, settings, awkward_dir, tmp_path, split_bytes, broadcast_bytes
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes})
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    files = read_table_rows(awkward_dir, "dump_files")
    path = write_files(
        tmp_path, {file["file_name"]: file["csv_text"] for file in files}
    )
    arrivals_df = read_table(spark, awkward_dir, "dump_files")

    df = DumpFolder(spark, path, arrivals_df, split_bytes=split_bytes).read()

    records_df = df.where("is_record").select(RECORD_COLUMNS)
    assert_same_rows(records_df.collect(), expected_records(files))
    assert_same_rows(
        file_verdicts(deduplicate_bugs_per_file(df)).collect(), expected_verdicts(files)
    )


def test_large_file_is_parsed_across_multiple_partitions(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    row_counts = {"tracker-dump-large.csv": 30_000, "tracker-dump-small.csv": 10}
    contents = {
        name: csv_text(map(raw_row, range(count))) for name, count in row_counts.items()
    }
    records_df = DumpFolder(spark, write_files(tmp_path, contents)).read()
    assert dict(records_df.groupBy("file_name").count().collect()) == row_counts
    assert max(
        collect_sorted(records_df.groupBy(spark_partition_id()).count(), "count")
    ) < (10_000,)


def read_folder(spark, path, split_bytes):
    df = materialize(DumpFolder(spark, path, split_bytes=split_bytes).read())
    verdicts = collect_sorted(file_verdicts(deduplicate_bugs_per_file(df, columns=())))
    return collect_sorted(df.where("is_record"), *RECORD_COLUMNS), [
        row[2:] for row in verdicts
    ]


def test_malformed_csv_results_are_independent_of_split_size(spark, settings, tmp_path):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "37"})
    # Synthetic, deliberately malformed CSV.
    tokens = ['"', '"', '""', ",", ",", "\n", "\r\n", "\r", "7", "é"]
    rng = random.Random(0)
    contents = {
        f"tracker-dump-{n}.csv": csv_text([])[: 999 * (n % 8)]
        + "".join(rng.choices(tokens, k=3_000 if n < 8 else n % 20))
        for n in range(90)
    }
    path = write_files(tmp_path, contents)
    records, verdicts = read_folder(spark, path, split_bytes=10**9)
    assert read_folder(spark, path, split_bytes=0) == (records, verdicts)
    assert {"unclosed_quote", "missing_column", "bad_id", "ok"} <= {
        verdict for verdict, _ in verdicts
    }


@pytest.mark.parametrize("split_bytes", [0, 10**9])
def test_mid_field_quote_is_literal_and_unclosed_quote_is_rejected(
    spark, tmp_path, split_bytes
):
    # Synthetic data with deliberately unescaped quotes.
    template = csv_text(
        raw_row(n, summary="Crash" if n % 2 else "MARK") for n in (1, 2, 3, 4)
    )
    contents = {
        "tracker-dump-inches.csv": template.replace("MARK", 'margin of 5" is wrong'),
        "tracker-dump-torn.csv": template.replace("MARK", '"never closed', 1),
    }
    records, verdicts = read_folder(spark, write_files(tmp_path, contents), split_bytes)
    assert verdicts == [("ok", 4), ("unclosed_quote", 1)]
    assert 'margin of 5" is wrong' in records[1]


def test_record_larger_than_split_size_is_not_truncated(spark, tmp_path):
    summary = ("x" * 2**16 + "\n") * (SPLIT_BYTES // 2**16 + 1)
    contents = {
        "tracker-dump-.csv": csv_text([raw_row(1, summary=summary), raw_row(2)])
    }
    records, verdicts = read_folder(spark, write_files(tmp_path, contents), SPLIT_BYTES)
    assert verdicts == [("too_long", 2)] and summary in records[0]


def test_undated_file_uses_modification_date_without_download_log(spark, tmp_path):
    write_files(
        tmp_path,
        {"bugs.txt": csv_text([raw_row(1)]), "empty.txt": "", "other.csv": "x"},
    )
    mtime = dt.datetime(2025, 10, 20, 12, tzinfo=dt.timezone.utc).timestamp()
    for name in ("bugs.txt", "empty.txt"):
        os.utime(tmp_path / name, (mtime, mtime))
    df = DumpFolder(spark, str(tmp_path), pattern="*.txt").read()
    assert collect_sorted(file_verdicts(deduplicate_bugs_per_file(df))) == [
        ("bugs.txt", dt.date(2025, 10, 20), "ok", 1),
        ("empty.txt", dt.date(2025, 10, 20), "missing_column", 0),
    ]


@examples(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    values=st.lists(
        st.text(alphabet=',"\r\n\\ aé', max_size=6), min_size=30, max_size=60
    ),
    headers=st.permutations(HEADERS),
    ending=st.sampled_from(["\n", "\r\n"]),
    quoting=st.sampled_from([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
)
def test_parsing_matches_reference_across_dialects_and_header_orders(
    spark, values, headers, ending, quoting
):
    rows = [
        dict.fromkeys(RECORD_COLUMNS, value) | {"bug_id": n}
        for n, value in enumerate(values)
    ]
    text = csv_text(rows, headers, lineterminator=ending, quoting=quoting)
    files = [make_dump_file("tracker-dump-.csv", text)]
    records_df = records_from_texts(make_df(spark, "dump_files", files))
    assert_same_rows(
        records_df.selectExpr(RECORD_COLUMNS).collect(), expected_records(files)
    )
