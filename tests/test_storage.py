"""Tests for scratch directories and atomic table writes."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from bugmart.sources.revisions import (
    MAX_APPENDS,
    VersionedTable,
    publish,
    read_published,
)
from bugmart.storage import materialized, get_shared_folder


def ids(df):
    return sorted(row.id for row in df.collect())


def test_materialized_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with materialized(spark.range(3)) as df:
        data_file = Path(urlparse(df.inputFiles()[0]).path)
        assert data_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
        assert ids(df) == [0, 1, 2]
    assert not data_file.parent.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_table_supports_append_and_overwrite_from_its_own_data(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "table"), "id bigint")
    assert not table.exists() and ids(table.read()) == []
    table.replace(spark.range(2))
    table.append(spark.range(5, 6))
    before_df = table.read()
    table.replace(before_df.selectExpr("id + 10 AS id"))
    assert (ids(before_df), ids(table.read())) == ([0, 1, 5], [10, 11, 15])


def test_overwriting_recent_partitions_preserves_earlier_files(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint", period="id div 10")
    table.replace(spark.range(5, 40, 10))
    earlier_files = set(table.read().inputFiles()) - set(
        table.read(since=2).inputFiles()
    )

    table.replace(spark.range(16, 27, 10), since=2)

    assert ids(table.read()) == [5, 15, 16, 26]
    assert ids(table.read(since=1)) == [15, 16, 26]
    assert len(earlier_files) == 2 and earlier_files < set(table.read().inputFiles())


def test_failed_or_uncommitted_writes_are_not_visible(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(8).selectExpr("IF(id = 7, raise_error('disk full'), id) AS id")
        )
    success_marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    writer_without_marker = spark.range(9).write.option(success_marker_option, False)
    writer_without_marker.parquet(str(tmp_path / "revision=000007-from-0"))
    assert ids(table.read()) == [0, 1]
    table.append(spark.range(3, 4))
    assert ids(table.read()) == [0, 1, 3]


def test_publish_preserves_existing_files_in_output_folder(spark, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report" / "notes.txt").write_text("keep me")
    publish(spark.range(5), "report", str(tmp_path))
    assert ids(publish(spark.range(2), "report", str(tmp_path))) == [0, 1]
    assert (tmp_path / "report" / "notes.txt").read_text() == "keep me"


def test_read_published_returns_latest_committed_revision_with_inferred_schema(
    spark, tmp_path
):
    with pytest.raises(FileNotFoundError):
        read_published(spark, "report", str(tmp_path))
    for num_rows in (5, 2):
        publish(spark.range(num_rows), "report", str(tmp_path))
    (tmp_path / "report" / "revision=000003-from-0").mkdir()
    assert ids(read_published(spark, "report", str(tmp_path))) == [0, 1]


def test_exceeding_max_appends_triggers_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), "id bigint")
    for n in range(MAX_APPENDS + 2):
        table.append(spark.range(n, n + 1, numPartitions=1))
    assert ids(table.read()) == list(range(MAX_APPENDS + 2))
    assert len(table.folders()) == 2


def test_expire_removes_only_superseded_revisions_written_by_this_process(
    spark, tmp_path
):
    spark.range(1).selectExpr("id", "0 AS period").write.parquet(
        str(tmp_path / "revision=000001-from-0"), partitionBy="period"
    )
    (tmp_path / "notes.txt").write_text("keep me")
    table = VersionedTable(spark, str(tmp_path), "id bigint", period="id div 10")
    snapshots = []
    for n in range(10):
        table.replace(spark.range(10 * n, 10 * n + 20, 10), since=n)
        snapshots.append(table.read())
        skipped_paths = table.expire(readable=2)

    assert [ids(df) for df in snapshots[-2:]] == [
        [*range(0, 100, 10)],
        [*range(0, 110, 10)],
    ]
    assert skipped_paths == [str(tmp_path / "revision=000001-from-0")]
    assert len(list(tmp_path.glob("*/period=*"))) == len(table.folders()) + 1 + len(
        skipped_paths
    )
    assert (tmp_path / "notes.txt").read_text() == "keep me"
