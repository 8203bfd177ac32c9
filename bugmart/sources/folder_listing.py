"""Distributed listing and reading of the files in a folder.

Spark's built-in file sources list a folder in a single process, hold every file name in its memory
and skip empty files. This source lists on the executors and returns one row per file, so the
listing is a regular DataFrame that can be filtered, joined to a log and repartitioned across the
tasks that read the content.

Files are opened through Arrow, which supports mounted folders, HDFS, S3, GCS and Azure.
"""

from __future__ import annotations

import fnmatch
import os
import re
import sys
import time
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A folder can change again within the file system's timestamp resolution, so a very recent
# modification time is unreliable.
SETTLING_SECONDS = 2

_LISTING_SCHEMA = pa.schema(
    {"name": pa.string(), "size": pa.int64(), "modified": pa.timestamp("us", "UTC")}
)
_FILES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 8 * 1024 * 1024
_READ_AHEAD_BYTES = 64 * 1024
# Hidden files and in-progress Hadoop shell uploads.
_IGNORED_FILE_PATTERN = re.compile(r"\A[._]|\._COPYING_\Z")


def list_folder(spark: SparkSession, uri: str, pattern: str = "*") -> DataFrame:
    """Return the ``name``, ``size`` and ``modified`` time of a folder's files that match a glob."""
    return spark.read.load(
        uri, _register_data_source(spark), **_build_source_options(spark, pattern)
    )


def watch_folder(spark: SparkSession, uri: str, pattern: str = "*") -> DataFrame:
    """Stream the full ``list_folder`` result as one micro-batch whenever the folder changes.

    A file can arrive with any modification time, so an offset cannot identify new files. Callers
    must join against the names already processed. The offset is the folder's modification time,
    which avoids listing an unchanged folder. Object stores have no folder modification time and
    are listed on every trigger.
    """
    return spark.readStream.load(
        uri, _register_data_source(spark), **_build_source_options(spark, pattern)
    )


def with_content(files_df: DataFrame, uri: str) -> DataFrame:
    """Add a binary ``content`` column, reading each file in the task that processes its row."""

    def read_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, name in enumerate(batch["name"].to_pylist(), start=1):
                with filesystem.open_input_file(f"{root}/{name}") as file:
                    contents.append(file.read())
                buffered_bytes += len(contents[-1])
                if buffered_bytes >= _BYTES_PER_BATCH or end == len(batch):
                    rows = batch[end - len(contents) : end]
                    yield rows.append_column("content", pa.array(contents, pa.binary()))
                    contents, buffered_bytes = [], 0

    return files_df.mapInArrow(
        read_contents, f"{files_df.schema.toDDL()}, content binary"
    )


def with_lines(blocks_df: DataFrame, uri: str, block_bytes: int) -> DataFrame:
    """Expand each file ``name`` and ``block`` offset to a row per ``line`` starting in that block.

    Each block's lines are returned in order, as bytes, without line feeds or a byte-order mark.
    """

    def read_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        for batch in batches:
            for row_index, block in enumerate(
                batch.select(["name", "block"]).to_pylist()
            ):
                with filesystem.open_input_file(f"{root}/{block['name']}") as file:
                    lines = _read_lines_in_range(
                        file, block["block"], block["block"] + block_bytes
                    )
                rows = batch.take(pa.repeat(row_index, len(lines)))
                yield rows.append_column("line", pa.array(lines, pa.binary()))

    return blocks_df.mapInArrow(read_lines, f"{blocks_df.schema.toDDL()}, line binary")


def with_disk_usage(folders_df: DataFrame) -> DataFrame:
    """Add the recursive file count (``files``) and total size (``bytes``) of each ``uri``."""

    def get_disk_usage(uri: str) -> tuple[int, int]:
        filesystem, root = _resolve_filesystem(uri)
        file_infos = filesystem.get_file_info(
            fs.FileSelector(root, True, recursive=True)
        )
        sizes = [info.size for info in file_infos if info.is_file]
        return len(sizes), sum(sizes)

    def add_usage_columns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            file_counts, sizes = map(
                pa.array, zip(*map(get_disk_usage, batch["uri"].to_pylist()))
            )
            yield batch.append_column("files", file_counts).append_column(
                "bytes", sizes
            )

    return folders_df.mapInArrow(
        add_usage_columns, f"{folders_df.schema.toDDL()}, files bigint, bytes bigint"
    )


class FolderListingDataSource(DataSource):
    """Data source that lists a folder. Accepts the options ``path``, ``pattern`` and ``shards``."""

    @classmethod
    def name(cls) -> str:
        return "bugmart_folder_listing"

    def schema(self) -> str:
        return "name string, size bigint, modified timestamp"

    def reader(self, schema) -> DataSourceReader:
        return _ListingReader(self._shards())

    def streamReader(self, schema) -> DataSourceStreamReader:
        return _ListingStreamReader(self._shards())

    def _shards(self) -> list[_ListingPartition]:
        uri = self.options["path"]
        pattern = self.options.get("pattern", "*")
        # Remote listings already include sizes and timestamps, so there is nothing to parallelize.
        num_shards = (
            int(self.options.get("shards", 1)) if uri.startswith("file:") else 1
        )
        return [
            _ListingPartition(uri, pattern, index, num_shards)
            for index in range(num_shards)
        ]


@dataclass
class _ListingPartition(InputPartition):
    """Shard of the files whose names hash to ``number``. Each mounted file costs a stat call."""

    uri: str
    pattern: str
    number: int
    count: int

    def batches(self) -> Iterator[pa.RecordBatch]:
        files = self._files()
        while chunk := list(islice(files, _FILES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=_LISTING_SCHEMA)

    def _files(self) -> Iterator[tuple[str, int, int]]:
        matches = re.compile(
            "|".join(map(fnmatch.translate, _expand_glob_braces(self.pattern)))
        ).match

        def should_include(name: str) -> bool:
            in_shard = zlib.crc32(os.fsencode(name)) % self.count == self.number
            return (
                in_shard
                and bool(matches(name))
                and not _IGNORED_FILE_PATTERN.search(name)
            )

        filesystem, root = _resolve_filesystem(self.uri)
        if isinstance(filesystem, fs.LocalFileSystem):
            with os.scandir(root) as entries:
                for entry in entries:
                    if should_include(entry.name) and entry.is_file():
                        yield entry.name, entry.stat().st_size, entry.stat().st_mtime_ns // 1000
            return
        for info in filesystem.get_file_info(fs.FileSelector(root)):
            if info.is_file and should_include(info.base_name):
                yield info.base_name, info.size, info.mtime_ns // 1000


@dataclass
class _ListingReader(DataSourceReader):
    shards: list[_ListingPartition]

    def partitions(self) -> list[_ListingPartition]:
        return self.shards

    def read(self, partition: _ListingPartition) -> Iterator[pa.RecordBatch]:
        return partition.batches()


@dataclass
class _ListingStreamReader(DataSourceStreamReader):
    shards: list[_ListingPartition]

    def initialOffset(self) -> dict:
        return {"looked_at": 0}

    def latestOffset(self) -> dict:
        filesystem, root = _resolve_filesystem(self.shards[0].uri)
        mtime_ns = filesystem.get_file_info(root).mtime_ns
        now_ns = time.time_ns()
        has_mtime = mtime_ns and filesystem.type_name in ("local", "hdfs")
        if has_mtime and now_ns - mtime_ns > SETTLING_SECONDS * 10**9:
            return {"changed_at": mtime_ns}
        return {"looked_at": now_ns}

    def partitions(self, start: dict, end: dict) -> list[_ListingPartition]:
        return self.shards

    def read(self, partition: _ListingPartition) -> Iterator[pa.RecordBatch]:
        return partition.batches()


def _register_data_source(spark: SparkSession) -> str:
    name = FolderListingDataSource.name()
    if (
        not spark._jsparkSession.sessionState()
        .dataSourceManager()
        .dataSourceExists(name)
    ):
        spark.dataSource.register(FolderListingDataSource)
    return name


def _build_source_options(spark: SparkSession, pattern: str) -> dict[str, str]:
    return {
        "pattern": pattern,
        "shards": str(min(spark.sparkContext.defaultParallelism, 16)),
    }


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a Hadoop-style URI."""
    return fs.FileSystem.from_uri(quote(re.sub(r"\As3[an]:", "s3:", uri), safe=":/@"))


def _expand_glob_braces(pattern: str) -> list[str]:
    """Expand the ``{a,b}`` alternatives in a glob into separate patterns."""
    match = re.search(r"\{([^{}]*)\}", pattern)
    if not match:
        return [pattern]
    prefix = pattern[: match.start()]
    suffix = pattern[match.end() :]
    return [
        glob
        for option in match[1].split(",")
        for glob in _expand_glob_braces(prefix + option + suffix)
    ]


def _read_lines_in_range(file: pa.NativeFile, start: int, end: int) -> list[bytes]:
    """Read the complete lines that start in the byte range ``[start, end)``."""
    file.seek(max(start - 1, 0))
    data = file.read(end - file.tell())
    chunks = [data.partition(b"\n")[2] if start else data]
    if not chunks[0]:
        return []
    while not chunks[-1].endswith(b"\n") and (
        read_ahead := file.read(_READ_AHEAD_BYTES)
    ):
        chunks.append(b"".join(read_ahead.partition(b"\n")[:2]))
    text = b"".join(chunks).removesuffix(b"\n")
    return (text if start else text.removeprefix(b"\xef\xbb\xbf")).split(b"\n")
