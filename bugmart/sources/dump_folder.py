"""Reader for the download folder, which contains one CSV dump per site and week."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from bugmart.operators.csv_records import (
    SPLIT_BYTES,
    get_bytes_per_task,
    records_from_lines,
    records_from_texts,
)
from bugmart.operators.lookup import lookup
from bugmart.operators.staging import DEFAULT_DUMP_FORMAT, DumpFormat
from bugmart.sources.folder_listing import (
    list_folder,
    watch_folder,
    with_content,
    with_lines,
)
from bugmart.storage import Materializer, qualify_path, materialize

DUMP_PREFIX = "tracker-dump-"
DUMP_SUFFIX = ".csv"

# Estimated cost of opening a file, in bytes. Limits the number of small files per task.
_HEAD_BYTES = 32 * 1024


def is_dump(file_name: Column) -> Column:
    """Check whether a file name identifies a snapshot dump rather than a backup or a note."""
    return file_name.startswith(DUMP_PREFIX) & file_name.endswith(DUMP_SUFFIX)


@dataclass(frozen=True)
class DumpFolder:
    """Dump files in ``path`` that match ``pattern``, with values in the ``notation`` format.

    ``arrivals`` is an optional download log with ``file_name`` and ``fetched_at``; without it, a
    file's modification time is used as its arrival time. Files up to ``split_bytes`` are read by a
    single task, while larger files are split into blocks and read in parallel.

    Some stores disallow colons in file names, and all disallow slashes, so a downloader may
    percent-encode them. Set ``encoded_names`` to report the decoded names.
    """

    spark: SparkSession
    path: str
    arrivals: DataFrame | None = None
    pattern: str = f"{DUMP_PREFIX}*{DUMP_SUFFIX}"
    split_bytes: int = SPLIT_BYTES
    encoded_names: bool = False
    notation: DumpFormat = DEFAULT_DUMP_FORMAT

    def files(self) -> DataFrame:
        """List each file's ``name``, ``size`` and ``modified`` time on the executors."""
        return list_folder(self.spark, self._uri, self.pattern)

    def watch(self) -> DataFrame:
        """Return a stream that emits the full file listing whenever the folder changes."""
        return watch_folder(self.spark, self._uri, self.pattern)

    def file_name(self) -> Column:
        """Return the ``file_name`` column for a listing, decoded if ``encoded_names`` is set."""
        return F.expr(
            _percent_decode_sql("name") if self.encoded_names else "name"
        ).alias("file_name")

    def read(self, materializer: Materializer = materialize) -> DataFrame:
        """Read the records of all files. Every file yields at least one row, even if empty."""
        return self.records(self.files(), materializer)

    def records(
        self, files_df: DataFrame, materializer: Materializer = materialize
    ) -> DataFrame:
        """Read the files in ``files_df`` as ``read`` does. Files are opened only on executors."""
        files_df = materializer(self._with_arrivals(files_df))
        size = col("size")
        size_stats = files_df.agg(F.sum(size + _HEAD_BYTES), F.max(size)).first()
        total_bytes, max_file_bytes = (value or 0 for value in size_stats)
        block_bytes = min(self.spark._jconf.filesMaxPartitionBytes(), SPLIT_BYTES)
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, total_bytes // _HEAD_BYTES
        )
        num_partitions = max(total_bytes // SPLIT_BYTES + 1, parallelism)

        def read_whole_files(condition: Column, is_large: bool) -> DataFrame:
            repartitioned_df = files_df.where(condition).repartition(
                num_partitions, "name"
            )
            return with_content(repartitioned_df, self._uri).selectExpr(
                "file_name",
                "fetched_at",
                "string(content) AS csv_text",
                f"{is_large} AS is_large",
            )

        bytes_per_task = get_bytes_per_task(self.spark, total_bytes, self.split_bytes)
        if max_file_bytes <= bytes_per_task:
            return records_from_texts(read_whole_files(lit(True), False))
        whole_files_df = read_whole_files(size <= bytes_per_task, False).union(
            read_whole_files(size.between(bytes_per_task + 1, self.split_bytes), True)
        )
        records_df = records_from_texts(whole_files_df, col("is_large"))
        if max_file_bytes <= self.split_bytes:
            return records_df
        block_offsets_sql = f"explode(sequence(0L, size - 1, {block_bytes})) AS block"
        blocks_df = files_df.where(size > self.split_bytes).selectExpr(
            "*", block_offsets_sql
        )
        lines_df = with_lines(
            blocks_df.repartition(num_partitions, "name", "block"),
            self._uri,
            block_bytes,
        )
        lines_df = lines_df.selectExpr(
            "file_name", "fetched_at", "block", "string(line) AS line"
        )
        return records_df.union(records_from_lines(lines_df, materializer))

    @property
    def _uri(self) -> str:
        return qualify_path(self.spark, self.path)

    def _with_arrivals(self, files_df: DataFrame) -> DataFrame:
        modified_at = col("modified").cast("timestamp_ntz").alias("fetched_at")
        files_df = files_df.select("name", "size", self.file_name(), modified_at)
        if self.arrivals is None:
            return files_df
        download_log_df = self.arrivals.selectExpr(
            "file_name", "fetched_at AS logged_at"
        )
        return (
            lookup(files_df, download_log_df, "file_name")
            .withColumn("fetched_at", coalesce("logged_at", "fetched_at"))
            .drop("logged_at")
        )


def _percent_decode_sql(expr: str) -> str:
    """Build SQL to percent-decode ``expr``. ``url_decode`` alone would turn a plus into a space."""
    return f"url_decode(replace({expr}, '+', '%2B'))"
