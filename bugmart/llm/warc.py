"""Write pages to Zstandard-compressed WARC archives, and read such archives into a DataFrame.

Tasks stream files through Arrow's file systems, so no task holds a whole archive in memory. Frames
are independent, so a large archive can be split across many tasks.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain, pairwise
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from bugmart.llm.batches import readable
from bugmart.llm.corpus import working_storage
from bugmart.llm.warc_format import (
    read_records,
    serialize_record,
    sha1_base32,
    find_split_points,
    start_archive,
)
from bugmart.operators.lookup import lookup
from bugmart.operators.sizing import estimated_bytes
from bugmart.storage import qualify_path, find, get_max_sequence_number, make_folder

SUFFIX = ".warc.zst"
SPLIT_BYTES = 64 * 1024 * 1024

_BEGUN, _FINISHED = "_begun", "_finished"
_BATCH_BYTES = 4 * 1024 * 1024
_SAMPLE_BYTES = 1024 * 1024
_ROW_BYTES = 1024
_HTTP_HEAD = (
    b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "fault": pa.string(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per row of ``page_id``, ``url`` and ``html``, and return the record count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest
    id becomes a response record and the rest become revisit records. A null ``html`` is written as
    an empty payload and a null ``url`` as ``about:blank``. A null id sorts last and gets no
    ``Page-ID`` header. Duplicate rows are all written. Records are dated ``captured_at``, which
    defaults to now.

    Each task writes one archive to a hidden temporary file and renames it on completion, so retries
    leave no duplicate or partial records. A success marker is added once all tasks finish.
    ``folder`` must not contain archives, except those from failed attempts, which readers ignore.
    """
    spark = pages.sparkSession
    last_attempt = get_max_sequence_number(spark, folder, _BEGUN)
    if (
        get_max_sequence_number(spark, folder, _FINISHED)
        or not last_attempt
        and find(spark, folder, f"*{SUFFIX}")
    ):
        raise FileExistsError(f"{folder} already holds archives.")
    attempt = last_attempt + 1
    make_folder(spark, f"{folder}/{_BEGUN}-{attempt}")
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    page_records = _with_record_fields(pages)
    with working_storage(spark) as persist:
        originals = persist(
            _find_originals(page_records.where(length("payload") >= min_revisit_bytes))
        )
        record_counts = lookup(page_records, originals, "content").mapInArrow(
            partial(_write_archive, qualify_path(spark, folder), attempt, date),
            "records long",
        )
        num_records = record_counts.agg(zeroifnull(F.sum("records"))).first()[0]
    make_folder(spark, f"{folder}/{_FINISHED}-{attempt}")
    return num_records


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read each ``*.warc.zst`` in ``folder``, one row per record, keyed by ``archive`` and ``offset``.

    Names in ``headers`` are lowercased. ``payload`` is the record block without HTTP headers, and
    ``payload_digest`` is its recomputed SHA-1; revisits have neither. Empty files yield no rows.

    A record that fails validation has only a ``fault``: ``not_a_frame``, ``truncated``,
    ``bad_frame``, ``bad_version``, ``bad_header``, ``missing_header``, ``bad_length`` or
    ``bad_digest``. Reading resumes at the next candidate frame, even if it starts within the
    corrupt frame's declared length. Only ``bad_dictionary`` skips the rest of the archive.

    Payloads are read in full regardless of size, but no frame is decompressed beyond its record's
    declared length. Raises ``OSError`` if ``write_archives`` left the folder incomplete.
    """
    committed_attempt = get_max_sequence_number(spark, folder, _FINISHED)
    if not committed_attempt and get_max_sequence_number(spark, folder, _BEGUN):
        raise OSError(f"The archives in {folder} are unfinished; write them again.")
    pattern = (
        f"pages-{committed_attempt}-*{SUFFIX}"
        if committed_attempt > 1
        else f"*{SUFFIX}"
    )
    files = spark.read.load(folder, "binaryFile", pathGlobFilter=pattern)
    num_partitions = max(
        2 * spark.sparkContext.defaultParallelism, estimated_bytes(files) // SPLIT_BYTES
    )
    records = (
        files.select("path", "length")
        .mapInArrow(
            partial(_split_into_ranges, split_bytes),
            "path string, start long, end long",
        )
        .repartition(num_partitions)
        .mapInArrow(_read_ranges, from_arrow_schema(_RECORD_SCHEMA))
    )
    return records.withColumns(
        {
            "record_type": col("headers")["warc-type"],
            "record_id": col("headers")["warc-record-id"],
            "refers_to": col("headers")["warc-refers-to"],
            "url": col("headers")["warc-target-uri"],
            "page_id": col("headers")["page-id"].try_cast("long"),
        }
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the record that stores each row's payload.

    For a revisit this is the referenced record, or null if it is missing; otherwise it is the row
    itself. ``records`` is scanned several times, so materialize it first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).withColumn("original", struct(*columns))
    originals_by_id = originals.select(col("record_id").alias("refers_to"), "original")
    revisits = lookup(
        records.where(is_revisit),
        originals_by_id.dropDuplicates(["refers_to"]),
        "refers_to",
    )
    return originals.unionByName(revisits)


def _with_record_fields(pages: DataFrame) -> DataFrame:
    """Derive each page's ``payload``, its hash (``content``) and a deterministic ``record_id``."""
    hashed_pages = pages.select(
        "page_id",
        readable("url").alias("url"),
        coalesce("html", lit("")).cast("binary").alias("payload"),
    ).withColumn("content", sha2("payload", 256))
    record_hash = md5(concat_ws("\n", "page_id", "content", "url"))
    uuid_substitution = (
        "(.{8})(.{4}).(.{3}).(.{3})(.{12})",
        "<urn:uuid:$1-$2-3$3-8$4-$5>",
    )
    return hashed_pages.withColumn(
        "record_id", regexp_replace(record_hash, *uuid_substitution)
    )


def _find_originals(page_records: DataFrame) -> DataFrame:
    """Select the ``original`` record for each ``content`` hash shared by multiple pages."""
    sort_key = struct(isnull("page_id").alias("unnamed"), "page_id", "record_id", "url")
    return (
        page_records.groupBy("content")
        .agg(F.min(sort_key).alias("original"), F.count("*").alias("pages"))
        .where("pages > 1")
        .drop("pages")
    )


def _write_archive(
    folder: str, attempt: int, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    records = (
        _serialize_page(page, date) for batch in batches for page in batch.to_pylist()
    )
    samples, sampled_bytes = [], 0
    while sampled_bytes < _SAMPLE_BYTES and (record := next(records, None)):
        samples.append(record)
        sampled_bytes += len(record)
    if not samples:
        return
    task_context = TaskContext.get()
    fs, path = _resolve_filesystem(folder)
    filename = f"pages-{attempt}-{task_context.partitionId():06d}{SUFFIX}"
    temp_path = f"{path}/.{filename}.{task_context.taskAttemptId()}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_BATCH_BYTES
    ) as stream:
        compressor = start_archive(stream, samples)
        count = 0
        for record in chain(samples, records):
            stream.write(compressor.compress(record))
            count += 1
    fs.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch({"records": [count]})


def _serialize_page(page: dict, date: str) -> bytes:
    original = page["original"] or page
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(page['payload'])}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_head = _HTTP_HEAD % len(page["payload"]) + b"\r\n\r\n"
    if original["record_id"] == page["record_id"]:
        return serialize_record(headers, http_head + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original["record_id"],
        "WARC-Refers-To-Target-URI": _uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(headers | revisit_headers, http_head)


def _uri(url: str) -> str:
    """Percent-encode a URL, which also prevents a line break from terminating its header."""
    return quote(url, safe=_URI_SAFE_CHARS) or "about:blank"


def _split_into_ranges(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in chain.from_iterable(batch.to_pylist() for batch in batches):
        split_points = [0]
        if file["length"] > split_bytes:
            with _open(file["path"]) as stream:
                split_points = find_split_points(stream, split_bytes)
        byte_ranges = pairwise([*split_points, file["length"]])
        yield pa.RecordBatch.from_pylist(
            [
                {"path": file["path"], "start": start, "end": end}
                for start, end in byte_ranges
            ]
        )


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for byte_range in chain.from_iterable(batch.to_pylist() for batch in batches):
        with _open(byte_range["path"]) as stream:
            for record in read_records(stream, byte_range["start"], byte_range["end"]):
                rows.append({"archive": byte_range["path"], **record})
                buffered_bytes += _ROW_BYTES + len(record.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _open(location: str) -> io.BufferedReader:
    fs, path = _resolve_filesystem(location)
    return io.BufferedReader(fs.open_input_file(path), _SAMPLE_BYTES)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(
        quote(location.replace("s3a://", "s3://", 1), safe="/:@")
    )
