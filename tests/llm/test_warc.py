"""Tests for writing WARC archives and reading both valid and corrupt ones."""

from __future__ import annotations

import base64
import hashlib
import io
import random
import struct
import tracemalloc

import pytest
import zstandard
from pyspark import TaskContext
from pyspark.errors import PySparkException

from bugmart.llm import jobs, warc
from bugmart.llm.warc_format import read_records
from tests.llm import plain

PAGE_SCHEMA = "page_id long, url string, html string"
RAW_DICTIONARY = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Date: 2030-01-01T00:00:00Z\r\n"
)


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def record(block=b"hello", extra=b""):
    """Build a raw WARC record as a third-party writer might produce it."""
    headers = b"WARC-Record-ID: <urn:x:1>\r\n%bContent-Length: %d\r\n\r\n" % (
        extra,
        len(block),
    )
    return RAW_DICTIONARY + headers + block + b"\r\n\r\n"


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


def read(spark, folder, **archives):
    for name, content in archives.items():
        (folder / f"{name}.warc.zst").write_bytes(content)
    return warc.read_archives(spark, str(folder)).orderBy("archive", "offset").collect()


def test_reader_flags_corrupt_records_and_continues(spark, tmp_path):
    # All corruption is intentional.
    dictionary = zstandard.ZstdCompressionDict(RAW_DICTIONARY)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress
    hex_digest = hashlib.sha1(b"hello").hexdigest().encode()
    frames = [
        (
            compress(
                record(
                    extra=b"WARC-Block-Digest: sha1:%b\r\nA: b\r\n c\r\n" % hex_digest
                )
            ),
            None,
        ),
        (compress(record())[:-1] + b"?", "bad_frame"),
        (compress(record().replace(b"WARC/1.0", b"HTTP/1.0")), "bad_version"),
        (compress(record(extra=b"no colon\r\n")), "bad_header"),
        (compress(record().replace(b"WARC-Date", b"Date")), "missing_header"),
        (compress(record().replace(b"Length: 5", b"Length: 4")), "bad_length"),
        (compress(record().replace(b"Length: 5", b"Length: -4")), "bad_length"),
        (compress(record() * 2), "bad_length"),
        (compress(record(extra=b"WARC-Payload-Digest: sha1:AAAA\r\n")), "bad_digest"),
        (
            make_skippable_frame(0x184D2A50, b"note")
            + compress(record(bytes(500_000))),
            None,
        ),
        (compress(record())[:-9], "truncated"),
    ]
    archive = make_skippable_frame(0x184D2A5D, RAW_DICTIONARY) + b"".join(
        frame for frame, _ in frames
    )
    rows = read(spark, tmp_path, damaged=archive)
    assert [row.fault for row in rows] == [fault for _, fault in frames]
    assert (rows[0].payload, rows[0].headers["a"]) == (b"hello", "b c")
    assert rows[-2].payload == bytes(500_000)


@pytest.mark.parametrize("split_bytes", [1, warc.SPLIT_BYTES])
def test_reader_resyncs_after_non_frame_bytes(spark, tmp_path, split_bytes):
    # Intentional corruption: zero-filled gaps ending near a search buffer boundary, and a truncated frame.
    truncated_frame = zstandard.compress(record(random.Random(0).randbytes(5_000)))[:50]
    corrupt_chunks = [
        *(bytes(size) for size in (1, *range(65_533, 65_540), 200_000)),
        truncated_frame,
    ]
    valid_frame = zstandard.compress(record())
    (tmp_path / "holes.warc.zst").write_bytes(
        valid_frame.join([b"", *corrupt_chunks, b"?"])
    )
    rows = (
        warc.read_archives(spark, str(tmp_path), split_bytes)
        .orderBy("offset")
        .collect()
    )
    assert [row.payload for row in rows[0::2]] == [b"hello"] * (len(corrupt_chunks) + 1)
    assert [row.fault for row in rows[1::2]] == [
        *["not_a_frame"] * 9,
        "truncated",
        "not_a_frame",
    ]


@pytest.mark.parametrize("split_bytes", [1, warc.SPLIT_BYTES])
def test_reader_recovers_records_after_truncated_frame(spark, tmp_path, split_bytes):
    # Intentional corruption: each truncated frame's declared size extends into the following frames.
    large_record = record(random.Random(0).randbytes(5_000))
    checksummed_frame = zstandard.ZstdCompressor(write_checksum=True).compress(
        large_record
    )
    truncated_frames = [
        checksummed_frame[:50],
        checksummed_frame[:-2],
        zstandard.compress(large_record)[:500],
    ]
    payloads = [b"%d" % n for n in range(100)]
    valid_frames = b"".join(zstandard.compress(record(payload)) for payload in payloads)
    (tmp_path / "cut.warc.zst").write_bytes(
        b"".join(frame + valid_frames for frame in truncated_frames)
    )
    rows = (
        warc.read_archives(spark, str(tmp_path), split_bytes)
        .orderBy("offset")
        .collect()
    )
    assert [row.payload for row in rows] == [None, *payloads] * len(truncated_frames)
    assert all((row.fault is None) != (row.payload is None) for row in rows)


def test_reader_handles_archives_without_valid_dictionary_frame(spark, tmp_path):
    rows = read(
        spark,
        tmp_path,
        a_cut=make_skippable_frame(0x184D2A5D, RAW_DICTIONARY)[:20],
        b_empty=b"",
        c_plain=zstandard.compress(record()),
        d_text=record(),
    )
    assert [row.fault for row in rows] == ["bad_dictionary", None, "not_a_frame"]


def test_written_archive_starts_with_dictionary_and_is_splittable(spark, tmp_path):
    rng = random.Random(0)
    pages = [
        (n, f"http://example.org/{n}", f"<p>{rng.random()}</p>" * 9) for n in range(500)
    ]
    output_dir = tmp_path / "with space%20"
    assert (
        warc.write_archives(
            spark.createDataFrame(pages, PAGE_SCHEMA).coalesce(1), str(output_dir)
        )
        == 500
    )
    (archive,) = output_dir.glob("[!_]*")
    magic, length = struct.unpack_from("<II", content := archive.read_bytes())
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + length])
    )
    reader = zstandard.ZstdDecompressor(dictionary).stream_reader(
        content, read_across_frames=True
    )
    assert magic == 0x184D2A5D and reader.read().count(b"WARC/1.1\r\n") == 500

    records_df = warc.read_archives(spark, str(output_dir), split_bytes=2_000)
    assert records_df.selectExpr("spark_partition_id()").distinct().count() > 1
    assert (
        sorted((r.page_id, r.url, r.payload.decode()) for r in records_df.collect())
        == pages
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(spark.createDataFrame(pages, PAGE_SCHEMA), str(output_dir))


def test_failed_write_is_detected_and_can_be_retried(spark, tmp_path, monkeypatch):
    pages_df = spark.range(100, numPartitions=4).selectExpr(
        "id page_id", "'u' url", "string(id) html"
    )
    original_write = warc._write_archive

    def write_then_fail(*args):
        yield from original_write(*args)
        if TaskContext.get().partitionId() == 3:
            raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(PySparkException):
        patch.setattr(warc, "_write_archive", write_then_fail)
        warc.write_archives(pages_df, str(tmp_path))
    with pytest.raises(OSError, match="unfinished"):
        warc.read_archives(spark, str(tmp_path))
    warc.write_archives(pages_df.coalesce(2), str(tmp_path))
    assert sorted(row.page_id for row in read(spark, tmp_path)) == list(range(100))


def test_reader_buffers_large_record_once_and_does_not_buffer_oversized_frames():
    size = 100_000_000

    def read_with_peak_memory(content):
        frame = zstandard.compress(content)
        tracemalloc.start()
        (parsed,) = read_records(io.BytesIO(frame), 0, 1)
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return parsed.get("fault") or len(parsed["payload"]), round(peak_bytes / size)

    assert read_with_peak_memory(record(bytes(size))) == (size, 1)
    # These two frames are intentionally oversized.
    assert read_with_peak_memory(record() + bytes(size)) == ("bad_length", 0)
    assert read_with_peak_memory(bytes(size)) == ("bad_header", 0)


def test_writer_handles_null_ids_duplicate_rows_and_small_payloads(spark, tmp_path):
    rows = [
        (None, None, "long"),
        (2, "u", "long"),
        (2, "u", "long"),
        (3, "u", "x"),
        (4, "u", "x"),
    ]
    pages_df = spark.createDataFrame(rows, PAGE_SCHEMA).selectExpr(
        "*", "1 AS content", "2 AS original"
    )
    warc.write_archives(pages_df, str(tmp_path), min_revisit_bytes=2)
    actual = [
        (row.page_id or 0, row.url, row.record_type) for row in read(spark, tmp_path)
    ]
    responses = [(page_id, "u", "response") for page_id in (2, 2, 3, 4)]
    assert sorted(actual) == [(0, "about:blank", "revisit"), *responses]


@pytest.mark.parametrize(
    "pages", [[], [*plain.EDGE_CASE_TEXTS * 3, "a\r\n\r\nWARC/1.1\r\n\r\n"]]
)
def test_job_resolves_revisits_for_edge_case_pages(spark, tmp_path, pages):
    # The synthetic URL contains a CRLF to simulate header injection.
    rows = [
        (-n, "http://é.example/a b\r\nWARC-Type: x", html)
        for n, html in enumerate(pages)
    ]
    spark.createDataFrame(rows, PAGE_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    min_id_by_html = {html or "": page_id for page_id, _, html in rows}
    expected = [
        (n, len((html or "").encode()), digest(html))
        + (
            ("response", None)
            if min_id_by_html[html or ""] == n
            else ("revisit", min_id_by_html[html or ""])
        )
        for n, _, html in rows
    ]
    actual = jobs.warc_round_trip(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual), reverse=True) == expected


def test_job_round_trips_all_sample_pages(spark, sample_dir, sample):
    actual = (
        jobs.warc_round_trip(spark, sample_dir)
        .select("page_id", "payload_digest")
        .collect()
    )
    assert dict(actual) == {
        page["page_id"]: digest(page["html"]) for page in sample("pages")
    }
