"""Read and write ``.warc.zst`` files: a dictionary followed by one Zstandard frame per record.

The layout follows ISO 28500 and the IIPC's "Zstandard Compression for WARC Files".
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

_FRAME_MAGIC = struct.pack("<I", 0xFD2FB528)
_DICTIONARY_MAGIC = struct.pack("<I", 0x184D2A5D)
_SKIPPABLE_MAGICS = tuple(struct.pack("<I", 0x184D2A50 + n) for n in range(16))
_SKIPPABLE_HEADER_BYTES = 8
_DICTIONARY_BYTES = 64 * 1024
_SEARCH_BYTES = 64 * 1024
_MAX_HEADER_BYTES = 8 * 1024 * 1024

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
_CONTENT_LENGTH_PATTERN = re.compile(r"[0-9]{1,18}")


class WarcFormatError(ValueError):
    """Raised for malformed WARC data. The message is the error code."""


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def serialize_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is ``None``."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    header_text = "\r\n".join([_VERSIONS[-1], *lines, f"Content-Length: {len(block)}"])
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def start_archive(
    stream: BinaryIO, samples: Sequence[bytes]
) -> zstandard.ZstdCompressor:
    """Train a dictionary on ``samples``, write it, and return a compressor that uses it."""
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, list(samples), k=1024, d=8
        )
    except zstandard.ZstdError:
        # Too few samples to train on. The dictionary is optional in this format.
        return zstandard.ZstdCompressor(write_checksum=True)
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(_DICTIONARY_MAGIC + struct.pack("<I", len(compressed)) + compressed)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def find_split_points(stream: BinaryIO, split_bytes: int) -> list[int]:
    """Return frame offsets about ``split_bytes`` apart, starting at 0, without decompressing."""
    split_points = [0]
    for offset, frame in _iter_frames(stream):
        if offset - split_points[-1] >= split_bytes and not isinstance(
            frame, WarcFormatError
        ):
            split_points.append(offset)
    return split_points


def read_records(stream: BinaryIO, start: int, end: int) -> Iterator[dict]:
    """Yield the ``offset`` and fields (or ``fault``) of each record starting in a byte range."""
    try:
        decompressor = _load_dictionary(stream)
    except (WarcFormatError, zstandard.ZstdError):
        if start == 0:
            yield {"offset": 0, "fault": "bad_dictionary"}
        return
    stream.seek(start)
    for offset, frame in _iter_frames(stream):
        if offset >= end:
            return
        if isinstance(frame, WarcFormatError):
            yield {"offset": offset, "fault": str(frame)}
        elif frame.startswith(_FRAME_MAGIC):
            record = _decode_frame(frame, decompressor)
            if "fault" in record:
                # Resync, since a truncated frame can appear to overlap the valid frames after it.
                stream.seek(
                    min(_find_next_frame(stream, offset + 1), offset + len(frame))
                )
            yield {"offset": offset, **record}


def _load_dictionary(stream: BinaryIO) -> zstandard.ZstdDecompressor:
    """Build a decompressor from the leading skippable frame's raw or compressed dictionary."""
    if stream.read(len(_DICTIONARY_MAGIC)) != _DICTIONARY_MAGIC:
        return zstandard.ZstdDecompressor()
    content = _read_frame(stream, _DICTIONARY_MAGIC)[_SKIPPABLE_HEADER_BYTES:]
    if content.startswith(_FRAME_MAGIC):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _iter_frames(stream: BinaryIO) -> Iterator[tuple[int, bytes | WarcFormatError]]:
    """Yield ``(offset, frame)`` pairs. Invalid bytes up to the next frame yield a single error.

    The caller may seek the stream between frames.
    """
    while magic := stream.read(len(_FRAME_MAGIC)):
        offset = stream.tell() - len(magic)
        try:
            frame = _read_frame(stream, magic)
        except WarcFormatError as error:
            frame = error
            stream.seek(_find_next_frame(stream, offset + 1))
        yield offset, frame


def _find_next_frame(stream: BinaryIO, start: int) -> int:
    """Return the offset of the first frame magic number at or after ``start``, or of EOF."""
    while True:
        stream.seek(start)
        chunk = stream.read(_SEARCH_BYTES + len(_FRAME_MAGIC))
        if _FRAME_MAGIC in chunk:
            return start + chunk.index(_FRAME_MAGIC)
        if len(chunk) <= _SEARCH_BYTES:
            return start + len(chunk)
        start += _SEARCH_BYTES


def _read_frame(stream: BinaryIO, magic: bytes) -> bytes:
    """Read the frame that began with ``magic``, using block headers to find its end (RFC 8878)."""
    parts = [magic]

    def read_field(size: int) -> int:
        parts.append(stream.read(size))
        if len(parts[-1]) < size:
            raise WarcFormatError("truncated")
        return int.from_bytes(parts[-1][:4], "little")

    if magic in _SKIPPABLE_MAGICS:
        read_field(read_field(4))
    elif magic == _FRAME_MAGIC:
        has_checksum = read_field(1) & 0b100
        read_field(zstandard.frame_header_size(b"".join(parts)) - len(magic) - 1)
        is_last = False
        while not is_last:
            header = read_field(3)
            is_last = header & 1
            is_rle_block = header & 0b110 == 0b010
            read_field(1 if is_rle_block else header >> 3)
        read_field(4 if has_checksum else 0)
    else:
        raise WarcFormatError("not_a_frame")
    return b"".join(parts)


def _decode_frame(frame: bytes, decompressor: zstandard.ZstdDecompressor) -> dict:
    try:
        return _parse_record(decompressor.stream_reader(frame))
    except zstandard.ZstdError:
        return {"fault": "bad_frame"}
    except WarcFormatError as error:
        return {"fault": str(error)}


def _parse_record(stream: BinaryIO) -> dict:
    """Parse the headers, then read only the declared content length, reusing a single buffer."""
    block = bytearray()
    while (end := block.find(_BLANK_LINE)) < 0 and len(block) <= _MAX_HEADER_BYTES:
        if not _fill_buffer(block, stream, 2 * len(block) + _SEARCH_BYTES):
            end = len(block)
            break
    if end < 0:
        raise WarcFormatError("bad_header")
    headers = _parse_headers(block[:end])
    del block[: end + len(_BLANK_LINE)]
    if not _CONTENT_LENGTH_PATTERN.fullmatch(headers["content-length"]):
        raise WarcFormatError("bad_length")
    length = int(headers["content-length"])
    _fill_buffer(block, stream, length + len(_BLANK_LINE) + 1)
    if block[length:] != _BLANK_LINE:
        raise WarcFormatError("bad_length")
    del block[length:]

    if "warc-block-digest" in headers:
        _verify_digest(block, headers["warc-block-digest"])
    if headers["warc-type"] == "revisit":
        return {"headers": headers}
    if headers.get("content-type", "").startswith("application/http"):
        end = block.find(_BLANK_LINE)
        del block[: end + len(_BLANK_LINE) if end >= 0 else None]
    digest = _verify_digest(block, headers.get("warc-payload-digest", ""))
    return {"headers": headers, "payload": block, "payload_digest": digest}


def _fill_buffer(buffer: bytearray, stream: BinaryIO, size: int) -> bool:
    """Fill ``buffer`` in chunks up to the untrusted ``size``, and return whether it grew."""
    initial_size = len(buffer)
    while len(buffer) < size and (
        chunk := stream.read(min(size - len(buffer), _SEARCH_BYTES))
    ):
        buffer += chunk
    return len(buffer) > initial_size


def _parse_headers(data: bytes) -> dict[str, str]:
    version, *lines = _FOLDED_LINE_PATTERN.sub(
        " ", data.decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        raise WarcFormatError("bad_version")
    fields = [line.partition(":") for line in lines]
    if not all(name and colon for name, colon, _ in fields):
        raise WarcFormatError("bad_header")
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    if not all(map(headers.get, _MANDATORY_HEADERS)):
        raise WarcFormatError("missing_header")
    return headers


def _verify_digest(data: bytes, expected_digest: str) -> str:
    """Return the SHA-1 of ``data``, validating it against ``expected_digest`` if that is SHA-1."""
    digest = sha1_base32(data)
    algorithm, _, value = expected_digest.upper().partition(":")
    if (
        algorithm == "SHA1"
        and value != digest
        and value != base64.b32decode(digest).hex().upper()
    ):
        raise WarcFormatError("bad_digest")
    return digest
