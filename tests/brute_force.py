"""Pure Python reference implementations of the file and page jobs, using standard library parsers."""

from __future__ import annotations

import csv
import datetime
import io
import re
from collections.abc import Iterable
from html.parser import HTMLParser

from bugmart.functions.text import MISSING_MARKERS
from bugmart.schema import DATE_FIELDS, FIELDS, NAME_COLUMNS, TEXT_FIELDS


def dumps(files: Iterable[dict]) -> list[dict]:
    """Return the ``dump_files`` rows that are snapshots, in load order."""
    snapshots = (
        file
        for file in files
        if re.fullmatch(r"tracker-dump-.*\.csv", file["file_name"])
    )
    return sorted(snapshots, key=lambda file: file["file_name"])


def records(file: dict) -> list[dict]:
    """Parse a dump file into raw records."""
    header, *rows = _parse_csv_rows(file)
    result = []
    for row in rows:
        values_by_header = dict(zip(header, row))
        record = {
            field.raw: values_by_header.get(field.header) or None for field in FIELDS
        }
        is_valid_id = re.fullmatch("[0-9]{1,18}", record["bug_id"] or "")
        result.append(
            record | {"bug_id": int(record["bug_id"]) if is_valid_id else None}
        )
    return result


def snapshot_date(file: dict) -> datetime.date | None:
    """Return the date in the file name (None if invalid), or the fetch date if the name has none."""
    date_match = re.search("[0-9]{4}-[0-9]{2}-[0-9]{2}", file["file_name"])
    timestamp = (
        _parse_timestamp(date_match.group()) if date_match else file["fetched_at"]
    )
    return timestamp and timestamp.date()


def verdict(file: dict) -> str:
    """Return the file's first validation error, or ``ok`` if it is valid."""
    rows = records(file)
    if snapshot_date(file) is None:
        return "bad_date"
    if any(field.header not in _parse_csv_rows(file)[0] for field in FIELDS):
        return "missing_column"
    if any(row["bug_id"] is None for row in rows):
        return "bad_id"
    if any(
        len(row[field.raw] or "") > field.limit for row in rows for field in TEXT_FIELDS
    ):
        return "too_long"
    if len({tuple(_clean_record(row).values()) for row in rows}) > len(
        {row["bug_id"] for row in rows}
    ):
        return "conflict"
    return "ok"


def compute_expected_facts(files: Iterable[dict]) -> list[dict]:
    """Return the expected fact rows, with dimension names, after loading the files in order."""
    versions = {}
    for file in files:
        for row in map(_clean_record, records(file)):
            versions[row["bug_id"], snapshot_date(file)] = row | {
                "file_name": file["file_name"]
            }
    facts, next_start = [], {}
    for (bug_id, start), row in sorted(versions.items(), reverse=True):
        end = (
            next_start[bug_id] - datetime.timedelta(days=1)
            if bug_id in next_start
            else None
        )
        next_start[bug_id] = start
        date_values = {
            "snapshot_date": start,
            "end_date": end,
            "start_date_id": _key(start),
            "end_date_id": end and _key(end),
            "is_current": end is None,
            "date_submitted_id": _key(row["date_submitted"]),
            "date_updated_id": _key(row["date_updated"]),
        }
        facts.append(
            row
            | date_values
            | {name: row[name].lower().rstrip(" ") for name in NAME_COLUMNS}
        )
    return facts


def links(html: str | None) -> list[str]:
    """Extract the links from the first table of an HTML page."""
    parser = _FirstTableParser()
    parser.feed(html or "")
    return parser.links


class _FirstTableParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.links = []
        self.depth = 0
        self.is_over = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "table" and not self.is_over:
            self.depth += 1
        if tag == "a" and self.depth:
            self.links += [value or "" for name, value in attrs if name == "href"][:1]

    def handle_endtag(self, tag: str) -> None:
        if tag == "table" and self.depth:
            self.depth -= 1
            self.is_over = self.depth == 0


def _parse_csv_rows(file: dict) -> list[list[str]]:
    buffer = io.StringIO(file["csv_text"].removeprefix("\ufeff"), newline="")
    return [row for row in csv.reader(buffer) if row] or [[]]


def _clean_record(record: dict) -> dict:
    row = {"bug_id": record["bug_id"]}
    for field in TEXT_FIELDS:
        value = record[field.raw]
        value = "Unknown" if value is None or value in MISSING_MARKERS else value
        row[field.staged] = value.lower() if field.lowered else value
    return row | {
        field.staged: _parse_timestamp(record[field.raw] or "") for field in DATE_FIELDS
    }


def _parse_timestamp(text: str) -> datetime.datetime | None:
    for pattern in ("%Y-%m-%d", "%Y-%m-%d %H:%M", "%Y-%m-%d %H:%M:%S"):
        try:
            timestamp = datetime.datetime.strptime(text, pattern)
        except ValueError:
            continue
        if timestamp.strftime(pattern) == text:
            return timestamp
    return None


def _key(day: datetime.date | None) -> int:
    return int(f"{day:%Y%m%d}") if day else 0
