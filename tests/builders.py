"""Builders for test rows and tables, with defaults so that tests specify only relevant values."""

from __future__ import annotations

import csv
import datetime
import io
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bugmart.schema import FIELDS, NAME_KEYS, to_ddl
from bugmart.sources.tables import TABLE_TYPES

ARRIVAL_TIME = datetime.datetime(2025, 12, 1, 8, 30)
HEADERS = [field.header for field in FIELDS]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def raw_row(bug_id: int | None, day: str = "2025-10-06", **values: object) -> dict:
    """Build a raw dump row for the snapshot dated ``day``."""
    defaults = {
        "file_name": f"tracker-dump-{day}.csv",
        "fetched_at": ARRIVAL_TIME,
        "bug_id": bug_id,
        "project": "App",
        "reporter": "ann",
        "date_submitted": "2025-09-01",
        "updated": "2025-09-02",
        "summary": "Crash",
        "status": "new",
        "resolution": "open",
    }
    return defaults | values


def make_fact(
    key: int, bug_id: int, start: int, end: int | None = None, **values: object
) -> dict:
    """Build a stored fact row, which defaults to current unless ``end`` is set."""
    defaults = {
        "bug_fact_key": key,
        "bug_id": bug_id,
        "start_date_id": start,
        "end_date_id": end,
        "is_current": end is None,
        "summary": "Stored",
        **dict.fromkeys(("date_submitted_id", "date_updated_id", *NAME_KEYS), 0),
    }
    return defaults | values


def csv_text(
    rows: Iterable[dict], headers: Sequence[str] = HEADERS, **dialect: object
) -> str:
    """Serialize raw rows as a CSV dump with the given headers."""
    raw_names = {field.header: field.raw for field in FIELDS}
    buffer = io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(headers)
    writer.writerows(
        [row.get(raw_names.get(header)) for header in headers] for row in rows
    )
    return buffer.getvalue()


def make_dump_file(file_name: str, text: str) -> dict:
    """Build a ``dump_files`` row."""
    return {"file_name": file_name, "fetched_at": ARRIVAL_TIME, "csv_text": text}


def make_arrow_table(table_name: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table with the named table's schema, filling missing values with null."""
    column_types = TABLE_TYPES[table_name]
    records = [
        row if isinstance(row, dict) else dict(zip(column_types, row)) for row in rows
    ]
    schema = pa.schema(
        {column: _ARROW_TYPES[dtype] for column, dtype in column_types.items()}
    )
    return pa.Table.from_pylist(records, schema)


def make_df(
    spark: SparkSession, table_name: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame with the named table's schema."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), to_ddl(TABLE_TYPES[table_name])
    )


def write_tables(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLE_TYPES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, text_by_name: dict[str, str]) -> str:
    """Write text files to a download directory."""
    folder.mkdir(exist_ok=True)
    for name, text in text_by_name.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()
