"""Tests for listing a folder and reading its files on the executors."""

from __future__ import annotations

import os
from bugmart.sources.folder_listing import list_folder, with_lines
from tests.builders import write_files
from tests.comparing import collect_sorted


def test_matching_files_are_listed_once_regardless_of_name_or_size(spark, tmp_path):
    included = {"empty.csv": "", "a b%20+[1]{2}é.txt": "xy", "08:00.csv": "z"}
    included |= {f"{n}.csv": "x" * n for n in range(50)}
    excluded = {"other.bak": "", ".part.csv": "", "_log.csv": "", "upper.CSV": ""}
    folder = tmp_path / "our 100% dumps"
    write_files(folder, included | excluded)
    (folder / "folder.csv").mkdir()
    listing_df = list_folder(spark, f"file:{folder}", "*.{csv,txt}")
    assert collect_sorted(listing_df, "name", "size") == sorted(
        (n, len(text)) for n, text in included.items()
    )


def test_each_line_is_read_once_regardless_of_block_size(spark, tmp_path):
    lines = [b"first\r", b"", b"", b"x" * 70, b"\xff\xfe", b"last"]
    data = b"\xef\xbb\xbf" + b"\n".join(lines)
    (tmp_path / "file").write_bytes(data)
    for block_size in (1, 2, 10, 11, 1000):
        blocks_df = spark.range(0, len(data), block_size, 2).selectExpr(
            "'file' AS name", "id AS block"
        )
        assert [
            row.line
            for row in with_lines(blocks_df, f"file:{tmp_path}", block_size).collect()
        ] == lines
