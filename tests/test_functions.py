"""Tests for column expressions on typical and edge-case values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.functions import col, expr

from bugmart.functions import dates, numbers, text


def evaluate(spark, column, values, kind="string"):
    """Evaluate ``column`` on a DataFrame whose column ``x`` holds ``values`` of type ``kind``."""
    df = spark.createDataFrame([(value,) for value in values], f"x {kind}")
    return [row[0] for row in df.select(column).collect()]


def test_only_exact_missing_markers_become_null(spark):
    valid = ["none", "N/a", "-", " ", "NA ", "Unknown"]
    missing = [None, *text.MISSING_MARKERS]
    assert len(text.MISSING_MARKERS) == 19
    assert evaluate(spark, text.null_if_missing("x"), valid + missing) == valid + [
        None
    ] * len(missing)


def test_missing_markers_support_quotes_and_backslashes(spark):
    column = text.null_if_missing("x", ["don't know", "\\N"])
    assert evaluate(spark, column, ["don't know", "\\N", "N/A", ""]) == [
        None,
        None,
        "N/A",
        None,
    ]


def test_match_form_ignores_case_and_trailing_spaces_only(spark):
    names = ["ÉLODIE  ", " Mo", "mo\t", " "]
    assert evaluate(spark, text.match_form("x"), names) == ["élodie", " mo", "mo\t", ""]


def test_os_family_uses_first_matching_rule(spark):
    families = {
        "": "Unknown",
        "unknown": "Unknown",
        "unknown linux": "Linux",
        "darwin": "macOS",
        "cygwin on ubuntu": "Windows",
        "opensuse": "Linux",
        "haiku": "Other",
    }
    assert evaluate(spark, text.os_family(col("x")), families) == list(
        families.values()
    )


def test_parse_timestamp_accepts_only_supported_formats(spark):
    expected = {
        "2024-02-29": dt.datetime(2024, 2, 29),
        "2025-03-09 02:30": dt.datetime(2025, 3, 9, 2, 30),
        "2025-12-31 23:59:59": dt.datetime(2025, 12, 31, 23, 59, 59),
    } | dict.fromkeys(
        [
            "2025-02-29",
            "0000-01-01",
            "2025-1-1",
            "2024-11",
            " 2025-01-01",
            "2025-01-01\n",
            None,
        ]
        + [
            "2025-01-01 24:00",
            "2025-01-01 10:00:60",
            "2025-01-01T10:00",
            "2025-01-01 10",
            "today",
        ]
    )
    assert evaluate(spark, dates.parse_timestamp(col("x")), expected) == list(
        expected.values()
    )


def test_parse_timestamp_accepts_custom_formats(spark):
    column = dates.parse_timestamp(col("x"), ["dd.MM.yyyy"])
    assert evaluate(spark, column, ["31.03.2025", "soon"]) == [
        dt.datetime(2025, 3, 31),
        None,
    ]


def test_format_timestamp_does_not_shift_time_zone(spark):
    dst_gap_timestamp = dt.datetime(2025, 3, 9, 2, 30, 0, 5)
    formatted = evaluate(
        spark,
        dates.format_timestamp(col("x")),
        [dst_gap_timestamp, None],
        "timestamp_ntz",
    )
    assert formatted == ["2025-03-09 02:30:00", None]


def test_snapshot_date_uses_first_date_in_file_name_or_arrival_date(spark):
    column = dates.snapshot_date("x", expr("TIMESTAMP_NTZ '2025-12-01 23:59:00'"))
    names = [
        "a-2025-10-06-of-2025-10-13.csv",
        "latest.csv",
        "2025-13-45-2025-10-06",
        "0000-01-01",
    ]
    expected = [dt.date(2025, 10, 6), dt.date(2025, 12, 1), None, None]
    assert evaluate(spark, column, names) == expected


def test_date_from_key_matches_python_date(spark):
    def parse_date_key(key):
        try:
            return dt.date(key // 10000, key // 100 % 100, key % 100)
        except (ValueError, OverflowError):
            return None

    keys = [*range(20239900, 20251400), 0, 101, 10101, -20250101, 99991231, 100000101]
    keys += [2**63 - 1, -(2**63)]
    assert evaluate(spark, dates.date_from_key("x"), keys, "bigint") == list(
        map(parse_date_key, keys)
    )


def test_date_keys_handle_month_and_year_boundaries(spark):
    days = [dt.date(2024, 3, 1), dt.date(2025, 1, 1), None]
    assert evaluate(spark, dates.previous_day_key("x"), days, "date") == [
        20240229,
        20241231,
        None,
    ]
    assert evaluate(spark, dates.date_key_or_unknown("x"), days, "date") == [
        20240301,
        20250101,
        0,
    ]


def test_ratio_is_zero_without_a_denominator_and_null_without_a_numerator(spark):
    pairs = [(1, 4), (None, 4), (1, None), (1, 0), (None, None)]
    column = numbers.ratio(col("x.a"), col("x.b"))
    assert evaluate(spark, column, pairs, "struct<a bigint, b bigint>") == [
        0.25,
        None,
        0,
        0,
        0,
    ]


def test_number_formatting_rounds_half_up(spark):
    column = numbers.format_decimal(col("x"), 1)
    assert evaluate(spark, column, [1234.25, 247 / 20, 12.0], "double") == [
        "1234.3",
        "12.4",
        "12.0",
    ]
    fractions = [0.075, 23 / 160, 1.0, 1e-9, None]
    percentages = evaluate(spark, numbers.format_percent(col("x")), fractions, "double")
    assert percentages == ["7.50%", "14.38%", "100.00%", "0.00%", None]
