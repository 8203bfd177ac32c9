"""Parse CSV dumps into raw records.

Spark's CSV source applies one column order to all files in a scan and does not report missing
columns. Each dump has its own header, so this module selects fields by name.

Both entry points return one row per record, with ``is_record`` true, and at least one row per
file. They use the same grammar, so file size does not affect the parsed records. ``flaw`` is
``missing_column`` if the file's header is incomplete, or else ``unclosed_quote`` if the file ends
inside a quoted field; the records before that field are still returned.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    bool_or,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from bugmart.functions.text import to_sql_literals
from bugmart.operators.csv_lines import (
    QUOTED_CONTENT,
    ENDS_INSIDE_QUOTES,
    reassemble_records,
)
from bugmart.operators.lookup import lookup
from bugmart.operators.sizing import break_codegen_stage
from bugmart.schema import FIELDS
from bugmart.storage import Materializer, materialize

SPLIT_BYTES = 32 * 1024 * 1024
_MIN_TASK_BYTES = 1024 * 1024

_QUOTED = f'(?:"{QUOTED_CONTENT}"?+)?+'
_BARE_CR = r"\r(?!\n|\z)"
_FIELD = rf"{_QUOTED}(?:[^,\r\n]++|{_BARE_CR})*+"
_RECORD = rf"(?=[^\r\n]|{_BARE_CR}){_FIELD}(?:,{_FIELD})*+"
_BUG_ID = r"\A[0-9]{1,18}\z"
_BYTE_ORDER_MARK = r"\A\ufeff"


def records_from_texts(
    files_df: DataFrame, is_large: Column | None = None
) -> DataFrame:
    """Parse files given as rows of ``file_name``, ``fetched_at`` and ``csv_text``.

    Files matching ``is_large`` are split into records in their original task, then rebalanced
    across all tasks for field parsing. Nothing else is shuffled.
    """
    if is_large is None:
        return _select_fields(_split_records(files_df))
    rebalanced_df = _split_records(files_df.where(is_large)).hint("rebalance")
    return _select_fields(
        _split_records(files_df.where(~is_large)).union(rebalanced_df)
    )


def records_from_lines(
    lines_df: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Parse files too large for one task from their lines. See ``reassemble_records``."""
    records_df = reassemble_records(lines_df, materializer)
    headers_df = (
        records_df.where("is_header OR text IS NULL")
        .groupBy("file_name")
        .agg(
            F.max("text").alias("header"), bool_or(isnull("text")).alias("is_unclosed")
        )
        .select(
            "file_name", "is_unclosed", _positions(col("header")).alias("positions")
        )
    )
    return _select_fields(
        lookup(records_df, materializer(headers_df), "file_name").withColumn(
            "record", F.expr("IF(is_header OR text = '', NULL, text)")
        )
    )


def get_bytes_per_task(spark: SparkSession, total_bytes: int, max_bytes: int) -> int:
    """Return the largest file size that one task can parse without becoming a straggler."""
    bytes_per_core = total_bytes // spark.sparkContext.defaultParallelism
    return min(max(bytes_per_core, _MIN_TASK_BYTES), max_bytes)


def _split_records(files_df: DataFrame) -> DataFrame:
    """Split each file into one row per data ``record``, with the header's column ``positions``."""
    text = regexp_replace("csv_text", _BYTE_ORDER_MARK, "")
    last_record = try_element_at("records", lit(-1))
    return (
        files_df.withColumn("records", regexp_extract_all(text, lit(_RECORD), 0))
        .withColumn(
            "is_unclosed", last_record.rlike(ENDS_INSIDE_QUOTES).eqNullSafe(True)
        )
        .withColumn(
            "records", F.expr("slice(records, 1, size(records) - int(is_unclosed))")
        )
        .withColumn("positions", _positions(get("records", 0)))
        .selectExpr(
            "file_name",
            "fetched_at",
            "is_unclosed",
            "positions",
            "explode_outer(slice(records, 2, size(records))) AS record",
        )
    )


def _split_fields(record: Column) -> Column:
    """Split a record into unquoted fields. Most records have no quotes and use a plain split."""
    fields = regexp_extract_all(concat(record, lit(",")), lit(f"({_QUOTED}[^,]*+),"), 1)
    return when(record.contains('"'), transform(fields, _unquote)).otherwise(
        split(record, ",")
    )


def _unquote(field: Column) -> Column:
    inner = substring(field, 2, length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"')
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def _positions(header: Column) -> Column:
    """Return the 1-based position of each expected column in a header, or 0 if it is missing."""
    expected = F.expr(f"array({to_sql_literals(field.header for field in FIELDS)})")
    # Parse the header outside the lambda to avoid reparsing it for every expected column.
    headers = array_repeat(_split_fields(header), len(FIELDS))
    return zip_with(headers, expected, array_position).cast("array<int>")


def _select_fields(records_df: DataFrame) -> DataFrame:
    exprs = [f"nullif(get(fields, positions[{n}] - 1), '')" for n in range(len(FIELDS))]
    parsed_df = records_df.withColumn(
        "fields", _split_fields(col("record"))
    ).selectExpr(
        "file_name",
        "fetched_at",
        "CASE WHEN array_contains(positions, 0) IS NOT FALSE THEN 'missing_column'"
        " WHEN is_unclosed THEN 'unclosed_quote' END AS flaw",
        "record IS NOT NULL AS is_record",
        f"try_cast(IF({exprs[0]} RLIKE r'{_BUG_ID}', {exprs[0]}, NULL) AS bigint) AS bug_id",
        *(f"{expr} AS {field.raw}" for expr, field in zip(exprs[1:], FIELDS[1:])),
    )
    return break_codegen_stage(parsed_df)
