"""Clean, validate and deduplicate raw dump rows into one staged row per snapshot date and bug."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    lower,
    struct,
    when,
)

from bugmart.functions.dates import contains_date, parse_timestamp, snapshot_date
from bugmart.functions.text import MISSING_MARKERS, null_if_missing
from bugmart.operators.lookup import lookup
from bugmart.operators.sifting import key_filter, marked
from bugmart.operators.sizing import break_codegen_stage
from bugmart.schema import (
    DATE_FIELDS,
    FIELDS,
    STAGED_KEY,
    STAGED_VALUES,
    TEXT_FIELDS,
    UNKNOWN,
)
from bugmart.storage import Materializer, materialize

DIGEST = "digest"

# Broadcasting this many file names takes a few tens of MB.
BROADCAST_FILES = 500_000

# Check byte length first: it is known without scanning the value, so few need a character count.
_TOO_LONG = {
    field.raw: f"octet_length({field.raw}) > {field.limit} AND length({field.raw}) > {field.limit}"
    for field in TEXT_FIELDS
}


@dataclass(frozen=True)
class DumpFormat:
    """Parsing options for a bug tracker's dumps.

    ``markers`` are the strings that represent a missing value. ``date_formats`` are fallback Spark
    datetime patterns for dates that are not formatted as yyyy-MM-dd.
    """

    markers: Sequence[str] = MISSING_MARKERS
    date_formats: Sequence[str] = ()


DEFAULT_DUMP_FORMAT = DumpFormat()


class StagingResult(NamedTuple):
    """The outputs of ``stage_rows`` and ``find_rejected`` for the same raw input."""

    staged: DataFrame
    rejected: DataFrame


def stage_rows(
    raw: DataFrame,
    columns: Sequence[str] = STAGED_VALUES,
    notation: DumpFormat = DEFAULT_DUMP_FORMAT,
) -> DataFrame:
    """Clean and deduplicate raw rows, dropping invalid and conflicting ones.

    The result has the snapshot date, the bug ID and ``columns``. Selecting fewer columns returns
    the same rows with a smaller shuffle: see ``project_with_digest``.
    """
    return select_accepted(clean_and_deduplicate(raw, columns, notation))


def clean_and_deduplicate(
    raw: DataFrame,
    columns: Sequence[str] = STAGED_VALUES,
    notation: DumpFormat = DEFAULT_DUMP_FORMAT,
) -> DataFrame:
    """Clean raw rows, project them to ``columns`` and apply ``deduplicate_rows``."""
    return deduplicate_rows(project_with_digest(clean_rows(raw, notation), columns))


def split_staged_and_rejected(
    raw: DataFrame,
    files: DataFrame,
    keep: Materializer,
    notation: DumpFormat = DEFAULT_DUMP_FORMAT,
) -> StagingResult:
    """Split raw rows into staged and rejected rows, scanning the text columns once.

    ``files`` is the materialized output of ``arrivals``. Rows with a unique snapshot date and bug
    need no comparison, so only the keys and potential duplicates are shuffled. Only potential
    duplicates and invalid rows can be rejected, so the same pass preserves their raw values.
    """
    df = with_snapshot_date_by_file(raw, files)
    duplicate_keys = df.groupBy(*STAGED_KEY).count().where("count > 1")
    df = marked(
        df, keep(key_filter(duplicate_keys, *STAGED_KEY)), "_shared", *STAGED_KEY
    )
    df = break_codegen_stage(
        df.withColumn("_doubtful", col("_shared") | _rejection_reason().isNotNull())
    )
    raw_record = when(col("_doubtful"), struct(*raw.columns)).alias("_raw")
    cleaned = keep(
        df.select(
            *STAGED_KEY,
            *_build_cleaning_columns(notation),
            "_shared",
            "_doubtful",
            raw_record,
        )
    )

    reject_candidates = keep(cleaned.where("_doubtful").select("_shared", "_raw.*"))
    deduped = keep(
        clean_and_deduplicate(reject_candidates.where("_shared"), notation=notation)
    )
    valid_unique = cleaned.where("NOT _doubtful").select(*STAGED_KEY, *STAGED_VALUES)
    return StagingResult(
        staged=valid_unique.union(select_accepted(deduped)),
        rejected=rejected_rows(
            reject_candidates.drop("_shared"), keep(select_conflicts(deduped))
        ),
    )


def with_snapshot_date(raw: DataFrame) -> DataFrame:
    """Add ``snapshot_date``, derived from ``file_name`` and ``fetched_at``."""
    return raw.withColumn(
        "snapshot_date", snapshot_date("file_name", col("fetched_at"))
    )


def arrivals(raw: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``file_name`` and fetch date (as ``fetched_at``)."""
    return raw.selectExpr("file_name", "date(fetched_at) AS fetched_at").distinct()


def with_snapshot_date_by_file(raw: DataFrame, files: DataFrame) -> DataFrame:
    """Add ``snapshot_date`` like ``with_snapshot_date``, but parse each file name only once.

    ``files`` is the materialized output of ``arrivals``. If it is too large to broadcast, this
    falls back to parsing per row, which is cheaper than a shuffle.
    """
    if files.count() > BROADCAST_FILES:
        return with_snapshot_date(raw)
    parsed_cols = {
        "_named": snapshot_date("file_name", lit(None)),
        "_undated": ~contains_date("file_name"),
    }
    file_dates = files.select("file_name").distinct().withColumns(parsed_cols)
    return (
        raw.join(broadcast(file_dates), "file_name", "left")
        .withColumn("snapshot_date", F.expr("IF(_undated, date(fetched_at), _named)"))
        .drop(*parsed_cols)
    )


def snapshot_dates(raw: DataFrame) -> DataFrame:
    """Return each ``file_name`` with its ``snapshot_date``, without parsing the name per row."""
    return with_snapshot_date(arrivals(raw)).select("file_name", "snapshot_date")


def clean_rows(raw: DataFrame, notation: DumpFormat = DEFAULT_DUMP_FORMAT) -> DataFrame:
    """Add the snapshot date, fill missing values, lowercase, parse and rename the raw fields.

    Other columns pass through and no rows are dropped. ``fault`` holds the rejection reason, or
    null for a valid row.
    """
    record_cols = {field.raw for field in FIELDS}
    other_cols = [column for column in raw.columns if column not in record_cols]
    return with_snapshot_date(raw).select(
        *other_cols,
        *STAGED_KEY,
        *_build_cleaning_columns(notation),
        _rejection_reason().alias("fault"),
    )


def sound_rows(raw: DataFrame) -> DataFrame:
    """Return cleaned rows that pass row-level validation, including duplicates and conflicts."""
    return clean_rows(raw).where("fault IS NULL").drop("fault")


def project_with_digest(cleaned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep the staged ``columns`` and replace the rest with a 64-bit ``digest`` of all values.

    Rows that differ only in a dropped column still conflict. Digests are compared only within the
    same bug and date, so the chance of missing a conflict is 2^-64 regardless of table size.
    """
    if unknown_cols := set(columns) - set(STAGED_VALUES):
        raise ValueError(
            f"These are not staged values: {', '.join(sorted(unknown_cols))}."
        )
    dropped_cols = [name for name in STAGED_VALUES if name not in columns]
    if not dropped_cols:
        return cleaned
    # xxhash64 skips nulls, so add flags to distinguish which date is missing.
    null_flags = [f"isnull({field.staged})" for field in DATE_FIELDS]
    digest = F.expr(f"xxhash64({', '.join([*STAGED_VALUES, *null_flags])})")
    return cleaned.withColumn(DIGEST, digest).drop(*dropped_cols)


def deduplicate_rows(cleaned: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate cleaned rows by snapshot date, bug and ``extra_keys``.

    ``raw_rows`` counts each group's input rows and ``sound_rows`` its valid rows. ``agree`` says
    whether the valid rows are all equal, and is null if there are none. Equality is tested as
    min == max, so partial aggregation reduces any number of duplicates or variants to two rows per
    task before the only shuffle. Rows projected by ``project_with_digest`` are compared by digest,
    so only one of them is shuffled.
    """
    keys = ("bug_id", "snapshot_date", *extra_keys)
    value_cols = _get_value_columns(cleaned)
    struct_cols = [name for name in value_cols if name != DIGEST]
    payload = {"_whole": f"struct({', '.join(struct_cols)})"} if struct_cols else {}
    if DIGEST in value_cols:
        payload[DIGEST] = DIGEST
    comparison_col = "_whole" if len(struct_cols) == len(STAGED_VALUES) else DIGEST
    output_cols = (name if name == DIGEST else f"_whole.{name}" for name in value_cols)
    valid_exprs = (
        f"IF(fault IS NULL, {expr}, NULL) AS {name}" for name, expr in payload.items()
    )
    return (
        cleaned.selectExpr(*keys, *valid_exprs)
        .groupBy(*keys)
        .agg(
            count("*").alias("raw_rows"),
            count(comparison_col).alias("sound_rows"),
            (F.min(comparison_col) == F.max(comparison_col)).alias("agree"),
            *(F.min(name).alias(name) for name in payload),
        )
        .selectExpr(*keys, "raw_rows", "sound_rows", "agree", *output_cols)
    )


def select_accepted(deduped: DataFrame, *extra: str) -> DataFrame:
    """Select the accepted rows from ``deduplicate_rows`` output, with any ``extra`` columns."""
    staged = deduped.where("agree").drop(DIGEST)
    return staged.selectExpr(*STAGED_KEY, *_get_value_columns(staged), *extra)


def select_conflicts(deduped: DataFrame) -> DataFrame:
    """Select the keys (snapshot date and bug) whose rows have conflicting values."""
    return deduped.where("NOT agree").select(*STAGED_KEY)


def find_conflicts(raw: DataFrame) -> DataFrame:
    """Find conflicting keys without building the staged rows or shuffling any text columns."""
    return materialize(select_conflicts(clean_and_deduplicate(raw, columns=())))


def rejected_rows(raw: DataFrame, conflict_keys: DataFrame) -> DataFrame:
    """Return the full raw rows that staging rejects, with ``reason`` and ``long_columns``.

    ``conflict_keys`` is the output of ``select_conflicts`` for the same input.
    """
    conflict_flags = conflict_keys.withColumn("_conflict", lit("conflict"))
    flagged = lookup(with_snapshot_date(raw), conflict_flags, *STAGED_KEY)
    too_long = ", ".join(
        f"IF({_TOO_LONG[name]}, '{name}', NULL)" for name in sorted(_TOO_LONG)
    )
    return flagged.select(
        *raw.columns,
        coalesce(_rejection_reason(), "_conflict").alias("reason"),
        F.expr(
            f"nullif(array_join(array_compact(array({too_long})), ','), '') AS long_columns"
        ),
    ).where("reason IS NOT NULL")


def find_rejected(raw: DataFrame) -> DataFrame:
    """Return ``rejected_rows`` for callers that do not also need the staged rows."""
    return rejected_rows(raw, find_conflicts(raw))


def _build_cleaning_columns(notation: DumpFormat) -> list[Column]:
    unknown = lit(UNKNOWN)
    exprs = []
    for field in TEXT_FIELDS:
        filled = coalesce(null_if_missing(field.raw, notation.markers), unknown)
        exprs.append((lower(filled) if field.lowered else filled).alias(field.staged))
    for field in DATE_FIELDS:
        exprs.append(
            parse_timestamp(col(field.raw), notation.date_formats).alias(field.staged)
        )
    return exprs


def _get_value_columns(rows: DataFrame) -> list[str]:
    available_cols = set(rows.columns)
    return [name for name in (DIGEST, *STAGED_VALUES) if name in available_cols]


def _rejection_reason() -> Column:
    return F.expr(
        "CASE WHEN bug_id IS NULL THEN 'no_id'"
        " WHEN snapshot_date IS NULL THEN 'bad_date'"
        f" WHEN {' OR '.join(_TOO_LONG.values())} THEN 'too_long' END"
    )
