"""CSV export of staged rows for bulk loading into another database.

The export is a plain folder with one ``snapshot=<date>`` partition per snapshot, so any tool can
read it. Each row is exported exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from bugmart.functions.dates import format_timestamp
from bugmart.schema import DATE_FIELDS, STAGED_TYPES, to_ddl
from bugmart.storage import find, materialized, register_created_path, remove_if_owned

# Standard CSV with doubled quotes. Spark's defaults would trim values, treat the backslash as an
# escape character and rewrite line endings inside quoted fields.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_EXPORT_TYPES = dict.fromkeys(STAGED_TYPES, "string") | {"bug_id": "bigint"}
_PARTITION_COLUMN = "snapshot"


def read_staging_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows exported to ``folder``, with dates as strings."""
    return _read(spark, folder).drop(_PARTITION_COLUMN)


def write_staging_files(staged_df: DataFrame, folder: str) -> None:
    """Write one partition per snapshot date, skipping those that already hold the same rows.

    A partition whose rows have changed is overwritten only if this process wrote it, because the
    library never deletes output from an earlier run. Otherwise it is left unchanged, all other
    dates are exported, and a ``FileExistsError`` then lists the partitions to remove first.
    """
    spark = staged_df.sparkSession
    string_columns = {
        field.staged: format_timestamp(col(field.staged)) for field in DATE_FIELDS
    }
    string_columns |= dict.fromkeys(
        ("snapshot_date", _PARTITION_COLUMN), col("snapshot_date").cast("string")
    )
    df = staged_df.withColumns(string_columns)
    existing_partitions = _list_exported_partitions(spark, folder)
    if not existing_partitions:
        _write(df, folder)
        return
    with materialized(df) as df:
        changed_dates = _find_changed_dates(
            df.where(col(_PARTITION_COLUMN).isin(*existing_partitions)), folder
        )
        conflicting_dates = [
            date
            for date in changed_dates
            if not remove_if_owned(spark, existing_partitions[date])
        ]
        _write(
            df.where(
                ~col(_PARTITION_COLUMN).isin(
                    list(_list_exported_partitions(spark, folder))
                )
            ),
            folder,
        )
    if conflicting_dates:
        names = ", ".join(f"{_PARTITION_COLUMN}={date}" for date in conflicting_dates)
        raise FileExistsError(
            f"To export these anew, remove them from {folder}: {names}."
        )


def _list_exported_partitions(spark: SparkSession, folder: str) -> dict[str, str]:
    """Map each exported snapshot date to its partition path."""
    names = find(spark, folder, f"{_PARTITION_COLUMN}=*")
    return {name.partition("=")[2]: f"{folder}/{name}" for name in names}


def _find_changed_dates(incoming_df: DataFrame, folder: str) -> list[str]:
    existing_df = _read(incoming_df.sparkSession, folder).where(
        col(_PARTITION_COLUMN).isin(_collect_snapshot_dates(incoming_df))
    )
    combined_df = incoming_df.withColumn("side", lit(1)).unionByName(
        existing_df.withColumn("side", lit(-1))
    )
    return _collect_snapshot_dates(
        combined_df.groupBy(incoming_df.columns)
        .agg(F.sum("side").alias("lead"))
        .where("lead != 0")
    )


def _collect_snapshot_dates(df: DataFrame) -> list[str]:
    return sorted(date for (date,) in df.select(_PARTITION_COLUMN).distinct().collect())


def _read(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.csv(
        folder, to_ddl(_EXPORT_TYPES | {_PARTITION_COLUMN: "string"}), **CSV_DIALECT
    )


def _write(df: DataFrame, folder: str) -> None:
    existing_partitions = _list_exported_partitions(df.sparkSession, folder)
    writer = (
        df.hint("rebalance", _PARTITION_COLUMN)
        .write.partitionBy(_PARTITION_COLUMN)
        .options(**CSV_DIALECT)
    )
    writer.save(folder, "csv", "append")
    for date, path in _list_exported_partitions(df.sparkSession, folder).items():
        if date not in existing_partitions:
            register_created_path(path)
