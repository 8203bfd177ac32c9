"""Atomic updates for tables stored as plain files.

Each write goes to a new folder, which is committed once Spark adds the ``_SUCCESS`` marker. Readers
therefore never see a partial write, and a job can overwrite the table that it is reading. A table
must have only one writer at a time, which a ``WriteClaim`` can enforce.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from bugmart.schema import to_ddl
from bugmart.storage import (
    find,
    new_folder_path,
    register_created_path,
    remove_if_owned,
)

FIRST_PERIOD = 0
MAX_APPENDS = 32
# Number of recent table versions kept readable for queries that are still running.
RETAINED_VERSIONS = 3

_APPEND = "append"
_OWN_PERIODS = "periods"
_FROM = "from-"

# Committed revisions, oldest first, as {revision: {folder: period}}.
Revisions = dict[str, dict[str, int]]


@dataclass(frozen=True)
class VersionedTable:
    """A table stored in ``revision=<number>-<write mode>`` folders under ``path``.

    ``period`` is an optional SQL expression that maps each row to a non-negative number, such as
    its month. If set, the table is partitioned by it, and periods can be read and overwritten
    independently. ``drafting`` returns a context manager that yields the staging folder where a
    revision is written before it is committed, as ``WriteClaim.creating`` does.
    """

    spark: SparkSession
    path: str
    schema: str
    period: str | None = None
    drafting: Callable[[str], AbstractContextManager[str]] = nullcontext

    def exists(self) -> bool:
        """Return whether the table has a committed revision."""
        return bool(find(self.spark, self.path, "revision=*/_SUCCESS"))

    def read(self, since: int = FIRST_PERIOD) -> DataFrame:
        """Read the rows from period ``since`` onward. Later writes do not affect the result."""
        return self._read(
            [folder for folder, period in self.folders().items() if period >= since]
        )

    def read_split(self, at: int) -> tuple[DataFrame, DataFrame]:
        """Return the rows before period ``at`` and the remaining rows, from the same version."""
        folders = self.folders()
        return (
            self._read([folder for folder, period in folders.items() if period < at]),
            self._read([folder for folder, period in folders.items() if period >= at]),
        )

    def read_periods(self, periods: set[int]) -> DataFrame:
        """Read the rows in the given periods."""
        return self._read(
            [folder for folder, period in self.folders().items() if period in periods]
        )

    def read_changed(self, after: int, latest: int) -> tuple[int, int, DataFrame]:
        """Return the latest revision number, a start period and the rows from that period onward.

        The start period is the earliest one rewritten after revision ``after``, capped at
        ``latest``. All three values come from the same table version.
        """
        revisions = self._revisions()
        newer_modes = [
            name.partition("-")[2]
            for name in revisions
            if _parse_revision_number(name) > after
        ]
        since = min(
            [
                latest,
                *(
                    int(mode.partition(_FROM)[2] or FIRST_PERIOD)
                    for mode in newer_modes
                ),
            ]
        )
        live_folders = (
            item
            for _, folders, _ in _resolve_live_folders(revisions)
            for item in folders.items()
        )
        df = self._read([folder for folder, period in live_folders if period >= since])
        return max(map(_parse_revision_number, revisions), default=0), since, df

    def replacing(self, since: int = FIRST_PERIOD) -> AbstractContextManager[str]:
        """Like ``replace``, but yield a folder for the caller to write the revision to."""
        return self._revising(self._next(f"{_FROM}{since}"))

    def replace(self, df: DataFrame, since: int = FIRST_PERIOD) -> DataFrame:
        """Overwrite all periods from ``since`` onward with ``df`` and return the rows read back."""
        return self._read([self._write(df, f"{_FROM}{since}")]).drop("period")

    def replace_periods(self, df: DataFrame) -> None:
        """Overwrite only the periods present in ``df``, like a dynamic partition overwrite."""
        self._write(df, _OWN_PERIODS)

    def append(
        self,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df.hint("rebalance"),
        max_appends: int = MAX_APPENDS,
    ) -> None:
        """Append ``df`` atomically.

        Once the table has ``max_appends`` folders, it is rewritten by applying ``compact`` to all
        its rows, so that a long-running stream does not accumulate a small file per batch.
        """
        if len(self.folders()) < max_appends:
            self._write(df, _APPEND)
        else:
            self.replace(compact(self.read().unionByName(df)))

    def folders(self) -> dict[str, int]:
        """Map each live data folder, relative to ``path``, to its period."""
        return dict(
            item
            for _, live_folders, _ in _resolve_live_folders(self._revisions())
            for item in live_folders.items()
        )

    def finished(self) -> list[str]:
        """Return the paths of the committed revisions, oldest first."""
        return [f"{self.path}/{name}" for name in self._revisions()]

    def expire(self, readable: int = RETAINED_VERSIONS) -> list[str]:
        """Delete the folders that are not referenced by the last ``readable`` table versions.

        Only folders written by this process are deleted. The others are returned for the table's
        operator to delete. Files that are not part of a revision are never touched.
        """
        return [
            path
            for path in self.unneeded(readable)
            if not remove_if_owned(self.spark, path)
        ]

    def unneeded(self, readable: int = RETAINED_VERSIONS) -> list[str]:
        """Return the folders that are not referenced by the last ``readable`` table versions."""
        if readable < 1:
            raise ValueError("The latest state must stay readable.")
        revisions = self._revisions()
        oldest_retained = dict(
            list(revisions.items())[: max(len(revisions) - readable + 1, 0)]
        )
        obsolete_paths = []
        for revision, live_folders, is_tombstone in _resolve_live_folders(
            oldest_retained
        ):
            superseded = (
                revisions[revision].keys() - live_folders.keys()
                if live_folders or is_tombstone
                else [revision]
            )
            obsolete_paths += [f"{self.path}/{folder}" for folder in superseded]
        return sorted(obsolete_paths)

    def _revisions(self) -> Revisions:
        paths = find(self.spark, self.path, "revision=*/{_SUCCESS,period=*}")
        entries = [path.split("/") for path in paths]
        committed = sorted(
            (folder for folder, name in entries if name == "_SUCCESS"),
            key=_parse_revision_number,
        )
        revisions = {
            folder: {} if self.period else {folder: FIRST_PERIOD}
            for folder in committed
        }
        for folder, name in entries:
            if folder in revisions and name != "_SUCCESS":
                revisions[folder][f"{folder}/{name}"] = int(
                    name.removeprefix("period=")
                )
        return revisions

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, self.schema)
        paths = [f"{self.path}/{folder}" for folder in folders]
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, mode: str) -> str:
        revision = self._next(mode)
        with self._revising(revision) as folder:
            write_periods(df, folder, self.period)
        return revision

    def _next(self, mode: str) -> str:
        number = (
            max(
                map(_parse_revision_number, find(self.spark, self.path, "revision=*")),
                default=0,
            )
            + 1
        )
        return f"revision={number:06d}-{mode}"

    @contextmanager
    def _revising(self, revision: str) -> Iterator[str]:
        with self.drafting(f"{self.path}/{revision}") as folder:
            yield folder
        register_created_path(f"{self.path}/{revision}")


def write_periods(
    df: DataFrame, folder: str, period: str | None, gather: bool = True
) -> None:
    """Write one revision to ``folder``, partitioned by the ``period`` expression if given."""
    if period:
        partitioned_df = df.selectExpr("*", f"{period} AS period")
        # Without rebalancing by period, every task may write a small file to every partition.
        partitioned_df = (
            partitioned_df.hint("rebalance", "period") if gather else partitioned_df
        )
        writer = partitioned_df.write.partitionBy("period")
    else:
        writer = df.write
    writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(
        folder
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer knows is empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{schema}>>)) LIMIT 0")


def publish(df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Overwrite the table ``name`` with ``df`` and return the rows read back.

    Without ``output_dir``, the table is written to a new folder in the shared working folder.
    """
    folder = output_dir or new_folder_path(df.sparkSession, "output")
    return VersionedTable(
        df.sparkSession, f"{folder}/{name}", to_ddl(dict(df.dtypes))
    ).replace(df)


def is_published(spark: SparkSession, name: str, output_dir: str) -> bool:
    """Return whether the table ``name`` has been published in ``output_dir``."""
    return bool(find(spark, f"{output_dir}/{name}", "revision=*/_SUCCESS"))


def read_published(spark: SparkSession, name: str, output_dir: str) -> DataFrame:
    """Read the latest published revision of the table ``name`` in ``output_dir``."""
    path = f"{output_dir}/{name}"
    committed = [
        entry.partition("/")[0] for entry in find(spark, path, "revision=*/_SUCCESS")
    ]
    if not committed:
        raise FileNotFoundError(f"No table has been published at {path}.")
    return spark.read.parquet(f"{path}/{max(committed, key=_parse_revision_number)}")


def _resolve_live_folders(
    revisions: Revisions,
) -> Iterator[tuple[str, dict[str, int], bool]]:
    """Yield each revision, newest first, with its live folders and whether it acts as a tombstone.

    A folder is live until a later revision overwrites it. A revision acts as a tombstone while its
    name is the only record that some periods were overwritten.
    """
    replaced_periods, replaced_from = set(), math.inf
    for revision, folders in reversed(revisions.items()):
        live_folders = {
            folder: period
            for folder, period in folders.items()
            if period < replaced_from and period not in replaced_periods
        }
        mode = revision.partition("-")[2]
        since = int(mode.removeprefix(_FROM)) if mode.startswith(_FROM) else math.inf
        yield revision, live_folders, since < replaced_from
        replaced_from = min(replaced_from, since)
        if mode == _OWN_PERIODS:
            replaced_periods.update(folders.values())


def _parse_revision_number(revision: str) -> int:
    return int(revision.removeprefix("revision=").partition("-")[0])
