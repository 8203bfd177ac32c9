"""A star-schema warehouse with ten dimensions and one fact table, stored under one folder.

All state lives in that folder, so any session can reopen the warehouse. Dimensions are
append-only. Facts are partitioned by the month in which their validity ended, with current rows
in the last partition. A load atomically rewrites the partitions from its earliest snapshot onward
and leaves older ones untouched. See ``layout`` for the file layout within a partition.

Every write requires a ``WriteClaim``. If two writers overlap, the earlier one fails.
"""

from __future__ import annotations

import copy
import hashlib
import re
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from bugmart.functions.text import to_sql_literals
from bugmart.model.star import Star
from bugmart.operators.dimensions import build_unknown_member
from bugmart.schema import (
    DIMENSIONS,
    FACT_TABLE,
    FACT_TYPES,
    NAME_DIMENSIONS,
    UNKNOWN_KEY,
    WAREHOUSE_TYPES,
    Dimension,
    to_ddl,
    get_dimension_roles,
)
from bugmart.session import side_by_side
from bugmart.sources.claims import WriteClaim, list_abandoned_drafts, claimed
from bugmart.sources.fact_revision import FactRevision, plan_history_merge
from bugmart.sources.revisions import (
    FIRST_PERIOD,
    RETAINED_VERSIONS,
    VersionedTable,
    create_empty_df,
)
from bugmart.storage import (
    qualify_path,
    find,
    get_max_sequence_number,
    make_folder,
    remove_if_owned,
)

CURRENT_PERIOD = 999999
HISTORY_PERIOD = (
    f"IF(is_current, {CURRENT_PERIOD},"
    f" least(greatest(start_date_id, end_date_id, 0) div 100, {CURRENT_PERIOD - 1}))"
)

# Audit columns for each fact: the run that last wrote it, that run's action, the source file, and
# whether it replaced an earlier fact with the same bug and start date.
AUDIT_TYPES = {
    "run_no": "int",
    "action": "string",
    "file_name": "string",
    "replaced": "boolean",
}

# Counter for the maximum fact key imported from an existing warehouse.
INHERITED_FACTS = "inherited_facts"

LOAD_LOG_TYPES = {
    "snapshot_date": "date",
    "inserted_rows": "bigint",
    "closed_rows": "bigint",
    "run_no": "int",
}

_LOAD_LOG = "load_log"
_FACT_FILES = f"{FACT_TABLE}_revisions"


def history_period(date_key: int) -> int:
    """Return the earliest history partition that can contain rows valid on the given date."""
    return date_key // 100


def is_warehouse(spark: SparkSession, location: str) -> bool:
    """Return whether a warehouse has been created at ``location``."""
    return get_max_sequence_number(spark, location, "generation") > 0


class Warehouse:
    """A warehouse stored at ``location``, with its tables registered in ``database`` for SQL."""

    def __init__(
        self, spark: SparkSession, location: str, database: str | None = None
    ) -> None:
        self.spark = spark
        self.location = qualify_path(spark, location)
        digest = hashlib.sha256(self.location.encode()).hexdigest()
        self.database = database or f"bugmart_{digest[:16]}"
        self._generation = (
            get_max_sequence_number(spark, self.location, "generation") or 1
        )
        self._claim: WriteClaim | None = None
        self._uncopied: DataFrame | None = None

    @property
    def folder(self) -> str:
        """The folder of the current generation's tables. ``drop`` starts a new generation."""
        return f"{self.location}/generation-{self._generation}"

    def exists(self) -> bool:
        """Return whether ``create`` has completed."""
        return self.fact_table.exists()

    @contextmanager
    def claimed(self) -> Iterator[Warehouse]:
        """Acquire the exclusive write claim and yield a warehouse instance that holds it.

        Data read in the block is still current when a write commits. If another writer acquires
        the claim, further writes raise ``ClaimLostError`` without committing anything. The claim
        is reentrant: calling this on the yielded instance yields the same writer.
        """
        if self._claim:
            yield self
            return
        with claimed(self.spark, self._claims) as claim:
            self._generation = (
                get_max_sequence_number(self.spark, self.location, "generation") or 1
            )
            writer = copy.copy(self)
            writer._claim = claim
            yield writer

    def create(self, stored: Star | None = None) -> Warehouse:
        """Create the database and tables if they are missing, and initialize a new warehouse.

        A new warehouse imports the rows of ``stored``, and each dimension without key 0 gets an
        Unknown member. Calling this again after a failure completes the initialization. Otherwise
        it only reopens the warehouse, without interrupting a running load.
        """
        if self.exists():
            self._declare_tables()
            self._show_facts()
            return self
        with self.creating(stored):
            return self

    @contextmanager
    def creating(self, stored: Star | None = None) -> Iterator[Warehouse]:
        """Combine ``claimed`` and ``create`` with a load so imported facts are written only once.

        The facts of ``stored`` are read from their source until the block rewrites facts or exits.
        """
        self._create_database()
        with self.claimed() as writer:
            writer._declare_tables()
            if writer.exists():
                writer._show_facts()
            else:
                writer._take_over(stored)
            yield writer
            if writer._uncopied is not None:
                with writer.revising() as revision:
                    revision.write(revision.history.facts)

    def drop(self) -> Warehouse:
        """Drop any existing tables. Their files remain in the previous generation's folder."""
        self._create_database()
        with self.claimed():
            self._drop_tables()
            self._generation = (
                get_max_sequence_number(self.spark, self.location, "generation") + 1
            )
            make_folder(self.spark, self.folder)
        return self

    def table(self, name: str) -> DataFrame:
        """Refresh and read a dimension or the fact table through the catalog."""
        self.spark.catalog.refreshTable(f"{self.database}.{name}")
        return self.spark.table(f"{self.database}.{name}")

    def star(self) -> Star:
        """Return the star schema for analytical queries.

        ``is_current`` is set as a literal based on each row's partition, so Spark prunes all
        history partitions from queries on current rows.
        """
        history_df, current_df = self.fact_table.read_split(at=CURRENT_PERIOD)
        facts_df = current_df.withColumn("is_current", lit(True)).union(
            history_df.withColumn("is_current", lit(False))
        )
        return Star(facts_df.drop(*AUDIT_TYPES), self.dimension)

    def dimension(self, dimension: Dimension) -> DataFrame:
        """Read a dimension's current members. Later appends do not affect the result."""
        schema = to_ddl(WAREHOUSE_TYPES[dimension.table])
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{dimension.table}"
        )

    def add_members(self, dimension: Dimension, df: DataFrame) -> None:
        """Append rows to a dimension."""
        types = WAREHOUSE_TYPES[dimension.table]
        folder = f"{self.folder}/{dimension.table}"
        typed_df = df.toDF(*types).select(
            *(F.col(col).cast(dtype) for col, dtype in types.items())
        )
        with self.claimed() as writer, writer._claim.adding_to(folder) as staging_path:
            typed_df.write.parquet(staging_path)
        self.spark.catalog.refreshTable(f"{self.database}.{dimension.table}")

    @property
    def fact_table(self) -> VersionedTable:
        """The versioned fact table, for reads only. Use ``revising`` to write to it."""
        return self.side_table(
            _FACT_FILES, to_ddl(FACT_TYPES | AUDIT_TYPES), HISTORY_PERIOD
        )

    def facts(self, since: int = FIRST_PERIOD) -> DataFrame:
        """Read the facts from partition ``since`` onward, including audit columns."""
        if self._uncopied is not None:
            return self._uncopied.where(f"{HISTORY_PERIOD} >= {since}")
        return self.fact_table.read(since)

    def load_log(self) -> DataFrame:
        """Return one row per snapshot load. The log is committed atomically with the facts."""
        log_df = self._stored_log()
        return (
            create_empty_df(self.spark, to_ddl(LOAD_LOG_TYPES))
            if log_df is None
            else log_df
        )

    @contextmanager
    def revising(
        self, since: int = FIRST_PERIOD, snapshot_sizes: Collection[int] = ()
    ) -> Iterator[FactRevision]:
        """Yield a revision that atomically replaces ``facts(since)`` and the load log on exit.

        ``snapshot_sizes`` are the sizes of the incoming snapshots, used to plan the merge.
        """
        with self.claimed() as writer, writer.fact_table.replacing(since) as folder:
            table = writer.fact_table
            history = plan_history_merge(
                table, writer.facts(since), since, snapshot_sizes, self.database
            )
            revision = FactRevision(
                history, writer._stored_log(), folder, table, self.database
            )
            if writer._uncopied is not None and since > FIRST_PERIOD:
                revision.settled = writer._uncopied.where(f"{HISTORY_PERIOD} < {since}")
            yield revision
            if revision.last_key is None:
                raise RuntimeError(
                    "A revision must write its facts, even if there are none."
                )
            if revision.load_log is not None:
                revision.load_log.coalesce(1).write.parquet(f"{folder}/{_LOAD_LOG}")
            writer.record(FACT_TABLE, revision.last_key)
        writer._uncopied = None
        writer._show_facts()

    def unneeded(self, readable: int = RETAINED_VERSIONS) -> list[str]:
        """List the fact and load log folders not referenced by the last ``readable`` versions."""
        folders = self.fact_table.unneeded(readable)
        partly_referenced = set(self.fact_table.finished()[:-readable]).difference(
            folders
        )
        return sorted([*folders, *self._logs_in(partly_referenced)])

    def expire(self, readable: int = RETAINED_VERSIONS) -> list[str]:
        """Delete the superseded facts and logs left by each load, like ``VersionedTable.expire``.

        Return the expired folders that this process could not delete.
        """
        return [
            path
            for path in self.unneeded(readable)
            if not remove_if_owned(self.spark, path)
        ]

    def leftovers(self) -> list[str]:
        """List the folders of dropped generations and the staging folders of abandoned writes."""
        generations = (
            f"{self.location}/generation-{n}" for n in range(1, self._generation)
        )
        dropped = [folder for folder in generations if find(self.spark, folder, "*")]
        return dropped + list_abandoned_drafts(self.spark, self._claims)

    def side_table(
        self, name: str, schema: str, period: str | None = None
    ) -> VersionedTable:
        """Return an auxiliary table, such as a log, that shares the warehouse tables' lifecycle."""
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", schema, period, self._drafting
        )

    def counter(self, name: str) -> int:
        """Return the high-water mark recorded under ``name``, or 0 if there is none.

        A table's new keys must be greater than its counter.
        """
        return get_max_sequence_number(self.spark, f"{self.folder}/counters", name)

    def record(self, name: str, value: int) -> None:
        """Advance a persistent counter to at least ``value``."""
        with self.claimed() as writer:
            writer._claim.check()
            make_folder(self.spark, f"{self.folder}/counters/{name}-{value}")

    @property
    def _claims(self) -> str:
        return f"{self.location}/claims"

    @contextmanager
    def _drafting(self, target: str) -> Iterator[str]:
        with self.claimed() as writer, writer._claim.creating(target) as staging_path:
            yield staging_path

    def _stored_log(self) -> DataFrame | None:
        folders = self._logs_in(self.fact_table.finished()[-1:])
        return (
            self.spark.read.schema(to_ddl(LOAD_LOG_TYPES)).parquet(*folders)
            if folders
            else None
        )

    def _logs_in(self, revisions: Iterable[str]) -> list[str]:
        return [
            f"{path}/{_LOAD_LOG}"
            for path in revisions
            if find(self.spark, path, _LOAD_LOG)
        ]

    def _declare_tables(self) -> None:
        self._create_database()
        if self._catalog_is_stale():
            self._drop_tables()
        for dimension in DIMENSIONS:
            self._create_table(
                dimension.table, to_ddl(WAREHOUSE_TYPES[dimension.table])
            )
        partition_clause = "PARTITIONED BY (revision string, period int)"
        self._create_table(_FACT_FILES, self.fact_table.schema, partition_clause)

    def _take_over(self, stored: Star | None) -> None:
        """Populate a new warehouse's dimensions and track the facts that are pending import."""
        tasks = [
            partial(self._fill_dimension, dimension, stored) for dimension in DIMENSIONS
        ]
        if stored:
            tasks.append(partial(self._reserve_keys, stored.facts))
        side_by_side(self.spark, *tasks)
        facts_df = (
            stored.facts if stored else create_empty_df(self.spark, to_ddl(FACT_TYPES))
        )
        audit_columns = {
            name: lit(None).cast(dtype) for name, dtype in AUDIT_TYPES.items()
        }
        self._uncopied = facts_df.withColumns(audit_columns)

    def _create_database(self) -> None:
        """Create the database if missing. Raise ``ValueError`` if it exists at another location."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {to_sql_literals([self.location])}"
        )
        location = unquote(self.spark.catalog.getDatabase(self.database).locationUri)
        if qualify_path(self.spark, location) != self.location:
            raise ValueError(
                f"The database {self.database} is already in use at {location}."
            )

    def _catalog_is_stale(self) -> bool:
        """Return whether the catalog points to a generation that another session has dropped."""
        catalog = self.spark.catalog
        table = f"{self.database}.{_FACT_FILES}"
        return (
            catalog.tableExists(table)
            and catalog.getTable(table).description != self.folder
        )

    def _drop_tables(self) -> None:
        self.spark.sql(f"DROP VIEW IF EXISTS {self.database}.{FACT_TABLE}")
        for name in (_FACT_FILES, *(dimension.table for dimension in DIMENSIONS)):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.database}.{name}")

    def _create_table(self, name: str, schema: str, partition_clause: str = "") -> None:
        folder = f"{self.folder}/{name}"
        make_folder(self.spark, folder)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.database}.{name} ({schema})"
            f" USING parquet {partition_clause} LOCATION {to_sql_literals([folder])}"
            f" COMMENT {to_sql_literals([self.folder])}"
        )

    def _fill_dimension(self, dimension: Dimension, stored: Star | None) -> None:
        members_df = build_unknown_member(self.spark, dimension)
        if stored:
            imported_df = stored.dimension(dimension)
            lacks_unknown = imported_df.where(
                f"{dimension.key} = {UNKNOWN_KEY}"
            ).isEmpty()
            members_df = imported_df.union(members_df) if lacks_unknown else imported_df
        if find(self.spark, f"{self.folder}/{dimension.table}", "*.parquet"):
            members_df = members_df.join(
                self.dimension(dimension), dimension.key, "left_anti"
            )
        self.add_members(dimension, members_df)

    def _reserve_keys(self, facts_df: DataFrame) -> None:
        """Prevent reuse of the keys in imported facts, including orphaned foreign keys."""
        key_columns = {
            dimension.table: ", ".join(
                role.key for role in get_dimension_roles(dimension)
            )
            for dimension in NAME_DIMENSIONS
        } | dict.fromkeys((FACT_TABLE, INHERITED_FACTS), "bug_fact_key")
        max_key_exprs = (
            f"max(greatest({columns}, 0))" for columns in key_columns.values()
        )
        for name, max_key in zip(
            key_columns, facts_df.selectExpr(*max_key_exprs).collect()[0]
        ):
            self.record(name, max_key or 0)

    def _show_facts(self) -> None:
        """Point the catalog's fact view at the live partitions and unregister stale ones."""
        table = f"{self.database}.{_FACT_FILES}"
        folders = self.fact_table.folders().keys()
        registered = {
            name for (name,) in self.spark.sql(f"SHOW PARTITIONS {table}").collect()
        }
        if folders - registered:
            add_clauses = " ".join(_to_partition_clauses(folders - registered))
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {add_clauses}")
        live_partitions = to_sql_literals(folders or [""])
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.database}.{FACT_TABLE} AS"
            f" SELECT {', '.join(FACT_TYPES)} FROM {table}"
            f" WHERE concat('revision=', revision, '/period=', period) IN ({live_partitions})"
        )
        if registered - folders:
            # The table is external, so dropping partitions does not delete their files.
            drop_clauses = ", ".join(_to_partition_clauses(registered - folders))
            self.spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {drop_clauses}")


def _to_partition_clauses(folders: Iterable[str]) -> list[str]:
    clause = r"PARTITION (revision='\1', period=\2)"
    return [re.sub("revision=(.+)/period=(.+)", clause, folder) for folder in folders]
