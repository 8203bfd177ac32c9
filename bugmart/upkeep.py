"""In-place warehouse maintenance. Each step is idempotent, and readers never see partial writes."""

from __future__ import annotations

import datetime
import logging
from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, nullif, regexp_extract

from bugmart.functions.dates import is_date_in, to_date_key
from bugmart.loader import quarantine, verdict_log
from bugmart.operators import versioning
from bugmart.operators.foreign_keys import find_orphaned_keys, build_placeholder_rows
from bugmart.schema import DIMENSIONS
from bugmart.sources.folder_listing import with_disk_usage
from bugmart.sources.revisions import RETAINED_VERSIONS, VersionedTable
from bugmart.sources.warehouse import Warehouse, history_period
from bugmart.storage import find, materialize, scratch

logger = logging.getLogger(__name__)


def withdraw(warehouse: Warehouse, day: datetime.date) -> None:
    """Roll back a bad snapshot. Dimension members it added are kept, as their keys may be in use.

    The same commit removes the snapshot from the load log, so it no longer counts as loaded.
    """
    with warehouse.revising(
        history_period(to_date_key(day - datetime.timedelta(days=1)))
    ) as revision:
        remaining_df = versioning.withdraw(revision.history.facts, day)
        metrics = revision.write(
            remaining_df, extended=count_if(col("action") == "extended")
        )
        revision.load_log = warehouse.load_log().where(
            ~is_date_in("snapshot_date", [day])
        )
    logger.info(
        "Snapshot %s withdrawn: %d earlier rows extended.",
        day,
        metrics.get("extended", 0),
    )


def repair(warehouse: Warehouse) -> None:
    """Drop duplicate and undated versions, then recompute all end dates and current flags.

    Loads never cause these inconsistencies, but an imported history may contain them.
    """
    with warehouse.revising() as revision:
        versions_df = versioning.get_full_versions(revision.history.facts)
        revision.write(
            versioning.rebuild_validity_intervals(versions_df).drop("copies")
        )


def reorganize(warehouse: Warehouse) -> None:
    """Rewrite the full history in a file layout suited to its size, without changing any facts.

    Loads optimize only the partitions they rewrite, so run this after significant growth.
    """
    with warehouse.revising() as revision:
        revision.write(revision.history.facts)


def restore_missing_members(warehouse: Warehouse) -> None:
    """Add a placeholder member for each orphaned foreign key so dimension joins drop no facts."""
    with warehouse.claimed() as writer, scratch(warehouse.spark) as materializer:
        star = writer.star()
        orphaned_keys_df = materializer(find_orphaned_keys(star.facts, star.tables()))
        counts = dict(orphaned_keys_df.groupBy("dimension").count().collect())
        for dimension in DIMENSIONS:
            if dimension.name in counts:
                writer.add_members(
                    dimension, build_placeholder_rows(orphaned_keys_df, dimension)
                )
                logger.info(
                    "%d members of %s restored.",
                    counts[dimension.name],
                    dimension.table,
                )


def expire(warehouse: Warehouse, readable: int = RETAINED_VERSIONS) -> list[str]:
    """Expire old versions of the facts, quarantine and logs. See ``VersionedTable.expire``."""
    tables = (warehouse, quarantine(warehouse), verdict_log(warehouse))
    return [folder for table in tables for folder in table.expire(readable)]


def build_storage_report(
    warehouse: Warehouse, readable: int = RETAINED_VERSIONS
) -> DataFrame:
    """Return each warehouse ``folder`` with its ``state``, size and ``share`` of total bytes.

    The state is ``live`` for current table data, ``recent`` for data that readers of the last
    ``readable`` versions may still be using, ``superseded`` for older versions, and ``leftover``
    for dropped generations and incomplete writes. The last two have ``is_needed`` set to false
    and are safe to delete. Folder sizes are computed on the executors.
    """
    states = {
        f"{warehouse.folder}/{dimension.table}": "live" for dimension in DIMENSIONS
    }
    states |= _classify_folders(warehouse.fact_table, warehouse.unneeded(readable))
    for table in (quarantine(warehouse), verdict_log(warehouse)):
        states |= _classify_folders(table, table.unneeded(readable))
    states |= dict.fromkeys(warehouse.leftovers(), "leftover")
    rel_paths = [uri.removeprefix(f"{warehouse.location}/") for uri in states]
    listing = pa.table(
        {"uri": list(states), "folder": rel_paths, "state": list(states.values())}
    )
    usage_df = materialize(with_disk_usage(warehouse.spark.createDataFrame(listing)))
    return usage_df.select(
        "folder",
        nullif(
            regexp_extract("folder", "^generation-[0-9]+/([^/]+)", 1), lit("")
        ).alias("table_name"),
        "state",
        col("state").isin("live", "recent").alias("is_needed"),
        "files",
        "bytes",
        (col("bytes") / usage_df.select(F.sum("bytes")).scalar()).alias("share"),
    )


def _classify_folders(
    table: VersionedTable, expired_folders: Collection[str]
) -> dict[str, str]:
    """Split a table's revisions into non-overlapping folders and map each to its storage state."""
    revisions = table.finished()
    states = dict.fromkeys(expired_folders, "superseded")
    live_folders = {f"{table.path}/{folder}" for folder in table.folders()}
    for revision in (path for path in revisions if path not in states):
        subfolders = find(table.spark, revision, "[a-z]*") if table.period else []
        for folder in [f"{revision}/{subfolder}" for subfolder in subfolders] or [
            revision
        ]:
            is_live = folder in live_folders or revision == revisions[-1]
            states.setdefault(folder, "live" if is_live else "recent")
    return states
