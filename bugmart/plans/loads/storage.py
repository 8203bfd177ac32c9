"""Jobs that maintain the storage layout of the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from bugmart import upkeep
from bugmart.loader import load_rows
from bugmart.plans.loads.warehouse import open_warehouse
from bugmart.schema import FACT_TABLE, FACT_TYPES, to_ddl
from bugmart.session import side_by_side
from bugmart.sources import layout as layouts
from bugmart.sources.revisions import RETAINED_VERSIONS, VersionedTable
from bugmart.sources.tables import read_repartitioned, read_star
from bugmart.storage import new_folder_path


def reorganize_fact_storage(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int = 2025,
    bug_id: int | None = None,
) -> DataFrame:
    """Rewrite the fact table for efficient reads by year or bug, then run three queries on it.

    The copy uses the same layout as warehouse periods. The ``request`` column labels each query:
    ``all``, ``year`` for the facts submitted in ``year``, or ``bug`` for the history of ``bug_id``.
    ``bug_id`` defaults to the bug with the most rows, with ties broken by lowest ID.
    """
    facts = read_star(spark, data_dir).facts
    schema = to_ddl(FACT_TYPES)
    table = VersionedTable(
        spark, f"{output_dir or new_folder_path(spark, 'output')}/{FACT_TABLE}", schema
    )

    def rewrite_facts() -> DataFrame:
        layout = layouts.choose_layout(spark, facts.count())
        with table.replacing() as folder:
            layouts.write_clustered(
                layouts.repartition_for_write(facts, layout), folder, layout
            )
        return layouts.read_buckets(spark, folder, schema, layout.buckets)

    clustered_df, target_bug_id = side_by_side(
        spark,
        rewrite_facts,
        lambda: _find_most_versioned_bug(facts) if bug_id is None else bug_id,
    )

    def query_facts(request: str, condition: str) -> DataFrame:
        return clustered_df.where(condition).select(
            lit(request).alias("request"), *FACT_TYPES
        )

    year_filter = (
        f"date_submitted_id BETWEEN {year * 10000 + 101} AND {year * 10000 + 1231}"
    )
    return (
        query_facts("all", "true")
        .union(query_facts("year", year_filter))
        .union(
            query_facts(
                "bug",
                "false" if target_bug_id is None else f"bug_id = {int(target_bug_id)}",
            )
        )
    )


def expire_superseded(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    retained_versions: int = RETAINED_VERSIONS,
) -> DataFrame:
    """Load pending snapshots one week at a time, then report which folders readers no longer need.

    Returns the result of ``upkeep.build_storage_report``. Nothing is deleted. Fully loaded
    snapshots are skipped, so on an up-to-date warehouse this only builds the report.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    raw_df = read_repartitioned(spark, data_dir, "dump_rows")
    source_star = read_star(spark, data_dir)
    load_rows(warehouse, raw_df, source_star, skip_finished=True, dates_per_step=1)
    return upkeep.build_storage_report(warehouse, retained_versions)


def _find_most_versioned_bug(facts: DataFrame) -> int | None:
    top_row = facts.groupBy("bug_id").count().orderBy(desc("count"), "bug_id").first()
    return top_row.bug_id if top_row else None
