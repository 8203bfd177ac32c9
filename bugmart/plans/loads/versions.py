"""Jobs that build SCD Type 2 history from staged rows, incrementally or as a backfill."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    nullifzero,
    when,
    zeroifnull,
)

from bugmart.functions.dates import date_key, is_date_in
from bugmart.functions.numbers import format_percent
from bugmart.functions.text import match_form
from bugmart.loader import load_next_snapshot
from bugmart.model.attributes import RESOLVED
from bugmart.operators.ranking import get_max_row_per_group
from bugmart.operators.staging import with_snapshot_date, snapshot_dates, stage_rows
from bugmart.operators.versioning import VERSION_KEY, backfill
from bugmart.plans.ingest.staging import stage_dump_rows
from bugmart.plans.loads.warehouse import (
    CHANGED_FACT_COLUMNS,
    named_facts,
    open_warehouse,
)
from bugmart.schema import STAGED_KEY
from bugmart.session import side_by_side
from bugmart.sources.revisions import publish
from bugmart.sources.tables import read_star, read_table
from bugmart.storage import Materializer, scratch


def scd2_apply_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the next weekly snapshot to a copy of the stored tables as a single SCD2 merge.

    The next snapshot is the earliest one after the latest start date. Its new names and dates are
    added to the dimensions first. The copy is a warehouse, so rerunning on it applies the following
    week. Returns every fact with its dimension names and how the snapshot changed it.
    """
    warehouse = open_warehouse(spark, warehouse_dir)
    source_star = read_star(spark, data_dir)
    with warehouse.claimed() as writer, scratch(
        spark
    ) as materializer, ExitStack() as exit_stack:
        facts = writer.facts() if writer.exists() else source_star.facts
        staged_df, _ = side_by_side(
            spark,
            partial(
                _stage_next_snapshot,
                read_table(spark, data_dir, "dump_rows"),
                facts,
                materializer,
            ),
            partial(exit_stack.enter_context, writer.creating(source_star)),
        )
        load_next_snapshot(writer, staged_df)
    return named_facts(warehouse, *CHANGED_FACT_COLUMNS)


def scd2_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = (
        "summary",
        "assignee_name",
        "status_name",
        "resolution_name",
    ),
) -> DataFrame:
    """Write the SCD2 history of all pending snapshots in one job, regardless of arrival order.

    ``columns`` lists the staged columns to include in each version.
    """
    history_df = backfill(stage_dump_rows(spark, data_dir, columns)).select(
        *VERSION_KEY, "end_date_id", "is_current", "version_no", *columns
    )
    return publish(history_df, "bug_history", output_dir)


def correction_rate_from_dumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the correction rate of each product version, computed directly from the raw dumps.

    Each bug is counted once, using its latest record.
    """
    bug_states_df = stage_dump_rows(
        spark, data_dir, ["product_version_name", "resolution_name"]
    ).select(
        *STAGED_KEY,
        match_form("product_version_name").alias("product_version_name"),
        match_form("resolution_name").isin(*RESOLVED).alias("is_resolved"),
    )
    report_df = (
        get_max_row_per_group(bug_states_df, per=["bug_id"], by=["snapshot_date"])
        .groupBy("product_version_name")
        .agg(
            count("*").alias("bugs_created"),
            nullifzero(count_if("is_resolved")).alias("bugs_resolved"),
        )
        .withColumn("correction_rate", expr("bugs_resolved / bugs_created"))
        .withColumn("rate_label", format_percent(col("correction_rate")))
    )
    return publish(report_df, "correction_rate", output_dir)


def _stage_next_snapshot(
    raw: DataFrame, facts: DataFrame, keep: Materializer
) -> DataFrame:
    """Stage the first snapshot after the latest start date, skipping any with no valid rows."""
    max_start_date_id = facts.select(zeroifnull(F.max("start_date_id"))).scalar()
    pending_date = when(
        date_key("snapshot_date") > max_start_date_id, col("snapshot_date")
    )
    files_by_day = snapshot_dates(raw).withColumn("day", pending_date).groupBy("day")
    file_ranges = files_by_day.agg(F.min("file_name"), F.max("file_name")).collect()
    for day, min_file_name, max_file_name in sorted(
        row for row in file_ranges if row.day
    ):
        # Filter on the day's file name range because, unlike the date, it allows data skipping.
        candidates_df = with_snapshot_date(
            raw.where(col("file_name").between(min_file_name, max_file_name))
        )
        snapshot_df = candidates_df.where(is_date_in("snapshot_date", [day])).drop(
            "snapshot_date"
        )
        staged_df = keep(stage_rows(snapshot_df))
        if not staged_df.isEmpty():
            return staged_df
    return stage_rows(raw.where("false"))
