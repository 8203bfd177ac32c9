"""Weekly job for report filters: load the dumps, then refresh the slice summaries."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from bugmart.loader import load_rows
from bugmart.model.summarize import TOTAL
from bugmart.plans.loads.warehouse import open_warehouse
from bugmart.plans.reports.exploration import DEFAULT_SLICES
from bugmart.slice_store import SliceStore
from bugmart.sources.tables import read_repartitioned, read_star
from bugmart.storage import new_folder_path


def load_and_count_slices(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    output_dir: str | None = None,
    slices: Mapping[str, Mapping[str, Any]] = DEFAULT_SLICES,
) -> DataFrame:
    """Load the pending dumps and compute exact slice counts from incrementally refreshed summaries.

    The summaries in ``output_dir`` serve queries while the load runs. Afterwards they are rebuilt
    only for the months that the load rewrote. The result is as in ``exact_slice_counts``.
    """
    warehouse = open_warehouse(spark, warehouse_dir).create(read_star(spark, data_dir))
    store = SliceStore(spark, output_dir or new_folder_path(spark, "output"))
    store.refresh(warehouse)
    load_rows(warehouse, read_repartitioned(spark, data_dir, "dump_rows"))
    store.refresh(warehouse)
    return store.count(slices, by=["project_name"], subtotals=TOTAL)
