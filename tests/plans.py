"""Helpers for inspecting the physical plans of DataFrames."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame


def get_operators_above_scans(df: DataFrame, folder: str) -> list[list[str]]:
    """Return the ancestor operator names for each file scan of ``folder``."""
    plan = df._jdf.queryExecution().executedPlan()
    return [
        ancestors
        for scan, ancestors in _find_scans(plan, [])
        if folder in _get_scan_root_path(scan)
    ]


def get_scanned_columns(df: DataFrame, folder: str) -> list[list[str]]:
    """Return the columns read by each file scan of ``folder``."""
    scans = (
        scan for scan, _ in _find_scans(df._jdf.queryExecution().executedPlan(), [])
    )
    return [
        list(scan.schema().fieldNames())
        for scan in scans
        if folder in _get_scan_root_path(scan)
    ]


def count_scanned_rows(df: DataFrame) -> int:
    """Execute the query and return the total number of rows output by its file scans."""
    df.collect()
    scans = _find_scans(df._jdf.queryExecution().executedPlan(), [])
    return sum(scan.metrics().apply("numOutputRows").value() for scan, _ in scans)


def get_fixed_partition_counts(df: DataFrame) -> set[int]:
    """Return the partition counts of shuffles that adaptive query execution cannot coalesce."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return set(map(int, re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)))


def _find_scans(node, ancestors: list[str]) -> Iterator[tuple]:
    node_type = node.getClass().getSimpleName()
    if node_type == "FileSourceScanExec":
        yield node, ancestors
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _find_scans(node.executedPlan(), ancestors)
    elif node_type.endswith("QueryStageExec"):
        yield from _find_scans(node.plan(), ancestors)
    for i in range(node.children().size()):
        yield from _find_scans(node.children().apply(i), [*ancestors, node_type])


def _get_scan_root_path(scan) -> str:
    return scan.relation().location().rootPaths().head().toString()
