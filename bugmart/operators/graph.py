"""Graph algorithms on an edge list with the columns ``src`` and ``dst``.

Intermediate results are checkpointed to shared storage, so losing an executor costs at most a few
iterations and the query plan does not grow with the iteration count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from bugmart.operators.lookup import Lookup, lookup, lookup_all
from bugmart.storage import Materializer, materialize

LINKS_PER_TASK = 500_000
LINKS_PER_SHARD = 100_000
CHECKPOINT_INTERVAL = 5

_BIDIRECTIONAL_EDGES_EXPR = (
    "stack(2, src, dst, true, dst, src, false) AS (node, other, leaves)"
)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the output of ``component_labels`` with the ``size`` of each node's component."""
    labels = component_labels(materialize(_to_undirected_edges(edges, "src", "dst")))
    sizes = materialize(labels.groupBy("component").agg(count("*").alias("size")))
    return lookup(labels, sizes, "component", uses="size").select(
        "node", "component", "size"
    )


def component_labels(edges: DataFrame, keep: Materializer = materialize) -> DataFrame:
    """Label each ``node`` of a materialized edge list with the smallest node in its ``component``.

    Edges are treated as undirected, and a self-loop only declares the node.

    Uses graph contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): nodes that select the same neighbour by hash are merged. The graph shrinks geometrically,
    so even a long chain takes a logarithmic number of iterations. Once at most ``LINKS_PER_TASK``
    edges remain, further iterations are not worth their overhead and a single task finishes.
    """
    mappings: list[DataFrame] = []
    while edges.count() > LINKS_PER_TASK:
        mappings.append(keep(_select_min_hash_neighbours(edges, step=len(mappings))))
        lookups = [
            Lookup(mappings[-1].toDF(col, f"new_{col}"), [col])
            for col in ("src", "dst")
        ]
        relabelled_edges = lookup_all(edges, lookups).where("new_src != new_dst")
        edges = keep(_to_undirected_edges(relabelled_edges, "new_src", "new_dst"))
    labels = keep(_find_min_reachable_nodes(edges))
    if not mappings:
        return labels.toDF("node", "component")

    # Propagate labels in reverse, so each mapping is joined only to the smaller one after it.
    for mapping in reversed(mappings):
        joined_df = lookup(mapping, labels.toDF("label", "final"), "label")
        labels = keep(joined_df.selectExpr("node", "coalesce(final, label) AS label"))
    min_ids = labels.groupBy("label").agg(
        F.min("node").alias("component"), count("*").alias("n")
    )
    return keep(
        lookup(labels, keep(min_ids), "label", uses="n").select("node", "component")
    )


def page_rank(edges: DataFrame, num_iterations: int, damping: float) -> DataFrame:
    """Return each ``node`` with its ``links_in``, ``links_out`` and PageRank ``score``.

    Runs ``num_iterations`` iterations from uniform scores. Duplicate edges add weight, and dangling
    nodes distribute their score across all nodes.

    Teleport and dangling mass goes to a pool shared equally by all nodes. The pool is modelled as
    a virtual node, so each iteration is one join and one aggregation, with no global sum.
    """
    weighted = materialize(edges.groupBy("src", "dst").agg(count("*").alias("weight")))
    nodes = materialize(
        weighted.selectExpr(_BIDIRECTIONAL_EDGES_EXPR, "weight")
        .groupBy("node")
        .agg(
            F.expr("sum(IF(leaves, 0, weight)) AS links_in"),
            F.expr("sum(IF(leaves, weight, 0)) AS links_out"),
            F.expr(f"count_if(leaves) div {LINKS_PER_SHARD} + 1 AS shards"),
        )
    )
    n_nodes = max(nodes.count(), 1)
    transitions = materialize(_build_transitions(weighted, nodes, n_nodes, damping))

    single_row_df = edges.sparkSession.range(1, numPartitions=1)
    ranks = single_row_df.selectExpr(
        *_pool_node_columns(n_nodes, "node", "shards"), "1D AS mass"
    )
    for iteration in range(1, num_iterations + 1):
        ranks = (
            ranks.selectExpr(
                "node AS holder", "mass", "explode(sequence(0, shards - 1)) AS part"
            )
            .join(transitions, F.expr("holder <=> src AND part = shard"))
            .groupBy("node", "shards")
            .agg(F.expr("sum(mass * share) AS mass"))
        )
        if iteration % CHECKPOINT_INTERVAL == 0 or iteration == num_iterations:
            ranks = materialize(ranks)
    pool_mass = ranks.where("node IS NULL").select("mass").scalar()
    return nodes.join(ranks, "node", "left").select(
        "node",
        "links_in",
        "links_out",
        (zeroifnull("mass") + pool_mass / n_nodes).alias("score"),
    )


def _to_undirected_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    cols_sql = f"{src_col}, {dst_col}"
    return edges.selectExpr(
        f"least({cols_sql}) AS src", f"greatest({cols_sql}) AS dst"
    ).distinct()


def _select_min_hash_neighbours(pairs: DataFrame, step: int) -> DataFrame:
    """Select the neighbour with the smallest hash as each node's new ``label``.

    On odd steps a node can select itself, which guarantees progress. On even steps it does so only
    if it has no neighbours, which merges all the leaves of a hub at once.
    """
    expr = f"coalesce(min_by(other, IF(other = node, NULL, xxhash64(other, {step}))), node)"
    if step % 2:
        expr = (
            f"IF(xxhash64(node, {step}) < min(xxhash64(other, {step})), node, {expr})"
        )
    return (
        pairs.selectExpr(_BIDIRECTIONAL_EDGES_EXPR)
        .groupBy("node")
        .agg(F.expr(expr).alias("label"))
    )


def _find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Return each ``node`` of a small graph with its smallest reachable node as ``label``."""

    def label_components(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_arrays = (np.array([batch["src"], batch["dst"]]) for batch in batches)
        endpoints = np.hstack([np.empty((2, 0), np.int64), *edge_arrays])
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        parents = np.arange(len(nodes))
        while np.not_equal(
            *(roots := parents[node_indices.reshape(endpoints.shape)])
        ).any():
            np.minimum.at(parents, roots.max(axis=0), roots.min(axis=0))
            while (parents != parents[parents]).any():
                parents = parents[parents]
        yield pa.record_batch({"node": nodes, "label": nodes[parents]})

    return edges.coalesce(1).mapInArrow(label_components, "node long, label long")


def _build_transitions(
    weighted: DataFrame, nodes: DataFrame, size: int, damping: float
) -> DataFrame:
    """Compute the transition probability (``share``) from each ``src`` to each target ``node``.

    The outgoing transitions of high-degree nodes are sharded. Each transition carries its target's
    shard count in ``shards``.
    """
    sources = nodes.selectExpr("node AS src", "links_out", "shards AS src_shards")
    lookups = [
        Lookup(sources, ["src"]),
        Lookup(nodes.selectExpr("node AS dst", "shards"), ["dst"]),
    ]
    edge_transitions = lookup_all(weighted, lookups).selectExpr(
        "src",
        "src_shards",
        "dst AS node",
        "shards",
        f"{damping}D * weight / links_out AS share",
    )
    teleport_transitions = sources.selectExpr(
        "src",
        "src_shards",
        *_pool_node_columns(size, "node", "shards"),
        f"IF(links_out = 0, 1, 1 - {damping}D) AS share",
    )
    node_transitions = edge_transitions.unionByName(teleport_transitions)
    # The pool is shared equally by all nodes, so its transition probabilities are their mean.
    pool_transitions = (
        node_transitions.groupBy("node", "shards")
        .agg((F.sum("share") / size).alias("share"))
        .selectExpr("*", *_pool_node_columns(size, "src", "src_shards"))
    )
    return node_transitions.unionByName(pool_transitions).selectExpr(
        "src", "pmod(xxhash64(node), src_shards) AS shard", "share", "node", "shards"
    )


def _pool_node_columns(size: int, node: str, shards: str) -> list[str]:
    """Return SQL for the virtual pool node: a null id and enough shards to reach every node."""
    return [f"bigint(NULL) AS {node}", f"{size // LINKS_PER_SHARD + 1}L AS {shards}"]
