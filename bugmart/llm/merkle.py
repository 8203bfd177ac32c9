"""Merkle manifest of a dataset, with inclusion proofs for its rows.

Each row is a leaf. The leaves of a group, such as a language, form a tree whose root is the
group's subroot. The subroots form a top tree whose root commits to the whole dataset.

Proofs are built as Octopus multiproofs (Aumasson and Endignoux, 2018). The requested leaves are
split into batches of adjacent leaves. Each batch finds the minimal set of nodes it cannot derive,
fetches them in one join, hashes the shared internal nodes, and expands each leaf's path locally.
The paths, which are many times the size of the tree, are therefore never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    zeroifnull,
)

from bugmart.llm.corpus import working_storage
from bugmart.llm.merkle_nodes import (
    ADDRESS_COLUMNS,
    TOP_TREE_ID,
    Forest,
    iter_parent_levels,
    expand_multiproof,
    proof_node_addresses,
)
from bugmart.operators.lookup import Lookup, lookup, lookup_all
from bugmart.operators.numbering import number_rows
from bugmart.storage import Materializer, materialize

DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
ARITY = 8
# Maximum leaves per multiproof, and roughly the largest block of nodes hashed between shuffles.
BATCH_LEAVES = 4096

_NODE_SCHEMA = "tree long, level long, index long, width long, digest string"
_LEAF_COLUMNS = ("tree", "index", "width", "leaf")


@dataclass(frozen=True)
class Manifest:
    """Merkle trees over the ``columns`` of a dataset. ``root`` is None for an empty dataset.

    ``leaves`` holds each row's ``doc_id``, ``leaf`` digest, ``tree``, ``index`` in that tree and
    the tree's ``width``. ``nodes`` holds the ``digest`` at every address above the leaves.
    """

    leaves: DataFrame
    nodes: DataFrame
    columns: tuple[str, ...]
    forest: Forest
    root: str | None

    def save(self, folder: str) -> None:
        """Write the manifest to a new folder, header last so a partial write cannot be loaded."""
        self.leaves.write.parquet(f"{folder}/leaves")
        self.nodes.write.parquet(f"{folder}/nodes")
        header = self.leaves.sparkSession.createDataFrame(
            [(list(self.columns), *self.forest, self.root)],
            "columns array<string>, trees long, arity int, root string",
        )
        header.coalesce(1).write.parquet(f"{folder}/header")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Manifest:
        """Load the manifest saved in ``folder``."""
        columns, num_trees, arity, root = spark.read.parquet(f"{folder}/header").first()
        leaves, nodes = (
            spark.read.parquet(f"{folder}/{name}") for name in ("leaves", "nodes")
        )
        return cls(leaves, nodes, tuple(columns), Forest(num_trees, arity), root)


def leaf_digest(columns: Sequence[str]) -> Column:
    """Return the SHA-256 of a row, encoding each value as ``<bytes>:<value>`` and null as ``-``."""
    strings = (col(name).cast("string") for name in columns)
    length_prefixed = (
        concat(octet_length(text).cast("string"), lit(":"), text) for text in strings
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def build(
    docs: DataFrame,
    group_col: str = "lang",
    columns: Sequence[str] = DOCUMENT_COLUMNS,
    arity: int = ARITY,
    batch_leaves: int = BATCH_LEAVES,
) -> Manifest:
    """Build a manifest over ``columns`` of all rows, with one tree per value of ``group_col``.

    Leaves are sorted by ``doc_id`` and trees by the bytes of their group, both ascending with nulls
    first. Each level is hashed in chunks of ``arity`` nodes (the last may be shorter) until one
    node remains. Rows with the same id, including exact duplicates, each get a leaf, ordered by
    digest. Unlike elsewhere, null text is distinct from empty text. Text of any length is hashed in
    full during the scan, so only digests are shuffled. An empty table has no root.
    """
    if not 2 <= arity <= batch_leaves:
        raise ValueError(
            "A node needs at least two children, and a batch room for all of them."
        )
    group_key = coalesce(concat(lit("+"), col(group_col).cast("string")), lit(""))
    with working_storage(docs.sparkSession) as materializer:
        hashed = docs.select(
            "doc_id", group_key.alias("group"), leaf_digest(columns).alias("leaf")
        )
        leaves, num_trees = _assign_leaf_positions(materializer(hashed), materializer)
        group_nodes = _build_upper_levels(
            _leaves_to_nodes(leaves), arity, batch_leaves, materializer
        )
        subroots = materializer(
            group_nodes.union(_leaves_to_nodes(leaves))
            .where("width = 1")
            .selectExpr(
                f"{TOP_TREE_ID}L AS tree",
                "0L AS level",
                "tree AS index",
                f"{num_trees}L",
                "digest",
            )
            .toDF(*group_nodes.columns)
        )
        top_nodes = subroots.union(
            _build_upper_levels(subroots, arity, batch_leaves, materializer)
        )
        root = top_nodes.where("width = 1").agg(F.max("digest")).first()[0]
        nodes = materialize(
            group_nodes.union(top_nodes).drop("width").hint("rebalance")
        )
    return Manifest(leaves, nodes, tuple(columns), Forest(num_trees, arity), root)


def build_multiproofs(
    manifest: Manifest, leaves: DataFrame, batch_leaves: int = BATCH_LEAVES
) -> tuple[DataFrame, DataFrame]:
    """Return the given rows of ``manifest.leaves`` with a ``batch`` id, and each batch's proof nodes.

    This is the compact format for verifying many rows. Batches are split by row count, so their
    size stays bounded no matter how often the same leaf is requested.
    """
    forest = manifest.forest

    def build_node_requests(batch: pa.Table) -> pa.Table:
        addresses = proof_node_addresses(batch, forest)
        columns = [[batch["batch"][0].as_py()] * len(addresses)]
        columns += [
            [address[i] for address in addresses] for i in range(len(ADDRESS_COLUMNS))
        ]
        return pa.table(
            [pa.array(column, pa.int64()) for column in columns],
            ["batch", *ADDRESS_COLUMNS],
        )

    numbered = number_rows(
        leaves, "batch", ["tree", "index", *leaves.drop(*_LEAF_COLUMNS).columns]
    )
    batches = numbered.withColumn("batch", expr(f"(batch - 1) div {batch_leaves}"))
    node_requests = (
        batches.select("batch", "tree", "index", "width")
        .groupBy("batch")
        .applyInArrow(
            build_node_requests, "batch long, tree long, level long, index long"
        )
    )
    nodes = manifest.nodes.union(_leaves_to_nodes(manifest.leaves).drop("width"))
    # Nearly every batch requests the nodes closest to the root, which makes them hot join keys.
    return batches, lookup(
        materialize(node_requests), nodes, *ADDRESS_COLUMNS, how="inner"
    )


def build_proofs(
    manifest: Manifest,
    leaves: DataFrame | None = None,
    batch_leaves: int = BATCH_LEAVES,
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``path`` to the given rows of ``manifest.leaves`` (default: all).

    The path has one step per level from the leaf to the root, holding the concatenated digests of
    the siblings ``before`` and ``after`` the node. Extra columns of ``leaves`` pass through.
    """
    leaves = manifest.leaves if leaves is None else leaves
    forest = manifest.forest
    batches, proof_nodes = build_multiproofs(manifest, leaves, batch_leaves)
    leaf_dtypes = leaves.dtypes

    def expand_batch(batch: pa.Table, nodes: pa.Table) -> pa.Table:
        return pa.table(
            {name: batch[name] for name, _ in leaf_dtypes}
            | expand_multiproof(batch, nodes, forest)
        )

    schema = "".join(f"`{name}` {dtype}, " for name, dtype in leaf_dtypes)
    schema += (
        "subroot string, root string, path array<struct<before: string, after: string>>"
    )
    cogrouped = batches.groupBy("batch").cogroup(proof_nodes.groupBy("batch"))
    return cogrouped.applyInArrow(expand_batch, schema)


def folded_root(leaf: Column | str, path: Column | str) -> Column:
    """Recompute the root from a leaf digest and its proof path."""
    return aggregate(
        path,
        leaf,
        lambda digest, step: sha2(concat(step["before"], digest, step["after"]), 256),
    )


def verify(
    manifest: Manifest, docs: DataFrame, batch_leaves: int = BATCH_LEAVES
) -> DataFrame:
    """Verify each row of ``docs`` against the manifest, which may cover a larger dataset.

    Returns the ``doc_id``, the recorded ``leaf``, ``subroot``, ``root`` and ``path``, the
    ``folded_root`` recomputed from the row's current values and that path, and a ``verified`` flag.
    A row is matched to a leaf by digest, falling back to the first leaf with its id (null-safe).
    Unmatched rows are not verified and have nulls in the remaining columns. Duplicate rows are
    preserved.
    """
    first_leaf = F.min(struct(*_LEAF_COLUMNS))
    join_key = struct("doc_id").alias("key")
    by_digest = manifest.leaves.groupBy(col("leaf").alias("shown")).agg(
        first_leaf.alias("equal")
    )
    by_id = manifest.leaves.groupBy(join_key).agg(first_leaf.alias("first"))
    with working_storage(docs.sparkSession) as materializer:
        hashed = materializer(
            docs.select(join_key, leaf_digest(manifest.columns).alias("shown"))
        )
        joined = materialize(
            lookup_all(hashed, [Lookup(by_digest, ["shown"]), Lookup(by_id, ["key"])])
            .select("key.doc_id", "shown", coalesce("equal", "first").alias("place"))
            .select("doc_id", "shown", "place.*")
        )
    proofs = build_proofs(
        manifest, joined.where("leaf IS NOT NULL"), batch_leaves
    ).select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        "path",
        folded_root("shown", "path").alias("folded_root"),
    )
    unmatched = joined.where("leaf IS NULL").select("doc_id")
    is_verified = (col("folded_root") == lit(manifest.root)).eqNullSafe(True)
    return proofs.unionByName(unmatched, allowMissingColumns=True).withColumn(
        "verified", is_verified
    )


def _assign_leaf_positions(
    hashed: DataFrame, materializer: Materializer
) -> tuple[DataFrame, int]:
    """Return ``Manifest.leaves`` and the tree count. One range sort distributes even skewed groups."""
    numbered = number_rows(
        hashed, "position", ["group", "doc_id", "leaf"], keep=materializer
    )
    group_sizes = numbered.groupBy("group").agg(
        F.min("position").alias("start"), count("*").alias("width")
    )
    groups = materializer(
        number_rows(materializer(group_sizes), "tree", ["start"], keep=materializer)
    )
    leaves = lookup(numbered, groups, "group", uses="width").selectExpr(
        "doc_id", "leaf", "tree - 1 AS tree", "position - start AS index", "width"
    )
    return materialize(leaves), groups.count()


def _leaves_to_nodes(leaves: DataFrame) -> DataFrame:
    return leaves.selectExpr("tree", "0L AS level", "index", "width", "leaf AS digest")


def _build_upper_levels(
    nodes: DataFrame, arity: int, max_block_size: int, materializer: Materializer
) -> DataFrame:
    """Build all nodes above level 0 of the given trees, computing several levels per shuffle."""
    block_height = max(
        n for n in range(max_block_size.bit_length()) if arity**n <= max_block_size
    )

    def hash_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                tree, level, start, level_width, digests = (
                    column[i].as_py() for column in batch.columns
                )
                parent_levels = islice(
                    iter_parent_levels(start, level_width, digests, arity), block_height
                )
                rows = [
                    (tree, parent_level, index, width, digest)
                    for parent_level, (first_index, width, parent_digests) in enumerate(
                        parent_levels, level + 1
                    )
                    for index, digest in enumerate(parent_digests, first_index)
                ]
                yield pa.record_batch(
                    list(map(list, zip(*rows))), [*ADDRESS_COLUMNS, "width", "digest"]
                )

    node_dfs, level = [nodes.where("false")], 0
    max_width = nodes.agg(zeroifnull(F.max("width"))).first()[0]
    block_start = expr(f"index - index % {arity**block_height} AS start")
    ordered_digests = sort_array(collect_list(struct("index", "digest")))["digest"]
    while arity**level < max_width:
        frontier = nodes.where(f"level = {level} AND width > 1")
        blocks = frontier.groupBy("tree", "level", block_start, "width").agg(
            ordered_digests.alias("digests")
        )
        nodes, level = (
            materializer(blocks.mapInArrow(hash_blocks, _NODE_SCHEMA)),
            level + block_height,
        )
        node_dfs.append(nodes)
    return reduce(DataFrame.union, node_dfs)
