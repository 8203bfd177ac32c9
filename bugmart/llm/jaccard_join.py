"""Exact Jaccard similarity join and clustering on word shingles, without a cross join.

Identical shingle sets are deduplicated first. The distinct sets are indexed by token-combination
prefixes, and candidates that share a signature are verified on all their shingles. Pairs already in
the same connected component skip verification, which avoids quadratic cost on large near-duplicate
clusters: members are first compared with a few leaders, and only unresolved pairs are compared
exhaustively. Use ``find_similar_pairs`` to get the edges; its cost grows with the edge count.
"""

from __future__ import annotations

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from bugmart.llm.corpus import deduplicate_by_id, working_storage
from bugmart.llm.shingle_index import describe_sets, build_index_entries, shingle_set
from bugmart.operators.graph import component_labels
from bugmart.operators.lookup import Lookup, lookup, lookup_all
from bugmart.storage import Materializer, materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8

_MAX_LEADERS_PER_SET = 2
# At or below this many remaining pairs per entry, verifying all is cheaper than a leader round.
_PAIRS_PER_ENTRY = 8
_TILE_ENTRIES = 500


class SimilarityGraph(NamedTuple):
    """All similarity edges of a corpus. Identical sets are represented by their minimum id."""

    members: DataFrame  # each ``doc_id`` with its ``n_shingles`` and representative ``set_id``
    pairs: DataFrame  # ``set_id``, ``other_id`` and ``similarity``, with ``set_id < other_id``

    def per_document(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents similar to each."""
        copy_counts = materialize(self.members.groupBy("set_id").count())
        symmetric_edges = self.pairs.selectExpr(
            "stack(2, set_id, other_id, other_id, set_id) AS (holder, set_id)"
        )
        neighbors = lookup(symmetric_edges, copy_counts, "set_id").selectExpr(
            "holder AS set_id", "count"
        )
        degrees = (
            neighbors.union(copy_counts)
            .groupBy("set_id")
            .agg((F.sum("count") - 1).alias("n_links"))
        )
        with_degrees = lookup(self.members, materialize(degrees), "set_id")
        return with_degrees.select(*self.members.columns, "n_links")


class _JoinIndex(NamedTuple):
    """Materialized tables used by both clustering and pair search."""

    described: DataFrame  # output of ``describe_sets``
    distinct: DataFrame  # minimum ``doc_id`` and document count ``n`` per ``digest``
    entries: (
        DataFrame  # index entries whose signature is shared by multiple distinct sets
    )
    sets: DataFrame  # ``shingles`` of each ``doc_id`` in ``entries``


def cluster_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its cluster's minimum id.

    Two documents share an edge if the Jaccard similarity of their ``shingle_set`` is at least
    ``threshold``, and clusters are the connected components. A text without words has no edges.
    The input is deduplicated with ``deduplicate_by_id``, and ids must be integers.

    No edge is missed at any scale. Shingles are compared by 64-bit hashes.
    """
    exact_threshold = _as_fraction(threshold)
    with working_storage(docs.sparkSession) as keep:
        set_stats, distinct, entries, sets = _build_index(
            docs, width, exact_threshold, keep
        )
        labels = _find_components(
            entries, sets, exact_threshold, keep
        ).withColumnRenamed("node", "doc_id")
        labelled = distinct.join(labels, "doc_id", "left").withColumn(
            "component", coalesce("component", "doc_id")
        )
        clustered = keep(
            labelled.where("n > 1 OR component != doc_id").drop("doc_id", "size")
        )
        return materialize(
            lookup(set_stats, clustered, "digest").selectExpr(
                "doc_id",
                "size AS n_shingles",
                "coalesce(component, doc_id) AS component_id",
            )
        )


def remove_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Deduplicate by id and keep the lowest-id document of each cluster, with all its columns."""
    clusters = cluster_near_duplicates(docs, threshold, width)
    return deduplicate_by_id(docs).join(
        clusters.where("doc_id != component_id"), "doc_id", "left_anti"
    )


def find_similar_pairs(
    docs: DataFrame, threshold: float = THRESHOLD, width: int = SHINGLE_WORDS
) -> SimilarityGraph:
    """Return the full similarity graph, using the same rules as ``cluster_near_duplicates``.

    Identical sets are not expanded into pairs, but every edge between distinct sets is included.
    A text without words is its own set, and empty input produces two empty DataFrames.
    """
    exact_threshold = _as_fraction(threshold)
    with working_storage(docs.sparkSession) as keep:
        set_stats, distinct, entries, sets = _build_index(
            docs, width, exact_threshold, keep
        )
        duplicate_sets = keep(
            distinct.where("n > 1").selectExpr("digest", "doc_id AS set_id")
        )
        members = lookup(set_stats, duplicate_sets, "digest").selectExpr(
            "doc_id", "size AS n_shingles", "coalesce(set_id, doc_id) AS set_id"
        )
        pairs = _verified(
            keep(_all_candidate_pairs(entries, exact_threshold)), sets, exact_threshold
        ).selectExpr("dst AS set_id", "src AS other_id", "similarity")
        return SimilarityGraph(materialize(members), materialize(pairs))


def _as_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    return Fraction(threshold).limit_denominator(10_000)


def _build_index(
    docs: DataFrame, width: int, threshold: Fraction, keep: Materializer
) -> _JoinIndex:
    docs = deduplicate_by_id(docs.select(col("doc_id").cast("long"), "text"))
    set_stats = keep(describe_sets(docs, width))
    distinct = keep(
        set_stats.where("size > 0")
        .groupBy("digest")
        .agg(
            *(F.min(name).alias(name) for name in ("doc_id", "size")),
            count("*").alias("n"),
        )
    )
    entries = keep(build_index_entries(docs, set_stats, distinct, width, threshold))
    entries = _unresolved_entries(
        entries.withColumn("component", col("doc_id")), threshold, keep
    )
    candidate_docs = docs.join(
        keep(entries.select("doc_id").distinct()), "doc_id", "left_semi"
    )
    sets = keep(
        candidate_docs.select("doc_id", shingle_set("text", width).alias("shingles"))
    )
    return _JoinIndex(set_stats, distinct, entries, sets)


def _find_components(
    entries: DataFrame, sets: DataFrame, threshold: Fraction, keep: Materializer
) -> DataFrame:
    """Label each set that has an edge (``node``) with the minimum id in its ``component``.

    Leader rounds repeat while they are cost-effective. The last round verifies all remaining pairs.
    """
    empty_labels = entries.selectExpr("doc_id AS node", "component").limit(0)
    labels, prev_n_pairs = empty_labels, math.inf
    while True:
        n_entries, n_pairs = entries.agg(
            count("*"), F.sum(col("outsiders").cast("double"))
        ).first()
        if not n_entries:
            return labels
        is_last = n_pairs <= _PAIRS_PER_ENTRY * n_entries or n_pairs > prev_n_pairs / 2
        candidates = (
            _all_candidate_pairs(entries, threshold)
            if is_last
            else _leader_pairs(entries)
        )
        edges = keep(_verified(keep(candidates), sets, threshold).select("src", "dst"))
        merged = component_labels(edges, keep)
        labels = (
            merged if labels is empty_labels else keep(_merge_labels(labels, merged))
        )
        if is_last:
            return labels
        entries = _unresolved_entries(
            keep(_relabelled(entries, merged)), threshold, keep
        )
        prev_n_pairs = n_pairs


def _unresolved_entries(
    entries: DataFrame, threshold: Fraction, keep: Materializer
) -> DataFrame:
    """Return entries whose signature spans multiple components, with per-signature statistics.

    ``main`` is the largest component, and ``leader`` is its set with the fewest rarer shingles.
    ``members`` counts all of the signature's entries, and ``outsiders`` those outside ``main``.
    """
    entries = entries.select("signature", "doc_id", "size", "reach", "component")
    leader_score = col("reach") / col("size") + xxhash64("doc_id") / 2.0**96
    component_score = col("members") + col("merit")
    signature_stats = (
        entries.groupBy("signature", "component")
        .agg(
            count("*").alias("members"),
            F.min("size").alias("smallest"),
            F.max(leader_score).alias("merit"),
            max_by("doc_id", leader_score).alias("leader"),
        )
        .groupBy("signature")
        .agg(
            F.sum("members").alias("members"),
            (F.sum("members") - F.max("members")).alias("outsiders"),
            F.min("smallest").alias("smallest"),
            max_by("component", component_score).alias("main"),
            max_by("leader", component_score).alias("leader"),
        )
        .where("outsiders > 0")
    )
    joined = lookup(
        entries, keep(signature_stats), "signature", how="inner", uses="members"
    )
    return keep(joined.where(_meets_threshold("reach", "size", "smallest", threshold)))


def _leader_pairs(entries: DataFrame) -> DataFrame:
    """Pair each set outside a main component with the leaders it co-occurs with most often."""
    frequency_window = Window.partitionBy("doc_id").orderBy(desc("count"), "leader")
    return (
        entries.where("component != main")
        .groupBy("doc_id", "component", "leader", "main")
        .count()
        .withColumn("choice", row_number().over(frequency_window))
        .where(col("choice") <= _MAX_LEADERS_PER_SET)
        .selectExpr(
            "doc_id AS one", "leader AS other", "component AS src", "main AS dst"
        )
    )


def _all_candidate_pairs(entries: DataFrame, threshold: Fraction) -> DataFrame:
    """Return cross-component pairs of sets that share a signature and may meet the threshold.

    Each signature's outsiders-by-members product is split into tiles to spread skewed keys across
    tasks. Pairs within the main component are never generated.
    """

    def assign_tiles(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        tile_counts = {
            name: ceil(col(name) / _TILE_ENTRIES) for name in (side, other_side)
        }
        return rows.select(
            "signature",
            (pmod(xxhash64("doc_id"), tile_counts[side]) + 1).alias(f"{side}_tile"),
            explode(sequence(lit(1), tile_counts[other_side])).alias(
                f"{other_side}_tile"
            ),
            struct("doc_id", "size", "reach", "component", "main").alias(side),
        )

    outsiders = assign_tiles(entries.where("component != main"), "outsiders", "members")
    members = assign_tiles(entries, "members", "outsiders")
    max_overlap = least("outsiders.reach", "members.reach")
    return (
        outsiders.join(members, ["signature", "outsiders_tile", "members_tile"])
        .where(
            "members.component = members.main OR members.component < outsiders.component"
        )
        .where(
            _meets_threshold(max_overlap, "outsiders.size", "members.size", threshold)
        )
        .selectExpr(
            "greatest(outsiders.doc_id, members.doc_id) AS one",
            "least(outsiders.doc_id, members.doc_id) AS other",
            "greatest(outsiders.component, members.component) AS src",
            "least(outsiders.component, members.component) AS dst",
        )
        .distinct()
    )


def _verified(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return components ``src`` and ``dst`` and the similarity of pairs meeting the threshold."""
    set_lookups = [
        Lookup(sets.toDF(key, f"{key}_set"), [key]) for key in ("one", "other")
    ]
    overlap = F.size(array_intersect("one_set", "other_set"))
    size = F.size("one_set")
    other_size = F.size("other_set")
    matches = lookup_all(pairs, set_lookups).where(
        _meets_threshold(overlap, size, other_size, threshold)
    )
    return matches.select(
        "src", "dst", (overlap / (size + other_size - overlap)).alias("similarity")
    )


def _meets_threshold(
    overlap: Column | str,
    size: Column | str,
    other_size: Column | str,
    threshold: Fraction,
) -> Column:
    """Check the Jaccard threshold for sets of the given sizes that share ``overlap`` tokens."""
    overlap, size, other_size = (
        (col(value) if isinstance(value, str) else value).cast("long")
        for value in (overlap, size, other_size)
    )
    numerator, denominator = threshold.as_integer_ratio()
    return overlap * (denominator + numerator) >= (size + other_size) * numerator


def _merge_labels(labels: DataFrame, merged: DataFrame) -> DataFrame:
    """Update ``labels`` with the merged components and append newly connected nodes."""
    return _relabelled(labels, merged).unionByName(
        merged.join(labels, "node", "left_anti")
    )


def _relabelled(rows: DataFrame, merged: DataFrame) -> DataFrame:
    joined = lookup(rows, merged.toDF("component", "merged"), "component")
    return joined.withColumn("component", coalesce("merged", "component")).drop(
        "merged"
    )
