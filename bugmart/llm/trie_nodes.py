"""Assign node ids in a distributed trie, without loading the whole trie into any task.

Words are sorted and split into equal-sized blocks, regardless of how many share a prefix. A prefix
that occurs in two blocks is also a prefix of the later block's first word. The trie of these
boundary words is therefore built first, recursively, and each block receives the node ids of its
own first word and the next block's. Every other prefix is local to one block, which derives its id
from its length and the rank of a word that has it. Prefixes are never materialized or hashed.
"""

from __future__ import annotations

from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    zeroifnull,
)

from bugmart.operators.numbering import number_rows
from bugmart.storage import Materializer

BLOCK_WORDS = 8192

_TRIE_COLUMN_TYPES = {"nodes": "array<bigint>", "n_shared": "int"}


def with_trie_nodes(
    words: DataFrame, persist: Materializer, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Add each distinct ``word``'s zero-based ``rank`` in code-point order and its trie ``nodes``.

    ``nodes[k]`` is the node id for the word's first ``k`` code points, so two words have the same
    id there if and only if they share that prefix. Only the first ``n_shared`` nodes can be shared
    with other words. Other columns are passed through.
    """
    if block_words < 2:
        raise ValueError("A block needs room for two words.")
    num_words, max_length = words.agg(
        count("*"), zeroifnull(F.max(length("word")))
    ).first()
    ranked = number_rows(words, "rank", ["word"], keep=persist).withColumn(
        "rank", col("rank") - 1
    )
    ranked = ranked.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in _TRIE_COLUMN_TYPES.items()}
    )
    schema = ", ".join(f"`{name}` {dtype}" for name, dtype in ranked.dtypes)

    def build_trie(step: int) -> DataFrame:
        """Build the trie of every ``step``-th word."""
        block_span = step * block_words
        block_id = expr(f"rank div {block_span}")
        rows = ranked.where(f"rank % {step} = 0").withColumn("_block", block_id)
        if num_words > block_span:
            target_blocks = explode(sequence(greatest(block_id - 1, lit(0)), block_id))
            boundary_words = build_trie(block_span).withColumn("_block", target_blocks)
            rows = rows.where(f"rank % {block_span} != 0").union(boundary_words)
        return (
            rows.withColumn("_is_own", col("_block") == block_id)
            .groupBy("_block")
            .applyInArrow(lambda block: _assign_node_ids(block, max_length + 1), schema)
        )

    return build_trie(1)


def _assign_node_ids(block: pa.Table, stride: int) -> pa.Table:
    """Populate ``nodes`` and ``n_shared``. The first and last words may already have node ids."""
    block = block.sort_by("rank")
    words = block["word"].to_pylist()
    ranks = block["rank"].to_pylist()
    first_nodes, last_nodes = (block["nodes"][index].as_py() or [] for index in (0, -1))
    paths, shared_with_prev = [], []
    prev_word, path = words[0], first_nodes
    for word, rank in zip(words, ranks):
        path = path[: len(commonprefix([prev_word, word])) + 1]
        shared_with_prev.append(len(path))
        path += last_nodes[len(path) : len(commonprefix([word, words[-1]])) + 1]
        path += range(rank * stride + len(path), rank * stride + len(word) + 1)
        paths.append(path)
        prev_word = word
    shared_counts = list(map(max, shared_with_prev, [*shared_with_prev[1:], 0]))
    return (
        block.drop_columns([*_TRIE_COLUMN_TYPES, "_block", "_is_own"])
        .append_column("nodes", pa.array(paths, pa.list_(pa.int64())))
        .append_column("n_shared", pa.array(shared_counts, pa.int32()))
        .filter(block["_is_own"])
    )
