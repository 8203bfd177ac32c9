"""Group the rare spellings in a corpus under frequent words at edit distance 1.

Node ids are assigned in a trie of the words and a trie of the reversed words (Belazzougui, 2009),
so a pair of ids identifies a prefix and a suffix. These pairs are the join keys: each word is
indexed under one key per code point deletion and one per insertion position. Two words are at edit
distance 1 if and only if they share a key, so no verification step is needed.

A key matches at most one word per letter of the alphabet, plus one, so there are no hot keys.
"""

from __future__ import annotations

from functools import partial
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    length,
    lit,
    lower,
    regexp_extract_all,
    reverse,
    translate,
    when,
    zeroifnull,
)

from bugmart.llm.corpus import working_storage
from bugmart.llm.trie_nodes import BLOCK_WORDS, with_trie_nodes
from bugmart.operators.lookup import Lookup, lookup_all
from bugmart.operators.pointers import find_roots
from bugmart.session import side_by_side
from bugmart.storage import Materializer, materialize

# ASCII letters and the upper quarter of Latin-1.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE_RATIO = 5

_JOIN_KEYS = ["prefix", "suffix"]


def extract_words(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` letters.

    ``letter_pattern`` defines what counts as a letter. Only A to Z are lowercased. A null or empty
    text yields no words, rows are not deduplicated, and neither texts nor words are truncated.
    """
    matches = regexp_extract_all(
        "text", lit(f"{letter_pattern}{{{max(min_length, 1)},}}"), 0
    )
    word = col("word")
    # Skip translate() where possible: it is slow, and few words contain uppercase letters.
    lowercased = when(word == lower(word), word).otherwise(
        translate(word, ascii_uppercase, ascii_lowercase)
    )
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lowercased
    )


def count_words(
    words: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT
) -> DataFrame:
    """Return each distinct ``word`` and its count ``n``, filtered by minimum length and count."""
    word_counts = words.groupBy("word").agg(count("*").alias("n"))
    return word_counts.where((col("n") >= min_count) & (length("word") >= min_length))


def find_single_edit_pairs(
    words: DataFrame, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Return each pair of words at edit distance 1 exactly once, as ``word`` and ``other``.

    ``other`` is the shorter word or, for equal lengths, the one that sorts later. Takes the same
    input as ``group_variants``, which avoids enumerating the pairs.
    """
    with working_storage(words.sparkSession) as persist:
        vocabulary, entries = _build_edit_index(words, persist, block_words)
        other_entries = entries.selectExpr(
            *_JOIN_KEYS, "rank AS other_rank", "skips AS other_skips"
        )
        pairs = (
            entries.where("skips")
            .join(other_entries, _JOIN_KEYS)
            .where("IF(other_skips, rank < other_rank, opens_run)")
            .join(vocabulary, "rank")
            .join(
                vocabulary.selectExpr("rank AS other_rank", "word AS other"),
                "other_rank",
            )
        )
        return materialize(pairs.select("word", "other"))


def group_variants(
    words: DataFrame,
    dominance_ratio: float = DOMINANCE_RATIO,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Map each ``word``, with frequency ``n``, to its canonical spelling.

    ``n_near`` counts its neighbours: words that differ by one inserted, deleted or substituted code
    point. The most frequent neighbour, with ties broken by code-point order, becomes its ``form``
    if its count ``form_n`` is at least ``dominance_ratio`` times ``n``; otherwise both are null.
    ``root`` is the end of the chain of ``form`` links and identifies the group.

    Counts are summed per word. Null words and counts below 1 are dropped, and other columns are
    ignored. The cost per word is linear in its length.
    """
    if dominance_ratio <= 1:
        raise ValueError("A form must be more frequent than its variants.")
    with working_storage(words.sparkSession) as persist:
        vocabulary, entries = _build_edit_index(words, persist, block_words)
        is_variant = col("best.n") >= dominance_ratio * col("n")
        neighbour_stats = persist(
            _aggregate_neighbours(entries).select(
                "rank",
                "n_near",
                when(is_variant, -col("best.earliness")).alias("form_rank"),
                when(is_variant, col("best.n")).alias("form_n"),
            )
        )
        roots = find_roots(
            neighbour_stats.select("rank", "form_rank").dropna(), persist
        )
        result = vocabulary.join(neighbour_stats, "rank", "left")
        result = result.join(
            _resolve_spellings(neighbour_stats, roots, vocabulary), "rank", "left"
        ).select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            "form_n",
        )
        return materialize(result)


def _build_edit_index(
    words: DataFrame, persist: Materializer, block_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the vocabulary with ``rank``, and its index entries keyed by ``prefix`` and ``suffix``.

    ``skips`` is true for a deletion and false for an insertion position. Deleting any letter in a
    run of identical letters gives the same word, so ``opens_run`` flags the first to avoid
    duplicates. Keys with a trie node unique to one word cannot match and are dropped.
    """
    word_counts = words.where("word IS NOT NULL AND n > 0").groupBy("word")
    word_counts = persist(word_counts.agg(F.sum("n").alias("n")))

    def build_trie(df: DataFrame) -> DataFrame:
        paths = with_trie_nodes(df, persist, block_words)
        return persist(
            paths.withColumn("nodes", F.slice("nodes", 1, "n_shared")).drop("n_shared")
        )

    reversed_word = reverse("word").alias("word")
    forward_trie, reverse_trie = side_by_side(
        words.sparkSession,
        partial(build_trie, word_counts),
        partial(build_trie, word_counts.select(reversed_word)),
    )
    joined = forward_trie.join(
        reverse_trie.select(reversed_word, col("nodes").alias("endings")), "word"
    )
    code_points_expr = "regexp_extract_all(word, '(?s).', 0) AS points"
    # At depth k, the prefix is the first k code points and the suffix is the rest, minus any deletion.
    entries_expr = """
        flatten(transform(nodes, (prefix, k) -> array(
            struct(prefix, get(endings, size(points) - k - 1) AS suffix, true AS skips,
                   get(points, k) IS DISTINCT FROM get(points, k - 1) AS opens_run),
            struct(prefix, get(endings, size(points) - k) AS suffix, false AS skips,
                   false AS opens_run))))
    """
    entries = joined.selectExpr("*", code_points_expr).selectExpr(
        "rank", "n", f"inline({entries_expr})"
    )
    return forward_trie.drop("nodes"), persist(entries.where("suffix IS NOT NULL"))


def _aggregate_neighbours(entries: DataFrame) -> DataFrame:
    """Count each word's neighbours and pick the most frequent, itself included, as ``best``.

    Words without neighbours are omitted. All words that share a key are mutual neighbours, so
    entries are joined to per-key aggregates instead of being self-joined.
    """
    key_stats = entries.groupBy(*_JOIN_KEYS).agg(
        count_if("skips").alias("n_skipping"),
        count_if("opens_run").alias("n_longer"),
        count_if(~col("skips")).alias("n_shorter"),
        F.max(expr("struct(n, -rank AS earliness)")).alias("best"),
    )
    neighbour_count = expr(
        "IF(skips, n_skipping - 1 + IF(opens_run, n_shorter, 0), n_longer)"
    )
    return (
        entries.join(
            key_stats.where("n_skipping + n_shorter > 1").hint("merge"), _JOIN_KEYS
        )
        .groupBy("rank", "n")
        .agg(F.sum(neighbour_count).alias("n_near"), F.max("best").alias("best"))
    )


def _resolve_spellings(
    neighbour_stats: DataFrame, roots: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Look up each variant's ``form`` and ``root``. A root can have any number of variants."""
    variants = neighbour_stats.join(roots.toDF("rank", "root_rank"), "rank")
    lookups = [
        Lookup(
            vocabulary.selectExpr(f"rank AS {name}_rank", f"word AS {name}"),
            [f"{name}_rank"],
        )
        for name in ("form", "root")
    ]
    return lookup_all(variants, lookups).select("rank", "form", "root")
