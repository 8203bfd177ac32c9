"""Detect documents that overlap with a benchmark, to keep test data from leaking into training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    flatten,
    monotonically_increasing_id,
    size,
    sort_array,
    when,
    zeroifnull,
)

from bugmart.llm.corpus import deduplicate_by_id, working_storage
from bugmart.llm.expressions import let, windows
from bugmart.llm.positional_index import PositionalIndex, terms
from bugmart.operators.lookup import lookup
from bugmart.storage import Materializer, materialize

WINDOW_WORDS = 13
SLOP = 2
CONTAMINATED_PERCENT = 5


def detect_contamination(
    docs: DataFrame | PositionalIndex,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    slop: int = SLOP,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Search all documents for every n-gram of ``window`` words in the ``benchmark`` items.

    ``benchmark`` has ``item_id`` and ``text``. An item shorter than ``window`` yields one n-gram,
    and an item without words yields none. Returns one row per ``doc_id`` with:

    - ``n_words``, of which ``n_hit`` are covered by an exact n-gram match; overlaps count once;
    - ``items``, the distinct non-null ids of the matched items, sorted as strings;
    - ``contaminated``, true if ``n_hit`` is positive and at least ``percent`` percent of the words;
    - ``n_near``, the number of near matches (e.g. light edits) with words moved by up to ``slop``.

    Documents are deduplicated with ``deduplicate_by_id`` and searched without truncation. Null or
    empty text is never contaminated, and an empty benchmark flags nothing. To check several
    benchmarks, pass a prebuilt ``PositionalIndex`` as ``docs``.
    """
    with working_storage(benchmark.sparkSession) as materializer:
        index = (
            docs
            if isinstance(docs, PositionalIndex)
            else PositionalIndex.build(docs, materializer)
        )
        phrases, phrase_items = _extract_phrases(benchmark, window, materializer)
        match_stats = _aggregate_matches(
            materializer(index.search(phrases, slop, materializer)), phrase_items
        )
        n_hit = zeroifnull("n_hit").cast("long")
        return materialize(
            index.lengths()
            .join(match_stats, "doc_id", "left")
            .select(
                "doc_id",
                "n_words",
                n_hit.alias("n_hit"),
                coalesce("items", array().cast("array<string>")).alias("items"),
                ((n_hit > 0) & (100 * n_hit >= percent * col("n_words"))).alias(
                    "contaminated"
                ),
                zeroifnull("n_near").alias("n_near"),
            )
        )


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    percent: int = CONTAMINATED_PERCENT,
) -> DataFrame:
    """Apply ``deduplicate_by_id`` and drop ``contaminated`` documents, preserving all columns."""
    contamination = detect_contamination(
        docs, benchmark, window, slop=0, percent=percent
    )
    contaminated_ids = materialize(contamination.where("contaminated").select("doc_id"))
    return deduplicate_by_id(docs).join(contaminated_ids, "doc_id", "left_anti")


def _extract_phrases(
    benchmark: DataFrame, width: int, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Return the distinct n-grams (``terms``, ``phrase_id``) and an item-to-phrase mapping."""

    def build_ngrams(words: Column) -> Column:
        ngrams = windows(words, width, lambda ngram, _: ngram)
        return when(size(words).between(1, width), array(words)).otherwise(ngrams)

    item = col("item_id").cast("string").alias("item")
    ngrams = explode(let(terms("text"), build_ngrams)).alias("terms")
    item_ngrams = materializer(benchmark.select(item, ngrams).distinct())
    distinct_ngrams = item_ngrams.select("terms").distinct()
    phrases = materializer(
        distinct_ngrams.withColumn("phrase_id", monotonically_increasing_id())
    )
    return phrases, materializer(lookup(item_ngrams, phrases, "terms").drop("terms"))


def _aggregate_matches(matches: DataFrame, phrase_items: DataFrame) -> DataFrame:
    # The salted join handles skew from n-grams in many documents, however many items share them.
    matched_items = lookup(
        matches.where("exact").select("doc_id", "phrase_id"), phrase_items, "phrase_id"
    )
    hit_positions = expr("IF(exact, sequence(start, start + length - 1), NULL)")
    return (
        matches.unionByName(matched_items, allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            size(array_distinct(flatten(collect_list(hit_positions)))).alias("n_hit"),
            sort_array(collect_set("item")).alias("items"),
            count_if(~col("exact")).alias("n_near"),
        )
    )
