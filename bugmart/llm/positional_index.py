"""A positional inverted index over a corpus, for phrase and proximity search.

As in a search engine, the index is partitioned by document: each task sorts the postings of its
own documents by term and stores them as one segment. Building the segments needs no shuffle, and
the posting list of a stop word is spread across all of them.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_intersect,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    forall,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from bugmart.llm.corpus import deduplicate_by_id
from bugmart.llm.expressions import let, split_on, text_or_empty
from bugmart.operators.lookup import lookup
from bugmart.storage import Materializer, materialize

LISTS_PER_PHRASE = 3
BROADCAST_VALUES = 1_000_000

_SKIPPED_LISTS = 64
# Runs of non-alphanumeric ASCII characters.
_WORD_BREAK_PATTERN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

JoinFunction = Callable[..., DataFrame]


def terms(text: Column | str) -> Column:
    """Tokenize ``text`` into index terms, lowercasing ASCII letters only."""
    return transform(split_on(text, _WORD_BREAK_PATTERN), _ascii_lower)


@dataclass(frozen=True)
class PositionalIndex:
    """Index of ``docs`` whose ``postings`` hold a ``term`` hash, ``doc_id`` and ``position``.

    A null-term sentinel ends each document. ``term_counts`` holds the length of each posting list.
    """

    docs: DataFrame
    postings: DataFrame
    term_counts: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, materializer: Materializer = materialize
    ) -> PositionalIndex:
        """Apply ``deduplicate_by_id``, index every word and store the index with ``materializer``."""
        docs = deduplicate_by_id(docs.select("doc_id", "text"))
        words_with_sentinel = array_append(
            split_on(text_or_empty(), _WORD_BREAK_PATTERN), lit(None).cast("string")
        )
        term_hash = when(isnotnull("word"), xxhash64(_ascii_lower(col("word"))))
        postings = materializer(
            docs.select(
                "doc_id",
                posexplode_outer(words_with_sentinel).alias("position", "word"),
            )
            .select(term_hash.alias("term"), "doc_id", "position")
            .sortWithinPartitions("term")
        )
        return cls(docs, postings, materializer(postings.groupBy("term").count()))

    def lengths(self) -> DataFrame:
        """Return ``n_words`` per ``doc_id`` from the sentinels, which sort first in each segment."""
        return self.postings.where("term IS NULL").selectExpr(
            "doc_id", "bigint(position) n_words"
        )

    def search(
        self,
        phrases: DataFrame,
        slop: int = 0,
        materializer: Materializer = materialize,
    ) -> DataFrame:
        """Find all matches of each phrase, given as a unique ``phrase_id`` and a ``terms`` array.

        A phrase matches at the zero-based position ``start`` if its first term occurs there and
        every other term is within ``slop`` words of its expected position. A match is ``exact`` if
        all terms are at their expected positions.

        The posting lists of a phrase's rarest terms are shifted by their offsets and intersected.
        Only those lists are shuffled, and the scan skips the pages of the longest unused lists. The
        few remaining candidates are verified against the text, which also rules out hash collisions.
        """
        join_fn = make_phrase_join(phrases, "terms", materializer)
        anchors = materializer(self._anchors(phrases, join_fn))
        starts = materializer(
            _intersect_postings(
                materializer(self._lists(anchors, join_fn)), anchors, slop, join_fn
            )
        )
        candidates = (
            join_fn(starts, phrases.select("phrase_id", "terms"), "phrase_id")
            .groupBy("doc_id")
            .agg(
                collect_list(struct("phrase_id", "terms", "starts")).alias("candidates")
            )
        )
        candidate_docs = self.docs.join(
            materializer(starts.select("doc_id").distinct()), "doc_id", "left_semi"
        )

        def verify_candidates(words: Column) -> Column:
            return flatten(
                transform(
                    "candidates",
                    lambda candidate: _verify_matches(candidate, words, slop),
                )
            )

        matches = inline(let(terms("text"), verify_candidates))
        return candidate_docs.join(candidates, "doc_id").select("doc_id", matches)

    def _anchors(self, phrases: DataFrame, join_fn: JoinFunction) -> DataFrame:
        """Return each phrase's rarest terms and their offsets, dropping phrases with unknown terms."""
        phrase_terms = phrases.selectExpr(
            "phrase_id", "size(terms) AS length", "posexplode(terms)"
        )
        phrase_terms = phrase_terms.selectExpr(
            "phrase_id", "length", "pos AS offset", "xxhash64(col) AS term"
        )
        counts = join_fn(
            self.term_counts,
            phrase_terms.select("term").distinct(),
            "term",
            "left_semi",
        )
        terms_by_frequency = sort_array(collect_list(struct("count", "term", "offset")))
        return (
            join_fn(phrase_terms, counts, "term")
            .groupBy("phrase_id", "length")
            .agg(terms_by_frequency.alias("known"))
            .where(size("known") == col("length"))
            .select("phrase_id", F.slice("known", 1, LISTS_PER_PHRASE).alias("anchors"))
        )

    def _lists(self, anchors: DataFrame, join_fn: JoinFunction) -> DataFrame:
        """Return the ``positions`` of each anchor ``term`` per ``doc_id``."""
        anchor_terms = anchors.select(explode("anchors.term").alias("term")).distinct()
        unused_terms = join_fn(
            self.term_counts.dropna(), anchor_terms, "term", "left_anti"
        )
        skipped_terms = unused_terms.orderBy(desc("count")).take(_SKIPPED_LISTS)
        pushdown_filter = " AND ".join(
            ["true", *(f"term != {row.term}" for row in skipped_terms)]
        )
        return (
            join_fn(self.postings.where(pushdown_filter), anchor_terms, "term")
            .groupBy("doc_id", "term")
            .agg(collect_list("position").alias("positions"))
        )


def make_phrase_join(
    phrases: DataFrame, array_col: str, materializer: Materializer
) -> JoinFunction:
    """Return a join function for lookup tables no larger than the ``array_col`` of ``phrases``.

    It uses a broadcast join if that column holds at most ``BROADCAST_VALUES`` elements in total,
    counting an empty array as one, and a salted join otherwise.
    """
    num_values = phrases.agg(
        zeroifnull(F.sum(greatest(size(array_col), lit(1))))
    ).first()[0]

    def join_lookup(
        df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
    ) -> DataFrame:
        if num_values <= BROADCAST_VALUES:
            return df.join(broadcast(lookup_df), on, how)
        return lookup(df, materializer(lookup_df), on, how=how)

    return join_lookup


def _intersect_postings(
    posting_lists: DataFrame, anchors: DataFrame, slop: int, join_fn: JoinFunction
) -> DataFrame:
    """Return the candidate ``starts`` consistent with all anchors, per phrase and document."""

    def get_anchor(rank: int) -> Column:
        return col("anchors")[least(lit(rank), size("anchors") - 1)]

    def get_candidate_starts(rank: int) -> Column:
        max_offset, min_offset = (
            get_anchor(rank)["offset"] + shift for shift in (slop, -slop)
        )
        return flatten(
            transform(
                "positions", lambda pos: sequence(pos - max_offset, pos - min_offset)
            )
        )

    by_rarest_term = anchors.withColumn("term", get_anchor(0)["term"])
    candidates = join_fn(posting_lists, by_rarest_term, "term").withColumn(
        "starts", get_candidate_starts(0)
    )
    for rank in range(1, LISTS_PER_PHRASE):
        candidates = (
            candidates.select("doc_id", "phrase_id", "anchors", "starts")
            .withColumn("term", get_anchor(rank)["term"])
            .join(posting_lists, ["doc_id", "term"])
            .withColumn("starts", array_intersect("starts", get_candidate_starts(rank)))
            .where(size("starts") > 0)
        )
    return candidates.select("doc_id", "phrase_id", "starts")


def _verify_matches(candidate: Column, words: Column, slop: int) -> Column:
    phrase = candidate["terms"]

    def is_match(start: Column) -> Column:
        def is_within_slop(term: Column, offset: Column) -> Column:
            nearby_words = (
                get(words, start + offset + shift) for shift in range(-slop, slop + 1)
            )
            return term.isin(*nearby_words)

        all_within_slop = forall(
            transform(phrase, is_within_slop), lambda matched: matched
        )
        return (get(words, start) == phrase[0]) & all_within_slop

    def to_match_struct(start: Column) -> Column:
        return struct(
            candidate["phrase_id"].alias("phrase_id"),
            start.alias("start"),
            size(phrase).alias("length"),
            (F.slice(words, start + 1, size(phrase)) == phrase).alias("exact"),
        )

    return transform(F.filter(candidate["starts"], is_match), to_match_struct)


def _ascii_lower(word: Column) -> Column:
    """Lowercase A-Z only. ``translate`` handles any word but is slow, so it is only a fallback."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    is_ascii = length(word) == octet_length(word)
    return (
        when(is_ascii, lower(word))
        .when(word.rlike("[A-Z]"), translated)
        .otherwise(word)
    )
