"""Remove boilerplate lines using template mining, as in log parsing (He et al., 2017).

A fixed-depth tree assigns each line to a leaf by its token count and leading tokens. Within a
leaf, tokens that vary between lines become wildcards. A sequential parser finds them by comparing
each line with earlier ones; here they are derived from counts per leaf and position, which support
partial aggregation and are independent of line order. The same counts match a rare line to a
similar frequent line, whose template it inherits.

Whole paragraphs do not repeat by chance, so a verbatim match in two documents is sufficient.
"""

from __future__ import annotations

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    array_min,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    exists,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    octet_length,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from bugmart.llm.corpus import working_storage
from bugmart.llm.expressions import let, split_on, windows
from bugmart.llm.jaccard_join import SHINGLE_WORDS, THRESHOLD
from bugmart.operators.lookup import Lookup, lookup, lookup_all
from bugmart.storage import Materializer, materialize

WILDCARD = "<*>"

# A constant token may be missing from a few lines of its template.
_CONSTANT_SUPPORT_RATIO = 0.8
_NEAR_DUPLICATE_LENGTH_RATIO = 1.5


@dataclass(frozen=True)
class TemplateTree:
    """Settings for grouping lines into templates and classifying them as boilerplate.

    Lines with the same template share their first ``depth`` tokens. Numbers, addresses and URLs
    are masked as wildcards regardless of line length, unless the line has no other tokens, in
    which case it is left unmasked. Learned wildcards preserve at least a ``similarity`` fraction
    of the remaining tokens. A template is recurring if it appears in at least ``min_docs``
    documents. Blank lines are always kept. With ``keep_first``, the document with the lowest id
    keeps its lines for a template, so duplicated text is not removed from the corpus entirely.

    A line longer than ``paragraph_tokens`` tokens is also recurring if it is repeated verbatim in
    fewer documents. Near-duplicates of the first such document keep the line, because removing it
    would hide them from near-duplicate detection. ``spare_copies`` extends this exemption to all
    lines regardless of document frequency, provided neither text is more than 1.5 times as long as
    the other.
    """

    depth: int = 2
    similarity: float = 0.6
    min_docs: int = 5
    keep_first: bool = True
    paragraph_tokens: int = 50
    spare_copies: bool = False


DEFAULT_TREE = TemplateTree()


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTree = DEFAULT_TREE
) -> DataFrame:
    """Return each recurring ``template``, its document count ``n_docs`` and ``first_doc_id``."""
    with working_storage(docs.sparkSession) as persist:
        lines = persist(_hash_lines(docs, tree))
        templates = _build_templates(docs, lines, tree, persist)
        template_texts = templates.select("leaf", "shape", "template").distinct()
        recurring = _find_recurring_shapes(
            _join_template_hashes(lines, templates), tree
        ).join(template_texts, ["leaf", "shape"])
        return materialize(
            recurring.selectExpr("template", "n_docs", "first.id AS first_doc_id")
        )


def dedup_lines(docs: DataFrame, tree: TemplateTree = DEFAULT_TREE) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with recurring templates and paragraphs removed.

    Lines are split on ``\\n``. ``n_lines`` is the original line count, and ``dropped_lines`` holds
    the zero-based indices of the ``n_dropped`` removed lines. All other lines are unchanged, and
    null text stays null. Documents are keyed by id and text: duplicate rows are counted once but
    all are returned, and null ids sort first. Texts and lines are never truncated, and are
    shuffled as hashes.
    """
    return _clean_documents(docs, tree).select(
        "row.doc_id",
        "text",
        zeroifnull(array_size(split("row.text", "\n"))).cast("long").alias("n_lines"),
        size("dropped_lines").cast("long").alias("n_dropped"),
        "dropped_lines",
    )


def remove_boilerplate(docs: DataFrame, tree: TemplateTree = DEFAULT_TREE) -> DataFrame:
    """Clean text as in ``dedup_lines``, keeping all columns and dropping rows that become blank."""
    retained = _clean_documents(docs, tree).where(
        (size("dropped_lines") == 0) | col("text").rlike(r"\S")
    )
    return retained.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")


def _clean_documents(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return each input ``row`` as a struct with its cleaned ``text`` and ``dropped_lines``."""
    with working_storage(docs.sparkSession) as persist:
        hashed_lines = persist(_hash_lines(docs, tree))
        lines = _join_template_hashes(
            hashed_lines, _build_templates(docs, hashed_lines, tree, persist)
        )
        shapes = persist(_find_recurring_shapes(lines, tree))
        recurring = lookup(lines, shapes, "leaf", "shape", how="inner", uses="n_lines")
        paragraphs = _find_recurring_paragraphs(docs, hashed_lines, tree, persist)
        recurring = recurring.select(paragraphs.columns)
        if tree.spare_copies:
            recurring = _exclude_near_duplicates(docs, persist(recurring), persist)
        recurring = recurring.unionByName(paragraphs)
        if tree.keep_first:
            recurring = recurring.where(col("doc") != col("first"))
        line_numbers = sort_array(collect_set("line_no"))
        dropped_by_doc = materialize(
            recurring.groupBy("doc").agg(line_numbers.alias("dropped"))
        )
    cleaned_text = let(
        split("row.text", "\n"),
        lambda doc_lines: _drop_lines(doc_lines, col("dropped")),
    )
    return (
        docs.select(_doc_key(), struct("*").alias("row"))
        .join(dropped_by_doc, "doc", "left")
        .select(
            "row",
            when(isnull("dropped"), col("row.text"))
            .otherwise(cleaned_text)
            .alias("text"),
            coalesce("dropped", array().cast("array<int>")).alias("dropped_lines"),
        )
    )


def _drop_lines(lines: Column, dropped_indices: Column) -> Column:
    kept_indices = array_except(sequence(lit(0), size(lines) - 1), dropped_indices)
    return concat_ws("\n", transform(kept_indices, lambda i: lines[i]))


def _find_recurring_shapes(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    return _count_occurrences(lines, "leaf", "shape").where(
        col("n_docs") >= tree.min_docs
    )


def _count_occurrences(lines: DataFrame, *key_cols: str) -> DataFrame:
    return (
        lines.groupBy(*key_cols, "doc")
        .count()
        .groupBy(*key_cols)
        .agg(
            count("*").alias("n_docs"),
            F.sum("count").alias("n_lines"),
            F.min("doc").alias("first"),
        )
    )


def _find_recurring_paragraphs(
    docs: DataFrame, lines: DataFrame, tree: TemplateTree, persist: Materializer
) -> DataFrame:
    """Return ``doc``, ``line_no`` and ``first`` for duplicate paragraphs below ``min_docs``."""
    lines = lines.where(isnotnull("paragraph")).select("paragraph", "doc", "line_no")
    duplicate_counts = persist(
        _count_occurrences(lines, "paragraph").where(col("n_docs") > 1)
    )
    duplicates = persist(
        lookup(lines, duplicate_counts, "paragraph", how="inner", uses="n_lines")
        .where(col("n_docs") < tree.min_docs)
        .drop("n_docs", "n_lines")
    )
    pairs = (
        duplicates.where("doc.content != first.content")
        .select("doc", "first")
        .distinct()
    )
    recurring = duplicates.join(
        _filter_dissimilar_pairs(docs, pairs, persist), ["doc", "first"], "left_semi"
    )
    if not tree.keep_first:
        first_occurrences = duplicates.where("doc = first").join(
            recurring, "paragraph", "left_semi"
        )
        recurring = recurring.unionByName(first_occurrences)
    return recurring.select("doc", "line_no", "first")


def _exclude_near_duplicates(
    docs: DataFrame, lines: DataFrame, persist: Materializer
) -> DataFrame:
    """Exclude lines whose ``doc`` is a near-duplicate, but not an exact duplicate, of ``first``.

    A common footer can pair its first document with much of the corpus, so pairs are prefiltered
    by text length.
    """
    text_lengths = persist(
        docs.select(_doc_key()["content"], octet_length("text")).distinct()
    )
    pairs = persist(
        lines.where("doc.content != first.content").select("doc", "first").distinct()
    )
    longer = greatest("of_doc", "of_first")
    shorter = least("of_doc", "of_first")
    candidates = _join_pair_values(pairs, text_lengths).where(
        longer <= shorter * _NEAR_DUPLICATE_LENGTH_RATIO
    )
    candidates = persist(candidates.select("doc", "first"))
    near_duplicates = candidates.join(
        _filter_dissimilar_pairs(docs, candidates, persist),
        ["doc", "first"],
        "left_anti",
    )
    return lines.join(near_duplicates, ["doc", "first"], "left_anti")


def _join_pair_values(pairs: DataFrame, values_by_hash: DataFrame) -> DataFrame:
    """Add ``of_doc`` and ``of_first`` by looking up each side of a pair by its content hash."""
    sides = ("doc", "first")
    keyed_pairs = pairs.withColumns(
        {f"{side}_content": col(f"{side}.content") for side in sides}
    )
    tables = (values_by_hash.toDF(f"{side}_content", f"of_{side}") for side in sides)
    return lookup_all(
        keyed_pairs, [Lookup(table, table.columns[:1]) for table in tables]
    )


def _filter_dissimilar_pairs(
    docs: DataFrame, pairs: DataFrame, persist: Materializer
) -> DataFrame:
    """Return the ``(doc, first)`` pairs below the Jaccard join's similarity threshold."""
    # Join on the content hash alone to keep the key set small and fetch identical texts once.
    content_hashes = persist(
        pairs.selectExpr("stack(2, doc.content, first.content) AS content").distinct()
    )
    texts = docs.select(_doc_key()["content"].alias("content"), "text")
    texts = texts.join(content_hashes, "content", "left_semi").dropDuplicates(
        ["content"]
    )
    words = split_on(translate("text", ascii_uppercase, ascii_lowercase))
    shingles = array_distinct(
        windows(words, SHINGLE_WORDS, lambda shingle, _: xxhash64(shingle))
    )
    shingle_sets = persist(texts.select("content", shingles.alias("shingles")))
    total_size = size("of_doc") + size("of_first")
    intersection_size = size(array_intersect("of_doc", "of_first"))
    similarity = let(
        intersection_size, lambda n: zeroifnull(try_divide(n, total_size - n))
    )
    return persist(
        _join_pair_values(pairs, shingle_sets)
        .where(similarity < THRESHOLD)
        .select("doc", "first")
    )


def _join_template_hashes(lines: DataFrame, templates: DataFrame) -> DataFrame:
    """Inner-join lines to their templates, adding the template hash as ``shape``."""
    template_hashes = templates.drop("template")
    return lookup(
        lines, template_hashes, "leaf", "wording", how="inner", uses="n_lines"
    ).drop("n_lines")


def _hash_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Hash each non-blank line into ``leaf`` and ``wording`` keys to avoid shuffling its text.

    Long lines also get a ``paragraph`` key: the hash of their unmasked tokens.
    """

    def hash_tokens(tokens: Column) -> Column:
        leaf = xxhash64(size(tokens), F.slice(tokens, 1, tree.depth))
        raw_tokens = when(array_contains(tokens, WILDCARD), split_on("line")).otherwise(
            tokens
        )
        hashes = struct(
            leaf.alias("leaf"),
            xxhash64(tokens).alias("wording"),
            when(size(tokens) > tree.paragraph_tokens, xxhash64(raw_tokens)).alias(
                "paragraph"
            ),
        )
        return when(size(tokens) > 0, array(hashes))

    lines = docs.select(_doc_key(), "text").select(
        "doc", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    return lines.select(
        "doc", "line_no", inline(let(_tokens(col("line")), hash_tokens))
    )


def _tokenize_distinct_lines(
    docs: DataFrame, lines: DataFrame, tree: TemplateTree
) -> DataFrame:
    """Return each distinct wording's ``tokens``, taken from one of its ``n_lines`` occurrences."""
    representatives = (
        lines.groupBy("leaf", "wording")
        .agg(count("*").alias("n_lines"), F.min(struct("doc", "line_no")).alias("at"))
        .groupBy("at.doc")
        .agg(
            collect_list(struct("leaf", "wording", "n_lines", "at.line_no")).alias(
                "wanted"
            )
        )
    )

    def add_tokens(doc_lines: Column) -> Column:
        return transform(
            "wanted", lambda w: w.withField("tokens", _tokens(doc_lines[w["line_no"]]))
        )

    tokenized = inline(let(split("text", "\n"), add_tokens))
    source_docs = docs.select(_doc_key(), "text").join(representatives, "doc")
    # Duplicate input rows would otherwise emit the same wordings more than once.
    return source_docs.select(tokenized).drop("line_no").distinct()


def _build_templates(
    docs: DataFrame, lines: DataFrame, tree: TemplateTree, persist: Materializer
) -> DataFrame:
    """Assign a ``template`` to each wording, skipping leaves too small for a template to recur."""
    frequent_leaves = persist(
        lines.groupBy("leaf").count().where(col("count") >= tree.min_docs)
    )
    candidates = lookup(lines, frequent_leaves, "leaf", how="left_semi", uses="count")
    distinct_lines = persist(_tokenize_distinct_lines(docs, candidates, tree))
    initial_templates = persist(
        _with_token_support(distinct_lines, tree, persist).select(
            "leaf",
            "wording",
            "n_lines",
            _mask_variable_tokens(col("tokens"), col("supports"), tree).alias(
                "template"
            ),
            _match_by_votes(col("tokens"), col("votes"), tree).alias("model"),
        )
    )
    frequent_templates = initial_templates.where(_is_frequent(tree)).selectExpr(
        "leaf", "wording AS model", "template"
    )
    variants = lookup(
        initial_templates.where(isnotnull("model")).drop("template"),
        frequent_templates,
        "leaf",
        "model",
    )
    merged = (
        initial_templates.where(isnull("model"))
        .unionByName(persist(variants))
        .drop("model")
    )
    return merged.withColumn("shape", xxhash64("template"))


def _with_token_support(
    distinct_lines: DataFrame, tree: TemplateTree, persist: Materializer
) -> DataFrame:
    """Add statistics for each ``cell`` of a wording, i.e. each (leaf, position, token) key.

    ``supports`` holds the number of lines containing each cell. For rare wordings, ``votes`` holds
    the most frequent wording containing each cell, if any meets the frequency threshold.
    """
    cells = distinct_lines.select(
        "leaf", "wording", "n_lines", posexplode("tokens")
    ).select(
        "leaf",
        "wording",
        "n_lines",
        "pos",
        xxhash64("leaf", "pos", "col").alias("cell"),
    )
    # The scaled hash changes the line count by less than 0.5, so it only breaks ties.
    vote_priority = when(_is_frequent(tree), col("n_lines") + col("wording") / 2.0**65)
    cell_stats = cells.groupBy("cell").agg(
        F.sum("n_lines").alias("support"),
        max_by("wording", vote_priority).alias("vote"),
        count("*").alias("n"),
    )
    support = coalesce("support", "n_lines").alias("support")
    supports = sort_array(collect_list(struct("pos", support)))["support"]
    votes = sort_array(collect_list(when(~_is_frequent(tree), col("vote"))))
    return (
        lookup(cells, persist(cell_stats.where("n > 1")), "cell", uses="n")
        .groupBy("leaf", "wording")
        .agg(supports.alias("supports"), votes.alias("votes"))
        .join(distinct_lines, ["leaf", "wording"])
    )


def _is_frequent(tree: TemplateTree) -> Column:
    return col("n_lines") >= tree.min_docs


def _min_shared_tokens(tokens: Column, tree: TemplateTree) -> Column:
    """Return the minimum number of tokens a line must share with its template.

    Masked tokens do not count toward the similarity threshold.
    """
    n_constants = size(array_remove(tokens, WILDCARD))
    return size(tokens) - n_constants + ceil(n_constants * tree.similarity).cast("int")


def _match_by_votes(tokens: Column, votes: Column, tree: TemplateTree) -> Column:
    """Return the wording with enough token votes to match, or null. ``votes`` must be sorted."""

    def find_match(min_votes: Column) -> Column:
        return get(
            F.filter(votes, lambda vote, i: vote == get(votes, i + min_votes - 1)), 0
        )

    return let(_min_shared_tokens(tokens, tree), find_match)


def _mask_variable_tokens(
    tokens: Column, supports: Column, tree: TemplateTree
) -> Column:
    """Build a line's template by masking tokens with much lower support than its core tokens.

    The core tokens are the top ``_min_shared_tokens`` tokens by support.
    """
    top_supports = F.slice(
        sort_array(supports, asc=False), 1, _min_shared_tokens(tokens, tree)
    )
    core_support = array_min(top_supports)

    def mask_below(min_support: Column) -> Column:
        return zip_with(
            tokens, supports, lambda t, n: when(n >= min_support, t).otherwise(WILDCARD)
        )

    return concat_ws(" ", let(core_support * _CONSTANT_SUPPORT_RATIO, mask_below))


def _tokens(line: Column) -> Column:
    """Tokenize a line and mask its variable fields, unless every token would be masked."""

    def mask_fields(tokens: Column) -> Column:
        masked = transform(
            tokens, lambda t: when(_has_variable_field(t), WILDCARD).otherwise(t)
        )
        masked_or_null = let(
            masked, lambda arr: when(exists(arr, lambda t: t != WILDCARD), arr)
        )
        return coalesce(when(_has_variable_field(line), masked_or_null), tokens)

    return let(split_on(line), mask_fields)


def _has_variable_field(text: Column) -> Column:
    """Check for a number, date, address or URL, which are treated as variable in any position.

    Two separate checks are faster than a single regex with alternation.
    """
    return text.rlike("[0-9@]") | text.contains("://")


def _doc_key() -> Column:
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("content")).alias(
        "doc"
    )
