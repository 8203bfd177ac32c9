"""Tests for line template mining and removal of recurring boilerplate lines."""

from __future__ import annotations

import itertools
from collections import defaultdict

import pytest

from bugmart.llm import jobs
from bugmart.llm.line_templates import (
    TemplateTree,
    dedup_lines,
    find_recurring_templates,
    remove_boilerplate,
)
from tests.llm import plain

# All names, addresses and sentences are synthetic test data.
NAMES = ["Ada", "Ada", "Ben", "Cleo", "Dov", "Eli"]
BODIES = [
    "The cat sat on a warm mat",
    "The cat ran up our old tree",
    "The cat ate all of my lunch",
    "The cat hid under that red car",
    "The cat sang for one whole night",
    "The cat never came when we called",
]


@pytest.fixture
def forum(documents):
    return documents(
        [
            f"Posted by {name} in the garden forum\n{body}\n\nThe end\n{n} {n * n} {n + 7}\n"
            f"Page {n} of 12, write to {name}@example.org for  help"
            for n, (name, body) in enumerate(zip(NAMES, BODIES))
        ]
    )


def test_variable_fields_become_wildcards(forum):
    assert sorted(map(tuple, find_recurring_templates(forum).collect())) == [
        ("Page <*> of <*> write to <*> for help", 6, 0),
        ("Posted by <*> in the garden forum", 6, 0),
        ("The end", 6, 0),
    ]


def test_preserves_prose_blank_lines_tables_and_first_document(forum):
    first, *others = sorted(dedup_lines(forum).collect())
    assert (first.text, first.n_dropped) == (forum.first().text, 0)
    for n, row in enumerate(others, start=1):
        assert row[1:] == (f"{BODIES[n]}\n\n{n} {n * n} {n + 7}", 6, 3, [0, 3, 5])


def test_short_lines_without_fields_or_words_are_deduplicated_by_exact_match(documents):
    common = "Advertisement\nRead more\nhttps://example.org/a\n続きを読む\n7 99"
    bodies = [
        f"7 {n}\n \nhttps://example.org/{n}" + "\nYes." * (n < 4) for n in range(5)
    ]
    actual = sorted(
        dedup_lines(documents([f"{common}\n{text}" for text in bodies])).collect()
    )
    assert [row.text for row in actual] == [f"{common}\n{bodies[0]}", *bodies[1:]]


def test_short_and_log_line_removal_matches_reference_tree(documents):
    def make_page(n, name):
        return [
            f"2024-03-{n + 1:02} 10:11:{n:02} INFO 10.0.0.{n} connected",
            f"Posted 2024-03-{n + 1:02} 10:{n:02}",
            f"Written by {name}",
            f"Posted by {name} today",
            f"Page {n}",
            f"{n} comments",
            f"{n} {n + 1} {name}ville {n + 2} {name}land",
            f"The cat {name}ed {name}ly {name}s",
        ]

    names = map("".join, itertools.product("BDKLM", "aeio"))
    pages = [make_page(n, name) for n, name in enumerate(names)]
    actual = sorted(dedup_lines(documents(map("\n".join, pages))).collect())
    dropped = [row.dropped_lines for row in actual]
    assert dropped == plain.boilerplate_lines(pages) == [[], *[list(range(6))] * 19]


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_spare_copies_leaves_near_duplicates_unchanged(documents, settings, broadcast):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    words = ["".join(letters) for letters in itertools.product("abcdef", repeat=3)]
    shared_text = " ".join(words[:100])
    unique_text = " ".join(words[100:140])
    near_duplicates = [f"{shared_text}\n{word}" for word in words[-8:]]
    docs = documents([*near_duplicates, f"{shared_text}\n{unique_text}"])
    actual = sorted(dedup_lines(docs, TemplateTree(spare_copies=True)).collect())
    assert [row.text for row in actual] == [*near_duplicates, unique_text]


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_rare_variants_match_frequent_line_template(documents, settings, broadcast):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    lines = [
        "Share this page with all your friends and family today",
        "Share this offer by mail to win one free month",
    ]
    variants = [
        "Share this post with all your friends and family today",
        "Share this page with all your dear old school mates",
        "Share this offer by phone to win one free month",
    ]
    partial_match = "Share this page with all who asked about our trip"
    docs = documents([*lines * 20, *variants, partial_match])
    remaining_texts = [
        row.text for row in sorted(dedup_lines(docs).collect()) if row.text
    ]
    assert remaining_texts == [*lines, partial_match]


@pytest.mark.parametrize(("broadcast", "keep_first"), [("10m", True), ("-1", False)])
def test_deduplicates_paragraph_in_two_documents_unless_they_are_near_duplicates(
    documents, settings, broadcast, keep_first
):
    def make_text(prefix, length):
        words = [prefix + a + b for a, b in itertools.product("abcdefgh", repeat=2)]
        return " ".join(words[:length])

    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    lines = (
        [make_text("p", 51)] * 2
        + [make_text("q", 50)] * 2
        + [f"{make_text('r', 51)} {n}" for n in (1, 2)]
    )
    texts = [
        f"{line}\n{make_text(prefix, 30)}" for line, prefix in zip(lines, "abcdef")
    ]
    # Append the original, a duplicate, a text at exactly 80% similarity and one just below that.
    original = make_text("s", 60)
    texts += [
        original,
        original,
        f"{original}\n{make_text('t', 14)}",
        f"{original}\n{make_text('u', 15)}",
    ]
    actual = dedup_lines(
        documents(texts), TemplateTree(keep_first=keep_first)
    ).collect()
    expected = dict.fromkeys([1, 9] if keep_first else [0, 1, 6, 9], [0])
    assert {
        row.doc_id: row.dropped_lines for row in actual if row.n_dropped
    } == expected


def test_min_docs_counts_distinct_documents(documents):
    line = "only two documents have this"
    rows = [*enumerate(plain.EDGE_CASE_TEXTS), (50, f"{line}\n" * 9), *[(51, line)] * 4]
    rows += [(n, f"all three have this\r\nand more\n{n}") for n in (61, 61, 60, None)]
    actual = dedup_lines(documents(rows), TemplateTree(min_docs=3)).collect()
    expected = [(n, str(n) if n in (60, 61) else text) for n, text in rows]
    assert sorted((row[:2] for row in actual), key=str) == sorted(expected, key=str)


def test_remove_boilerplate_keeps_all_columns_and_drops_only_emptied_documents(
    documents,
):
    docs = documents(["same old line\nfresh", "same old line\n ", "", None])
    clean_df = remove_boilerplate(docs, TemplateTree(min_docs=2, keep_first=False))
    assert clean_df.columns == docs.columns
    assert sorted(row[:2] for row in clean_df.collect()) == [
        (0, "fresh"),
        (2, ""),
        (3, None),
    ]


def test_deduplicates_lines_shared_by_all_documents_with_broadcast_disabled(
    documents, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    names = ["".join(letters) for letters in itertools.product("abcdefg", repeat=3)]
    docs = documents(
        [f"{name}\nSent by {name} from a phone\nBack to top" for name in names]
    )
    assert [row.text for row in sorted(dedup_lines(docs).collect())][1:] == names[1:]


def test_empty_input_returns_no_rows(documents):
    assert dedup_lines(documents([])).collect() == []


def test_job_drops_frequent_lines_and_duplicate_paragraphs(spark, sample_dir, sample):
    lines = {doc["doc_id"]: doc["text"].split("\n") for doc in sample("documents")}
    doc_ids_by_line = defaultdict(set)
    doc_ids_by_leaf = defaultdict(set)

    def get_leaf_key(line):
        return len(line.split()), *plain.masked_tokens(line)[:2]

    def get_shingles(doc_id):
        return set(
            plain.runs(plain.words(plain.ascii_lower("\n".join(lines[doc_id]))), 5)
        )

    def should_drop_paragraph(line, doc_id):
        first_id = min(doc_ids_by_line[line])
        is_duplicate = len(line.split()) > 50 and doc_id != first_id
        return is_duplicate and not plain.is_similar(
            get_shingles(doc_id), get_shingles(first_id), 0.8
        )

    for doc_id, doc_lines in lines.items():
        for line in doc_lines:
            doc_ids_by_line[line].add(doc_id)
            doc_ids_by_leaf[get_leaf_key(line)].add(doc_id)
    actual = jobs.line_dedup(spark, sample_dir).collect()
    assert len(actual) == len(lines)
    for row in actual:
        doc_lines = list(enumerate(lines[row.doc_id]))
        assert row.text == "\n".join(
            line for n, line in doc_lines if n not in row.dropped_lines
        )
        for n, line in doc_lines:
            is_frequent = len(doc_ids_by_line[line]) >= 5 and line.strip()
            if is_frequent and row.doc_id > min(doc_ids_by_line[line]):
                assert n in row.dropped_lines
            if len(doc_ids_by_leaf[get_leaf_key(line)]) < 5:
                assert (n in row.dropped_lines) == should_drop_paragraph(
                    line, row.doc_id
                )
