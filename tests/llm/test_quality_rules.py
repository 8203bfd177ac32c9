"""Tests for rule-based quality filtering: text statistics, rule results and the query plan."""

from __future__ import annotations

import random
import re

from bugmart.llm import jobs
from bugmart.llm.quality_rules import Rule, apply_rules
from tests.llm import plain

PROSE = (
    "The keeper of the lighthouse wrote in his book that the wind had turned to the north\n"
    "and that no ship was seen for a week, which was rare at this time of year."
)


def test_counts_match_reference_on_edge_case_and_repetitive_texts(documents):
    rng = random.Random(1)
    repetitive_texts = [
        "".join(rng.choices(["a ", "b ", "a\n"], k=n)) for n in range(0, 400, 7)
    ]
    texts = plain.EDGE_CASE_TEXTS + repetitive_texts
    for row in apply_rules(documents(texts)).collect():
        assert plain.base_counts(texts[row.doc_id]).items() <= row.asDict().items()


def test_each_low_quality_text_fails_only_the_expected_rule(documents):
    words = PROSE.split()
    cases = {
        PROSE: [],
        "The note is too short to be of use.": ["length"],
        f"{PROSE} {PROSE}": ["repetition"],
        PROSE.replace("h", "h" * 30): ["word_length"],
        PROSE.replace(" the ", " the## "): ["symbols"],
        PROSE.upper(): ["capitals"],
        " ".join(f"item{n}" for n in range(30)): ["stop_words"],
        PROSE + "\nmenu" * 7: ["duplicate_lines"],
        "\n".join(f"• {' '.join(words[n::3])}" for n in range(3)): ["bullet_lines"],
        PROSE.replace("\n", "...\n"): ["ellipsis_lines"],
    }
    results = sorted(apply_rules(documents(list(cases))).collect())
    assert [row.failed_rules for row in results] == list(cases.values())
    assert [row.doc_id for row in results if row.kept] == [0]


def test_custom_rules_have_inclusive_bounds(documents):
    rules = [
        Rule("few", "n_words", least=2, most=4),
        Rule("marks", "n_symbols", "n_words", 0, 0.5),
    ]
    docs_df = documents(["a", "a #", "# #", "a b c d", "a b c d e"])
    assert [r.kept for r in sorted(apply_rules(docs_df, rules).collect())] == [
        0,
        1,
        0,
        1,
        0,
    ]
    assert all(row.kept for row in apply_rules(docs_df, []).collect())


def test_preserves_duplicates_and_null_ids_and_handles_empty_input(documents):
    results = apply_rules(documents([(1, PROSE), (1, PROSE), (None, None)])).collect()
    assert [(row.doc_id, row.kept) for row in results] == [
        (1, True),
        (1, True),
        (None, False),
    ]
    assert apply_rules(documents([])).count() == 0


def test_job_matches_reference_and_labels(spark, sample_dir, sample, capsys):
    result_df = jobs.quality_rules(spark, sample_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|Aggregate|Generate", capsys.readouterr().out)
    rows = {row.doc_id: row for row in result_df.collect()}
    for doc in sample("documents"):
        row, counts = rows[doc["doc_id"]], plain.base_counts(doc["text"])
        assert counts.items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)
    labels = [
        label for label in sample("labels") if not rows[label["doc_id"]].base_failed
    ]
    correct = [rows[label["doc_id"]].kept == label["quality"] for label in labels]
    assert sum(correct) >= 0.98 * len(correct)
