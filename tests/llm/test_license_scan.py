"""Tests for detecting license notices and classifying all other text as unknown."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql.functions import lit

from bugmart.llm import jobs, license_scan, license_texts
from tests.llm import plain

# Synthetic notices whose wording does not appear in the training examples.
UNSEEN_NOTICES = {
    "Our parser is made available under the MIT License, see the file COPYING.": "MIT",
    "# spdx-license-identifier: bsd-2-clause": "BSD",
    "Photos on this page are licensed under CC BY-SA 4.0 unless noted.": "CC-BY-SA",
    "The data set is released under the CC BY 4.0 terms.": "CC-BY",
    "Slides licensed under CC BY-NC-SA 4.0 by their author": "CC-BY-NC",
    "(c) 2031 Example Ltd. All rights reserved.": "proprietary",
    "Copyright 2031 Example Ltd. All rights reserved. Licensed under the Apache License.": "Apache",
    " * The library is released under the GNU Lesser\n * General Public License.": "LGPL",
    "The game engine is licensed under the GNU General\r\nPublic License.": "GPL",
}
OTHER_TEXTS = [
    "He applied to MIT and got a fishing license.",
    "Wir gehen mit dem Hund und mit der Katze.",
    "The prisoner was released under the new law.",
    "The general said that public order was restored.",
    "Licensed under the Imaginary Widget License.",
    "An Apache helicopter flew over version control.",
]


@pytest.fixture(scope="module")
def model(spark):
    return license_scan.train(spark)


def collect_scan_results(docs, model):
    return {row.doc_id: row for row in license_scan.scan(docs, model).collect()}


def test_classifies_unseen_notices_without_false_positives(documents, model):
    results = collect_scan_results(documents([*UNSEEN_NOTICES, *OTHER_TEXTS]), model)
    expected = [*UNSEEN_NOTICES.values(), *["unknown"] * len(OTHER_TEXTS)]
    assert [results[doc_id].license for doc_id in sorted(results)] == expected


def test_handles_versions_dual_licenses_negations_and_mentions(documents, model):
    expected = {
        "SPDX-License-Identifier: GPL-3.0-only": ["GPL"],
        "Licensed under GPLv2.": ["GPL"],
        "Licensed under the Boost Software License, Version 1.0.": [],
        "This project is not licensed under the MIT License.": [],
        "A programmer wrote the GNU General Public License in 1989.": [],
        "SPDX-License-Identifier: MIT OR Apache-2.0": ["Apache", "MIT"],
        "License: MIT\nLicense: GPLv3": ["GPL", "MIT"],
    }
    results = collect_scan_results(documents(expected), model)
    assert {
        text: results[doc_id].families for doc_id, text in enumerate(expected)
    } == expected


def test_probabilities_match_manual_calculation_from_weights(documents, model):
    texts = [*UNSEEN_NOTICES, *OTHER_TEXTS]
    notices = license_scan.find_notices(
        documents(texts), model, min_probability=0
    ).collect()
    assert len(notices) >= len(texts)
    for row in notices:
        words = re.findall("[a-z0-9]+", texts[row.doc_id].lower())
        ngrams = {*words, *map(" ".join, plain.runs(words, 2))}
        active_weights = [
            w for ngram, w in zip(model.vocabulary, model.weights) if ngram in ngrams
        ]
        logits = dict(
            zip(model.families, map(sum, zip(model.intercepts, *active_weights)))
        )
        odds_against = math.exp(logits["unknown"] - logits[row.family])
        assert row.probability == pytest.approx(1 / (1 + odds_against), abs=1e-6)


def test_model_save_load_round_trip(model, tmp_path):
    model.save(tmp_path / "model.json")
    assert license_scan.LicenseModel.load(tmp_path / "model.json") == model


def test_probabilities_are_calibrated(documents, model):
    families, texts = zip(*license_texts.examples())
    notices = license_scan.find_notices(
        documents(texts), model, min_probability=0
    ).collect()
    num_correct = sum(row.family == families[row.doc_id] for row in notices)
    assert num_correct >= 0.95 * sum(family != "unknown" for family in families)
    assert sum(row.probability for row in notices) == pytest.approx(
        num_correct, rel=0.05
    )


def test_finds_notices_anywhere_in_long_text(documents, model):
    filler = "Nothing to see here. " * 5_000
    text = f"{filler}\n{filler} Released under the MIT License. {filler}\n\nLicensed under GNU GPL"
    notices = (
        license_scan.find_notices(documents([text]), model)
        .orderBy("paragraph")
        .collect()
    )
    assert [(row.paragraph, row.family, row.confirmed) for row in notices] == [
        (1, "MIT", True),
        (2, "GPL", True),
    ]
    assert collect_scan_results(documents([text]), model)[0].families == ["GPL", "MIT"]


def test_predicted_family_without_template_match_is_unconfirmed(documents, model):
    row = collect_scan_results(
        documents(["Something about Affero General terms and the GNU Affero"]), model
    )[0]
    assert (row.license, row.families, row.unconfirmed) == ("unknown", [], ["AGPL"])


def test_first_grant_sets_license_and_overrides_all_rights_reserved(documents, model):
    # Synthetic texts that follow the layout of real license files.
    copyright_header = "Copyright 2031 Example Ltd.\nAll rights reserved.\n\n"
    texts = [
        copyright_header,
        copyright_header + license_texts.NOTICES["BSD"][0],
        "GNU GENERAL PUBLIC LICENSE\n\nLibraries are released under the GNU LGPL.",
        "GNU Free Documentation License\n\nExamples are licensed under the GNU GPL.",
    ]
    results = collect_scan_results(documents(texts), model)
    assert [
        (row.license, row.families, row.unconfirmed) for row in sorted(results.values())
    ] == [
        ("proprietary", ["proprietary"], []),
        ("BSD", ["BSD"], ["proprietary"]),
        ("GPL", ["GPL", "LGPL"], []),
        ("GFDL", ["GFDL", "GPL"], []),
    ]


def test_generic_license_wording_does_not_confirm_family(spark, model):
    generic_words = "this project is distributed under the terms of the".split()
    bigrams = [" ".join(pair) for pair in plain.runs(generic_words, 2)]

    def compute_similarity(ngrams):
        features = [
            model.vocabulary.index(ngram)
            for ngram in ngrams
            if ngram in model.vocabulary
        ]
        return model.similarity(lit(features), lit(model.families.index("MIT")))

    scores_df = spark.range(1).select(
        compute_similarity(bigrams), compute_similarity([*bigrams, "the mit"])
    )
    assert tuple(scores_df.first()) == (0, 1)


def test_scan_handles_edge_cases_duplicates_and_empty_input(documents, model):
    notice = "Released under the MIT License."
    rows = [
        *enumerate(plain.EDGE_CASE_TEXTS),
        (98, notice),
        (99, notice),
        (99, notice),
        (None, notice),
    ]
    results = collect_scan_results(documents(rows), model)
    assert {results[n][1:4] for n in range(len(plain.EDGE_CASE_TEXTS))} == {
        ("unknown", None, None)
    }
    assert (
        results[98][1:] == results[99][1:] == results[None][1:]
        and results[98].license == "MIT"
    )
    assert collect_scan_results(documents([]), model) == {}


def test_job_finds_sample_notices_without_python_udfs(
    spark, sample_dir, sample, capsys
):
    family_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
        "This work is licensed under the GNU General Public License, version 3.": "GPL",
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "proprietary",
    }
    result_df = jobs.license_families(spark, sample_dir)
    result_df.explain()
    assert not re.search("Python|Arrow|RDD", capsys.readouterr().out)
    assert {row.doc_id: row.families for row in result_df.collect()} == {
        doc["doc_id"]: [
            family
            for notice, family in family_by_notice.items()
            if notice in doc["text"]
        ]
        for doc in sample("documents")
    }
