"""Tests for Merkle manifests and proofs against in-memory reference trees."""

from __future__ import annotations

from functools import partial

import pytest

from bugmart.llm import jobs, merkle
from bugmart.llm.merkle_nodes import TOP_TREE_ID
from tests.comparing import sort_rows, collect_sorted
from tests.llm import plain

COLUMNS = ("doc_id", "lang", "text")
PROOF_COLUMNS = ("doc_id", "leaf", "subroot", "root", "path")


@pytest.mark.parametrize(
    ("arity", "batch", "broadcast"), [(8, 4096, "10m"), (2, 5, "-1")]
)
def test_proofs_match_reference_tree(documents, settings, arity, batch, broadcast):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast})
    # Cover a full tree, a tree whose last sibling group has one leaf, single-leaf trees,
    # and names that sort differently in UTF-16.
    sizes = {
        "en": 65,
        "de": 64,
        None: 9,
        "": 1,
        "-": 2,
        "Z": 1,
        "é": 8,
        "～": 1,
        "😀": 1,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [(70 - n * 37 % 152, f"text {n}") for n in range(len(langs))]
    rows += [*enumerate(plain.EDGE_CASE_TEXTS), (None, "no id"), *[(500, "copy")] * 3]
    docs = documents(rows, lang=langs + ["odd"] * (len(rows) - len(langs)))

    manifest = merkle.build(docs, columns=COLUMNS, arity=arity, batch_leaves=batch)

    expected = plain.merkle_proofs(
        docs.collect(), arity, partial(plain.leaf, columns=COLUMNS)
    )
    assert collect_sorted(
        merkle.build_proofs(manifest, batch_leaves=batch), *PROOF_COLUMNS
    ) == sort_rows(expected)
    assert manifest.root == expected[0][3]
    assert collect_sorted(merkle.verify(manifest, docs, batch), "verified") == [
        (True,)
    ] * len(rows)


def test_multiproof_omits_derivable_nodes(documents):
    docs = documents([f"text {n}" for n in range(9)], lang=["de"] * 8 + ["en"])
    manifest = merkle.build(docs, columns=COLUMNS, arity=2)

    def collect_proof_nodes(condition):
        _, nodes = merkle.build_multiproofs(manifest, manifest.leaves.where(condition))
        return collect_sorted(nodes, "tree", "level", "index")

    assert collect_proof_nodes("doc_id IN (0, 1, 3)") == [
        (TOP_TREE_ID, 0, 1),
        (0, 0, 2),
        (0, 2, 1),
    ]
    assert collect_proof_nodes("true") == []


def test_saved_manifest_verifies_unchanged_rows_and_rejects_modified_or_unknown_rows(
    spark, documents, tmp_path
):
    docs = documents(["Kept", "Changed", None, "Moved", "Not shown"], lang=["en"] * 5)
    merkle.build(docs, columns=COLUMNS).save(str(tmp_path / "manifest"))
    manifest = merkle.Manifest.load(spark, str(tmp_path / "manifest"))
    rows_to_verify = [
        (0, "Kept"),
        (0, "Kept"),
        (1, "changed"),
        (2, ""),
        (7, "Kept"),
        (3, "Moved"),
    ]

    audit_df = merkle.verify(
        manifest, documents(rows_to_verify, lang=["en"] * 5 + ["de"])
    )

    assert collect_sorted(
        audit_df.selectExpr("doc_id", "verified", "root", "folded_root = root")
    ) == [
        *[(0, True, manifest.root, True)] * 2,
        *[(doc_id, False, manifest.root, False) for doc_id in (1, 2, 3)],
        (7, False, None, None),
    ]


def test_root_is_leaf_hash_for_single_row_and_none_for_empty_input(documents):
    single_row_df = documents(["alone"], lang=["en"])
    empty_df = documents([], lang=[])
    digest = plain.sha256("1:02:en5:alone")
    audit_df = merkle.verify(
        merkle.build(single_row_df, columns=COLUMNS), single_row_df
    )
    assert collect_sorted(audit_df) == [(0, digest, digest, digest, [], digest, True)]
    empty_manifest = merkle.build(empty_df, columns=COLUMNS)
    assert (
        empty_manifest.root is None
        and merkle.verify(empty_manifest, empty_df).collect() == []
    )
    assert collect_sorted(merkle.verify(empty_manifest, single_row_df), "verified") == [
        (False,)
    ]


def test_job_verifies_every_document(spark, sample_dir, sample):
    expected = [
        (*proof, root, plain.sha256("".join(map("".join, path))), root, True)
        for *proof, root, path in plain.merkle_proofs(sample("documents"))
    ]
    assert collect_sorted(jobs.manifest_audit(spark, sample_dir)) == sort_rows(expected)
