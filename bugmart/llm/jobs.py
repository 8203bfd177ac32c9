"""Jobs that run each operator on a full table in a data directory with production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrays_overlap,
    assert_true,
    col,
    concat,
    concat_ws,
    isnull,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
)

from bugmart.llm import (
    bpe,
    language_id,
    license_scan,
    masked_lm,
    merkle,
    quality_ranker,
    sentence_pieces,
    warc,
)
from bugmart.llm.corpus import fold, read_corpus_table, read_documents
from bugmart.llm.decontamination import detect_contamination
from bugmart.llm.jaccard_join import cluster_near_duplicates
from bugmart.llm.line_templates import dedup_lines
from bugmart.llm.quality_rules import BASE_RULES, apply_rules
from bugmart.llm.spelling_variants import count_words, group_variants, extract_words
from bugmart.storage import materialize, new_folder_path

TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the standard quality rules to every document and flag base rule failures."""
    results = apply_rules(read_documents(spark, data_dir))
    base_failed = arrays_overlap(
        "failed_rules", lit([rule.name for rule in BASE_RULES])
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    other_cols = [
        name for name in results.columns if name not in (*leading_cols, "kept")
    ]
    return results.select(
        *leading_cols, base_failed.alias("base_failed"), "kept", *other_cols
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document; return token counts and digests for auditing."""
    tokens = bpe.round_trip(read_documents(spark, data_dir), load_vocabulary(tokenizer))
    return tokens.select("doc_id", *token_digests())


def quality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a ranker on label-derived preferences with a 20% holdout, and score every document."""
    docs = read_documents(spark, data_dir)
    held_out = fold("doc_id", 5) == 0
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    labels = labels.select("doc_id", col("quality").alias("label"))
    ranker = quality_ranker.fit(docs, quality_ranker.preferences_from_labels(labels))
    strengths = materialize(ranker.strengths(docs))
    scored = quality_ranker.classify(
        strengths, quality_ranker.find_best_reject_fraction(strengths, labels)
    )
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "strength"
    )


def pseudo_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a masked language model on all documents, and score each by pseudo-likelihood."""
    docs = read_documents(spark, data_dir)
    return masked_lm.score(docs, masked_lm.train(docs))


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license families declared in each document."""
    return license_scan.scan(read_documents(spark, data_dir), license_scan.train(spark))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster duplicate and near-duplicate documents."""
    return cluster_near_duplicates(read_documents(spark, data_dir))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template recurs across documents."""
    return dedup_lines(read_documents(spark, data_dir))


def warc_round_trip(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``folder``, read them back and return record metadata."""
    folder = folder or new_folder_path(spark, "warc")
    warc.write_archives(read_corpus_table(spark, data_dir, "pages"), folder)
    records = warc.read_archives(spark, folder).select(
        "page_id",
        "record_type",
        "record_id",
        "refers_to",
        "payload_digest",
        length("payload").cast("long").alias("payload_bytes"),
        "fault",
    )
    validated = materialize(
        records.where(isnull(assert_true(isnull("fault"), col("fault"))))
    )
    return warc.resolve_revisits(
        validated, "page_id", "payload_bytes", "payload_digest"
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        when(col("record_type") == "revisit", col("original.page_id")).alias(
            "refers_to"
        ),
    )


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return detect_contamination(read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("long").alias("n_items"),
        sha2(concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
        "n_near",
    )


def language_identification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier with a 25% holdout, and predict the language of every document."""
    docs = read_documents(spark, data_dir)
    held_out = fold("doc_id", 4) == 2
    predictions = language_id.predict_language(
        docs, language_id.train(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def manifest_audit(
    spark: SparkSession, data_dir: str, copy: DataFrame | None = None
) -> DataFrame:
    """Build a Merkle manifest of all documents, and verify each row of ``copy`` against it.

    ``copy`` defaults to the documents themselves. Each inclusion proof is reported as a digest.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    audited = merkle.verify(merkle.build(docs), docs if copy is None else copy)
    siblings = transform("path", lambda step: concat(step["before"], step["after"]))
    proof_digest = sha2(array_join(siblings, ""), 256).alias("proof_sha256")
    return audited.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Encode and decode every document with a SentencePiece model; return counts and digests."""
    path = model or Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    docs = read_documents(spark, data_dir)
    return sentence_pieces.round_trip(
        docs, sentence_pieces.load_model(path)
    ).selectExpr(
        "doc_id",
        "octet_length(packed) div 4 AS n_tokens",
        "sha2(packed, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map long, recurring words in the corpus to their canonical spellings."""
    return group_variants(count_words(extract_words(read_documents(spark, data_dir))))


def load_vocabulary(tokenizer: str | None = None) -> bpe.Vocabulary:
    """Load the vocabulary from a path, defaulting to the standard file in ``TOKENIZER_DIR``."""
    return bpe.Vocabulary.load(
        tokenizer or Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]
