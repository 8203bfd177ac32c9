"""Pipeline that cleans raw documents and tokenizes them into a training corpus.

Each stage consumes the output of the previous stage. All but the last preserve the input schema.
Each stage's output is written as Parquet before the next stage starts.

Every stage returns an empty table for empty input, processes texts of any length without
truncation, and is unaffected by extra columns, regardless of their names.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, length, xxhash64

from bugmart.llm import bpe, language_id
from bugmart.llm.corpus import read_corpus_table, repartition_if_needed
from bugmart.llm.decontamination import remove_contaminated
from bugmart.llm.jaccard_join import remove_near_duplicates
from bugmart.llm.jobs import load_vocabulary, token_digests
from bugmart.llm.line_templates import TemplateTree, remove_boilerplate
from bugmart.session import changed_settings
from bugmart.sources.revisions import is_published, publish, read_published
from bugmart.storage import materialize

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 6 * 1024 * 1024
BPE_INDEX_BYTES = 4 * 1024 * 1024


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language cannot be confidently identified.

    The model is trained on the labels in ``lang``. If there are no labels, every text containing a
    letter is kept. Null and empty texts are dropped. Rows are filtered independently, so duplicate
    rows are preserved.
    """
    docs = _prepare_documents(docs)
    model = language_id.train(docs)
    if not model.families:
        return docs.where(col("text").rlike(language_id.LETTER_PATTERN))
    return language_id.filter_by_language(docs, model)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove boilerplate lines, drop boilerplate-only documents and recompute ``n_chars``.

    The document with the lowest id keeps these lines. So do its near-duplicates, which the next
    stage would fail to match once stripped. Null and empty texts pass through unchanged. Duplicate
    rows are counted once but preserved in the output.
    """
    cleaned_df = remove_boilerplate(
        _prepare_documents(docs), TemplateTree(spare_copies=True)
    )
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near-duplicates, keeping the document with the lowest id in each cluster.

    Texts with no words are all kept. Rows with a null id are dropped, and the rest are deduplicated
    by id.
    """
    return remove_near_duplicates(_prepare_documents(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps with the benchmark.

    Texts with no words are all kept. Rows with a null id are dropped, and the rest are deduplicated
    by id.
    """
    return remove_contaminated(
        _prepare_documents(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, with digests of the ids and of the decoded text.

    Produces one output row per input row. Null and empty texts have no tokens.
    """
    tokens_df = bpe.round_trip(
        _prepare_documents(docs), load_vocabulary(), BPE_INDEX_BYTES
    )
    return tokens_df.select("doc_id", *token_digests(), "ids")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    If ``output_dir`` is set, each stage's output is published under the stage name, in a
    subdirectory keyed by a fingerprint of the input files. A rerun then resumes after the last
    completed stage, unless the input has changed. Without ``output_dir``, the outputs are retained
    only until the application ends.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    publish_dir = (
        output_dir and f"{output_dir}/input-{_fingerprint_inputs(spark, sf_dir)}"
    )
    batch_bytes = spark.conf.get(ARROW_BATCH_SETTING, None) or str(ARROW_BATCH_BYTES)
    with changed_settings(spark, {ARROW_BATCH_SETTING: batch_bytes}):
        for stage_name, stage in STAGES:
            if publish_dir is None:
                docs = materialize(stage(spark, docs, sf_dir))
            elif is_published(spark, stage_name, publish_dir):
                docs = read_published(spark, stage_name, publish_dir)
            else:
                docs = publish(stage(spark, docs, sf_dir), stage_name, publish_dir)
    return docs


def _fingerprint_inputs(spark: SparkSession, sf_dir: str) -> str:
    """Hash the input files' paths, sizes and modification times without reading data columns."""
    metadata_columns = [
        f"_metadata.file_{field}" for field in ("path", "size", "modification_time")
    ]
    document_hashes, benchmark_hashes = (
        read_corpus_table(spark, sf_dir, name).select(
            xxhash64(*metadata_columns).alias("file")
        )
        for name in ("documents", "benchmark")
    )
    combined_hash = (
        document_hashes.union(benchmark_hashes)
        .distinct()
        .agg(bit_xor("file"))
        .first()[0]
    )
    return hashlib.sha256(str(combined_hash).encode()).hexdigest()[:16]


def _prepare_documents(docs: DataFrame) -> DataFrame:
    """Set a small Arrow batch size unless one is configured, then repartition if needed.

    The stages share executors, and some of them fill the heap. Each batch is held by both the JVM
    and the Python worker, so Spark's default batch size would leave no memory headroom.
    """
    if docs.sparkSession.conf.get(ARROW_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))
    return repartition_if_needed(docs)
