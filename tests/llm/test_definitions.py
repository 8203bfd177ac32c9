"""Tests that jobs with a SQL definition match its columns, types and rows exactly."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bugmart.llm import jobs
from bugmart.plans.definitions import load_job_sql
from tests.comparing import assert_matches_sql
from tests.llm import plain

JOBS = [
    jobs.quality_rules,
    jobs.jaccard_components,
    jobs.warc_round_trip,
    jobs.decontamination,
    jobs.spelling_groups,
]


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, sample, tmp_path_factory):
    """Write the sample tables plus duplicated edge cases and benchmark texts with a word inserted."""
    edited_texts = [
        item["text"].replace(" ", " inserted ", 1) for item in sample("benchmark")
    ]
    additions = {
        "documents": ("doc_id", "text", [*plain.EDGE_CASE_TEXTS * 2, *edited_texts]),
        "pages": ("page_id", "html", plain.EDGE_CASE_TEXTS * 2),
        "benchmark": ("item_id", "text", [None, "?!", "École", "again " * 20]),
    }
    output_dir = tmp_path_factory.mktemp("corpus")
    for table_name, (id_column, text_column, texts) in additions.items():
        table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        rows = [{id_column: -1 - n, text_column: text} for n, text in enumerate(texts)]
        table = pa.concat_tables([table, pa.Table.from_pylist(rows, table.schema)])
        pq.write_table(table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_sql_definition(spark, corpus_dir, job):
    assert_matches_sql(job(spark, corpus_dir), load_job_sql(job), corpus_dir)
