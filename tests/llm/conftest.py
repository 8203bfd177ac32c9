"""Document fixtures for the corpus operator tests."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "score size count doc row component term position ids kept counts lot paragraph".split()


@pytest.fixture(scope="session")
def documents(spark):
    """Return a factory that builds a DataFrame from texts or (id, text) pairs.

    The DataFrame includes extra columns whose names collide with the operators' internal columns.
    """

    def make_documents(rows, **columns):
        rows = [
            row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)
        ]
        arrays = {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            **{name: pa.array(values, pa.string()) for name, values in columns.items()},
            **{
                name: pa.array(["extra"] * len(rows), pa.string())
                for name in CONFLICTING_COLUMNS
            },
        }
        return spark.createDataFrame(pa.table(arrays))

    return make_documents


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a function that reads the rows of a sample table by name."""
    return lambda table_name: pq.read_table(
        f"{sample_dir}/{table_name}.parquet"
    ).to_pylist()
