"""Fixtures that provide small corpora for the corpus operator tests."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(spark):
    """Return a factory for document DataFrames from ``{doc_id: text}`` or ``(doc_id, text)`` rows."""

    def make_docs(rows):
        rows = list(rows.items() if isinstance(rows, dict) else rows)
        ids = pa.array([doc_id for doc_id, _ in rows], pa.int64())
        texts = pa.array([text for _, text in rows], pa.string())
        return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts}))

    return make_docs


@pytest.fixture(scope="session")
def sample_table(sample):
    """Return a function that reads a sample table as a list of dicts."""
    return lambda name: pq.read_table(f"{sample}/{name}.parquet").to_pylist()


@pytest.fixture(scope="session")
def sample_texts(sample_table) -> dict[int, str]:
    return {row["doc_id"]: row["text"] or "" for row in sample_table("documents")}
