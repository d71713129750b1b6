"""Input documents for comparing end-to-end queries with Python reference implementations."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import Document


@pytest.fixture(scope="session")
def given_documents(small_archive: str) -> list[Document]:
    table = pq.read_table(f"{small_archive}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
