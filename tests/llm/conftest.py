import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def corpus_rows(corpus) -> list[dict]:
    return pq.read_table(f"{corpus}/documents.parquet").sort_by("doc_id").to_pylist()


@pytest.fixture(scope="session")
def corpus_texts(corpus_rows) -> list[str]:
    return [row["text"] for row in corpus_rows]
