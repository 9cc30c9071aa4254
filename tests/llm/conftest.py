import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(data_root):
    """Sample dataset with 200 documents."""
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir):
    return pq.read_table(f"{corpus_dir}/documents.parquet").to_pylist()
