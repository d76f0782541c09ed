import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_folder) -> list[tuple]:
    """Load the sample documents as (doc_id, text, lang, source) tuples."""
    table = pq.read_table(
        f"{sample_folder}/documents.parquet",
        columns=["doc_id", "text", "lang", "source"],
    )
    return [tuple(row.values()) for row in table.to_pylist()]
