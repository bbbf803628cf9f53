import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def sample_rows(sample_dir) -> list[tuple]:
    """Return the generated documents as ``(doc_id, text, source)`` tuples."""
    table = pq.read_table(
        f"{sample_dir}/documents.parquet", columns=["doc_id", "text", "source"]
    )
    return list(zip(*table.to_pydict().values()))
