import pyarrow.parquet as pq
import pytest

from lectern.llm.tables import DOCUMENTS_SCHEMA
from tests.llm.corpus import EDGE_CASE_DOCS, Doc, load_sample_docs
from tests.support import create_arrow_table


@pytest.fixture(scope="session")
def docs(small_tables) -> list[Doc]:
    """Provide the sample documents plus the edge cases."""
    return load_sample_docs(small_tables) + EDGE_CASE_DOCS


@pytest.fixture(scope="session")
def write_docs(spark, tmp_path_factory):
    """Provide a function that writes documents to a temporary data directory and returns its path."""

    def write(rows: list[Doc]) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        pq.write_table(
            create_arrow_table(DOCUMENTS_SCHEMA, rows), folder / "documents.parquet"
        )
        return str(folder)

    return write


@pytest.fixture(scope="session")
def docs_dir(docs, write_docs) -> str:
    return write_docs(docs)
