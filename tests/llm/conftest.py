"""Document corpus fixtures for the query tests."""

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows, write_table


@pytest.fixture(scope="session")
def documents(folder):
    """Return the smallest document dataset plus the edge-case texts, which get negative ids."""
    base_rows = [
        tuple(row.values()) for row in read_rows(folder("sf0.001"), "documents")
    ]
    return base_rows + [(-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]


@pytest.fixture(scope="session")
def texts(documents):
    return {row[0]: row[1] for row in documents}


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory, documents):
    return write_table(tmp_path_factory.mktemp("corpus"), "documents", documents)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    path = tmp_path_factory.mktemp("no-rows")
    for table_name in ("documents", "embeddings", "pages"):
        write_table(path, table_name, [])
    return str(path)
