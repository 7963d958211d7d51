import pytest


@pytest.fixture(scope="session")
def documents(table):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs."""
    return lambda rows: table("doc_id long, text string", *rows)


@pytest.fixture(scope="session")
def sample_folder(data_root):
    return str(data_root / "sf0.01")
