import pytest

from tests.llm.corpora import create_edge_case_documents


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(spark):
    return create_edge_case_documents(spark)
