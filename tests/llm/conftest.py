import pytest
from pyspark.sql import DataFrame

from tests.llm.corpus import EDGE_CASE_DOCUMENTS, make_documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return with_clashing_columns(make_documents(spark, EDGE_CASE_DOCUMENTS))


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return make_documents(spark, [])


@pytest.fixture(scope="session")
def sample(samples) -> str:
    return str(samples / "sf0.01")
