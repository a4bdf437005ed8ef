import pytest

from tests.llm import corpus


@pytest.fixture
def odd_docs(spark):
    """Edge-case documents (null, empty, very long and duplicate) with conflicting extra column names."""
    return corpus.with_conflicting_columns(corpus.table(spark, corpus.EDGE_CASE_DOCS))


@pytest.fixture
def no_docs(spark):
    return corpus.table(spark, [])
