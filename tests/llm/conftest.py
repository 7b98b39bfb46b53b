"""Fixtures for synthetic test corpora."""

import pytest

from tests.llm.corpora import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("awkward-corpus"), **make_edge_case_tables()
    )


@pytest.fixture(params=["awkward_corpus", "small_sample"])
def corpus(request) -> str:
    return request.getfixturevalue(request.param)
