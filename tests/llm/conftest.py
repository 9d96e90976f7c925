"""Shared data directory fixtures for the corpus tests."""

import pytest

from tests.llm.corpus import edge_case_rows, write_corpus_tables


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return write_corpus_tables(
        tmp_path_factory.mktemp("awkward_corpus"), edge_case_rows()
    )


@pytest.fixture(scope="session")
def repeated_corpus(tmp_path_factory):
    """Write a corpus with duplicated edge-case rows, an ID with conflicting rows, and a null ID."""
    tables = {
        name: [*rows[:8] * 2, (rows[0][0], *rows[-1][1:]), (None, *rows[-2][1:])]
        for name, rows in edge_case_rows().items()
    }
    return write_corpus_tables(tmp_path_factory.mktemp("repeated_corpus"), tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus_tables(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(params=["larger_sample_dir", "awkward_corpus"])
def corpus_dir(request):
    return request.getfixturevalue(request.param)
