"""Shared corpus fixtures for the LLM tests."""

import pytest

from tests.llm import odd_corpus


@pytest.fixture(scope="session")
def corpus_dirs(sample_dir, tmp_path_factory):
    return {
        "sample": sample_dir,
        "odd": odd_corpus.write_tables(tmp_path_factory.mktemp("odd corpus")),
        "empty": odd_corpus.write_tables(
            tmp_path_factory.mktemp("empty"), docs=[], items=[], pages=[], labels=[]
        ),
    }
