"""Shared fixtures for the corpus operator tests: a small corpus that covers edge cases."""

import pytest

from tests.llm import samples


@pytest.fixture(scope="session")
def rows():
    """Return the sample corpus as (doc_id, text) tuples."""
    return samples.make_corpus_rows()


@pytest.fixture(scope="session")
def docs(spark, rows, tmp_path_factory):
    """Load the corpus from three files, with extra columns that clash with the operators' own."""
    return samples.write_and_read_corpus(spark, rows, tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    """Return an empty DataFrame with the same schema as `docs`."""
    return samples.write_and_read_corpus(spark, [], tmp_path_factory.mktemp("empty"))
