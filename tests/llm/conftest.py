"""Shared document and tokenizer fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from tests.llm.corpora import make_df, make_edge_case_rows


@pytest.fixture(scope="session")
def odd_docs(spark):
    return make_df(spark, make_edge_case_rows())


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_df(spark, [], "doc_id long, text string, lang string, source string")


@pytest.fixture(scope="session")
def tokenizers() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
