"""Fixtures for the sample corpora."""

import pytest

from ratinglab.llm.corpus import Corpus
from tests.support import get_sample_data_dir


@pytest.fixture(scope="session")
def corpus(spark) -> Corpus:
    return Corpus(spark, get_sample_data_dir("sf0.01"))


@pytest.fixture(scope="session")
def larger_corpus(spark) -> Corpus:
    return Corpus(spark, get_sample_data_dir("sf0.1"))
