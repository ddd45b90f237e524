"""Fixtures for the corpus operator tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from sensorlens.llm.queries import PACKING_TOKENIZER
from sensorlens.llm.vocabularies import Vocabulary, load_vocabulary
from tests.llm.texts import EDGE_CASE_DOCS, create_docs_df


@pytest.fixture(scope="session")
def odd_docs(spark: SparkSession) -> DataFrame:
    return create_docs_df(spark, EDGE_CASE_DOCS)


@pytest.fixture(scope="session")
def byte_pairs() -> Vocabulary:
    return load_vocabulary(PACKING_TOKENIZER)
