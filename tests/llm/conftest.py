"""Shared document fixtures for the text operator tests."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from propmart.sources.scratch import stage
from tests.llm.samples import awkward_texts, table, build_docs_with_noise


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return awkward_texts()


@pytest.fixture(scope="session")
def docs(strained: SparkSession, texts: dict[int, str | None]) -> DataFrame:
    return stage(build_docs_with_noise(strained, texts))


@pytest.fixture(scope="session")
def no_docs(spark: SparkSession) -> DataFrame:
    return stage(table(spark, []))
