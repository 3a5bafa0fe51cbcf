"""Shared helpers of the corpus tests: small tables made for each test."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession


@pytest.fixture(scope="session")
def table(spark: SparkSession):
    def make(rows: list[tuple], schema: str) -> DataFrame:
        return spark.createDataFrame(rows, schema).repartition(3)
    return make


@pytest.fixture(scope="session")
def odd_docs(table) -> DataFrame:
    """Invented rows with NULLs, repeated rows, blanks, a very long text and a clashing column name."""
    long_text = " ".join(f"w{i % 5000}" for i in range(60_000))
    rows = [(1, "one two three four five six", "x"), (1, "one two three four five six", "x"), (2, None, None),
            (None, "some text without an id", "y"), (3, "", ""), (4, " \n\t ", None), (5, long_text, "z"),
            (6, "short", "z"), (7, "ONE two three four five six", "x")]
    return table(rows, "doc_id long, text string, score string")


@pytest.fixture(scope="session")
def no_docs(table) -> DataFrame:
    return table([], "doc_id long, text string, score string")
