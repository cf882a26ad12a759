"""Fixtures for corpus operators: a Spark session and small tables of documents."""

from __future__ import annotations

import pytest

from tests import conftest as shared

spark = shared.spark
data_dir = shared.data_dir


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a table of (id, text) rows with a language and a source, over several partitions."""
    def build(rows, lang="en", source="src"):
        schema = "doc_id long, text string, lang string, source string"
        return spark.createDataFrame([(i, t, lang, source) for i, t in rows], schema).repartition(3)
    return build
