"""Fixtures for the corpus operators."""

import pytest

from feedmill.session import scoped_settings
from tests.support import read_input_rows


@pytest.fixture(autouse=True)
def few_partitions(spark):
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    """Return the sample corpus as (doc_id, text) tuples."""
    return [
        (row["doc_id"], row["text"]) for row in read_input_rows(sample_dir, "documents")
    ]
