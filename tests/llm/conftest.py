"""Rows that the tests of the corpus operators build."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, source string, n_shingles long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from (doc_id, text); one extra column has the name of a result."""
    def make(rows):
        return spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)
    return make
