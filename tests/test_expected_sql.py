"""Each query with a SQL statement of its result matches DuckDB over the same tables."""

from __future__ import annotations

import pytest

from stopcounts.expected_sql import expected_sql
from stopcounts.plans import queries
from compare import compare, duckdb_over

STATEMENTS = expected_sql()


@pytest.mark.parametrize("name", sorted(STATEMENTS))
@pytest.mark.parametrize("which", ["small", "odd"])
def test_query_matches_sql(spark, small_folder, request, name, which):
    folder = small_folder if which == "small" else request.getfixturevalue("odd_folder")
    con = duckdb_over(folder)
    problems = compare(getattr(queries, name)(spark, folder), con, STATEMENTS[name])
    assert not problems, "\n".join(problems)
