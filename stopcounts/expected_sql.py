"""Expected results stated as DuckDB SQL, kept beside the code they check.

Each ``<query name>.sql`` file in the package states what one query returns,
over the input tables registered as views under their own names.  Tests run
the SQL in DuckDB and compare it with the Spark job's result.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def expected_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text() for p in sorted(_ROOT.rglob("*.sql"))}
