"""Expected results of the report jobs as SQL, one DuckDB statement per ``sql/<job>.sql`` file.

Each text states what its job returns, written in the plainest SQL form (correlated subqueries
where the report reads that way) over the campaign tables registered under their own names,
so a job can be checked against a second engine.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """Job name to the SQL text of its expected result."""
    folder = resources.files("linkfunnel.plans") / "sql"
    return {p.name[: -len(".sql")]: p.read_text() for p in folder.iterdir() if p.name.endswith(".sql")}
