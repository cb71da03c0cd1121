"""Expected-result SQL for DuckDB, one file per query beside the plans in ``barvault/plans``.

Each file states what its query returns over the raw input tables, registered
as views under their own names. The tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def expected_sql() -> dict[str, str]:
    """``{query name: DuckDB SQL}`` for every query that has a ``.sql`` file."""
    folder = resources.files("barvault") / "plans"
    return {
        entry.name.removesuffix(".sql"): entry.read_text()
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
