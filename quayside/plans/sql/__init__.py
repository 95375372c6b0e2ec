"""Reference SQL (DuckDB dialect) stating what some jobs return, one file per job.

Each file reads the source tables as views named after them; tests compare
the job's rows with the SQL's rows.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def library_oracles() -> dict[str, str]:
    return {p.stem: p.read_text() for p in sorted(HERE.glob("*.sql"))}
