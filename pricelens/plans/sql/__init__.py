"""DuckDB statements of what the jobs return, one ``.sql`` file per job.

Each file is a single query over views named after the input tables
(price_observations, price_requests, stored_estimates, ...). They restate
the jobs' results declaratively and are used to check the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent


def statements() -> dict[str, str]:
    """Job name to SQL text, for every job that has a statement."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(SQL_DIR.glob("*.sql"))}
