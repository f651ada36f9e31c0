"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each `sql/<job>.sql` file reads the tables as views named after them
(`tutor_log`, `excluded_transactions`, `split_roster`, `column_policy`) and
returns the job's rows. Tests compare the Spark job with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    folder = resources.files("stepwise") / "sql"
    return {
        entry.name[: -len(".sql")]: entry.read_text(encoding="utf-8")
        for entry in sorted(folder.iterdir(), key=lambda e: e.name)
        if entry.name.endswith(".sql")
    }
