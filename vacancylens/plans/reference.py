"""Reference SQL of the analyses, for checking them against a second engine.

Each ``sql/<name>.sql`` file states in plain SQL over the stored tables
(``vacancy``, ``api_pages``, ``search_terms``, ``vacancy_items``) what the job
of the same name returns.  The texts run in DuckDB.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files("vacancylens.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")
