"""Plain relational statements of what reports return, for DuckDB.

Each ``sql/<report>.sql`` file states one report over the source tables
(registered as views under their table names) in straightforward SQL: an
``OR`` join instead of transfer legs, a dense holder-by-hour grid instead of
per-flow closed forms, a theta join instead of the ordered as-of pass.  The
tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def plain_sql(name: str) -> str:
    return resources.files("accrualkit.plans").joinpath("sql", f"{name}.sql").read_text()


def plain_sql_names() -> list[str]:
    folder = resources.files("accrualkit.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def plain_sql_all() -> dict[str, str]:
    return {n: plain_sql(n) for n in plain_sql_names()}
