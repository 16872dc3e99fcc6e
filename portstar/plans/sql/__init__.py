"""Reference SQL for jobs whose result plain SQL can state.

Each ``NAME.sql`` file computes what the job of the same name returns, over
views named after the raw feeds.  ``{clean_arrivals}`` inside a file stands
for the clean-arrivals query, so files that start from the cleaned arrivals
need not repeat it.  Tests run these files with DuckDB and compare.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of job ``name``, with shared subqueries filled in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    for shared in ("clean_arrivals", "clean_arrivals_later", "quarantine_bad_arrivals", "star_tables", "orphan_fact_keys", "date_order_check", "fact_arrival", "clean_temperature", "clean_airports", "clean_demography"):
        token = "{" + shared + "}"
        if token in text:
            text = text.replace(token, "(" + reference_sql(shared) + ")")
    return text


def available() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
