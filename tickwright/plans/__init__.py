"""Named jobs over a tick data set: each takes a session and the data set's root folder and returns a DataFrame.

Jobs whose result can be stated in plain SQL have a reference query in
``plans/sql/<job>.sql``, written for DuckDB over the same tables registered as
views under their names; the tests compare each job with it. ``{decoded_ticks}``
stands for the steps that decode the tick topic, kept in one file.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name``, or None when it has none."""
    folder = resources.files(__package__).joinpath("sql")
    f = folder.joinpath(f"{name}.sql")
    if not f.is_file():
        return None
    return f.read_text().replace("{decoded_ticks}", folder.joinpath("_decoded_ticks.sql").read_text().rstrip())


def reference_sql_names() -> list[str]:
    folder = resources.files(__package__).joinpath("sql")
    return sorted(p.name[: -len(".sql")] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[0] != "_")
