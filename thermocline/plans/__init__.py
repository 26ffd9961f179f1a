"""Runnable jobs over a folder of telemetry tables.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame; jobs that
write tables (streams, merges, repairs) put them under the session's work
folder and return what they wrote.  Where a job's result can be stated in
plain SQL, a ``<job>.sql`` file beside this package states it for DuckDB over
the same tables; the tests compare the two.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{([a-z_]+)\}")


def reference_sql(name: str) -> str:
    """The SQL statement of job ``name`` (``plans/<name>.sql``).

    ``{other}`` inside a statement stands for the statement of job ``other``
    as a subquery, so derived jobs restate their base job once.
    """
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), text)


def sql_names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
