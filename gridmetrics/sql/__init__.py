"""Reference SQL: plain statements of what reports return.

Each `<report>.sql` file states one report in DuckDB SQL over the raw tables
(registered as views under their table names).  `facts.sql` holds the shared
cleaning rules as common table expressions; `statement(name)` joins the two
into one runnable statement.  The SQL is deliberately written without the
Spark plan's tricks (no presence tables, no dense unions), so tests can
compare each Spark job with an independent formulation.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "facts.sql"


def _read(name: str) -> str:
    return resources.files(__name__).joinpath(name).read_text()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    files = [p.name for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(f[:-4] for f in files if f != PRELUDE)


def statement(name: str) -> str:
    """The runnable statement for one report: shared CTEs, then its body."""
    return _read(PRELUDE).rstrip().rstrip(";") + "\n" + _read(f"{name}.sql")
