"""Reference SQL, in the DuckDB dialect, stating what several jobs compute.

Each ``<name>.sql`` file computes the result of the job of the same name over
the input tables registered as views under their table names.  ``{{other}}``
includes another file's query as a subquery.  The test suite runs these
queries in DuckDB and compares their results with the Spark jobs.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def available() -> list[str]:
    """Names of all reference queries."""
    files = resources.files(__name__).iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference query ``name`` with its includes expanded."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    lines = [line for line in text.splitlines() if not line.lstrip().startswith("--")]
    body = "\n".join(lines).strip().rstrip(";")
    return _INCLUDE.sub(lambda m: reference_sql(m.group(1)), body)
