"""Check SQL, in DuckDB's dialect, stating what some queries return.

Each ``<query>.sql`` file computes, over the source tables registered as
views under their own names, the same rows as the Spark job of that name.
They are written independently of the Spark plans (lags and means as
self-joins, picks as ``ROW_NUMBER``), so the tests compare two derivations.
"""

from __future__ import annotations

import re
from importlib import resources

# ``@name@`` inside a file stands for the query of ``name.sql``, as a subquery;
# ``@@name@@`` inserts the text of ``name.sql`` as it is (a shared fragment).
_INCLUDE = re.compile(r"@([a-z_0-9]+)@")
_FRAGMENT = re.compile(r"@@([a-z_0-9]+)@@")


def _raw(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def load(name: str) -> str:
    """The SQL of ``name.sql`` with every ``@other@`` replaced by ``(SQL of other.sql)``."""
    text = _FRAGMENT.sub(lambda m: _raw(m.group(1)), _raw(name))
    return _INCLUDE.sub(lambda m: "(\n" + load(m.group(1)) + "\n)", text)


def names() -> list[str]:
    return sorted(
        entry.name[: -len(".sql")]
        for entry in resources.files(__name__).iterdir()
        if entry.name.endswith(".sql") and not entry.name.startswith("_")
    )


def load_all() -> dict[str, str]:
    return {name: load(name) for name in names()}
