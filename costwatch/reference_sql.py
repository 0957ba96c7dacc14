"""Reference SQL for DuckDB, used to test the Spark operators.

Each ``<name>.sql`` file beside an operator module holds one SELECT that
states what the operator of that name returns. A file may start with
``-- uses: a, b`` to read the results of other files as named CTEs; every
file may read the trimmed staging CTEs ``pm, bc, vc, po, vi, ac`` (project
master, budget lines, contracts, POs, invoices, accruals) defined in
``sources/staged_tables.sql``. ``{as_of}`` stands for the reporting date.

``reference_sql(name)`` returns one self-contained statement over the six
raw tables registered under their dataset names.
"""

from __future__ import annotations

import datetime as _dt
import re
from functools import lru_cache
from importlib import resources

PACKAGES = ("costwatch.operators", "costwatch.sources", "costwatch.plans", "costwatch.streaming")
_USES = re.compile(r"^--[ \t]*uses:[ \t]*(.*)$", re.M)


@lru_cache(maxsize=None)
def _files() -> dict[str, str]:
    out = {}
    for pkg in PACKAGES:
        for entry in resources.files(pkg).iterdir():
            if entry.name.endswith(".sql"):
                out[entry.name[:-4]] = entry.read_text()
    return out


def available() -> list[str]:
    return sorted(n for n in _files() if n != "staged_tables")


def _order(name: str, seen: list[str], stack: tuple[str, ...] = ()) -> None:
    if name in seen:
        return
    if name in stack:
        raise ValueError(f"circular reference SQL: {' -> '.join(stack + (name,))}")
    text = _files()[name]
    m = _USES.search(text)
    for dep in ([d.strip() for d in m.group(1).split(",") if d.strip()] if m else []):
        _order(dep, seen, stack + (name,))
    seen.append(name)


def _body(name: str) -> str:
    return _USES.sub("", _files()[name]).strip().rstrip(";")


def reference_sql(name: str, as_of: _dt.date = _dt.date(2026, 3, 31)) -> str:
    order: list[str] = []
    _order(name, order)
    ctes = [_body("staged_tables")] + [f"{n} AS (\n{_body(n)}\n)" for n in order]
    sql = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return sql.replace("{as_of}", f"DATE '{as_of.isoformat()}'")
