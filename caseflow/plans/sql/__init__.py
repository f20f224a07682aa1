"""Reference SQL (DuckDB dialect) stating what each query returns, used to test the Spark jobs.

Each ``<name>.sql`` file is one SELECT over the raw tables (``procedure_log``,
``care_events``, ``scoring_requests``) that may name other files of this
folder as if they were tables; :func:`reference_sql` prepends those as
common table expressions in dependency order.  ``{category}`` stands for the
category rules applied to a column named ``label`` and ``{trim}`` for the
pattern of surrounding white space.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_PLACEHOLDERS = ("category", "trim")


@cache
def _files() -> dict[str, str]:
    out = {}
    for entry in resources.files(__package__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out


def available() -> list[str]:
    """Names with a reference query (fragments included)."""
    return sorted(n for n in _files() if not n.startswith("_"))


def _body(name: str) -> str:
    text = _files()[name]
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    text = "\n".join(lines).strip().rstrip(";")
    text = text.replace("{category}", _files()["_category_case"].strip())
    return text.replace("{trim}", _files()["_trim_pattern"].strip())


def _deps(name: str) -> list[str]:
    body = _body(name)
    names = [n for n in _files() if not n.startswith("_") and n != name]
    return [n for n in names if re.search(rf"(?<![\w.]){re.escape(n)}(?![\w(])", body)]


def reference_sql(name: str) -> str:
    """The full DuckDB statement for ``name``."""
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cyclic reference SQL: {stack + (n,)}")
        for d in _deps(n):
            visit(d, stack + (n,))
        order.append(n)

    visit(name, ())
    ctes = [f"{n} AS (\n{_body(n)}\n)" for n in order[:-1]]
    final = _body(name)
    return ("WITH " + ",\n".join(ctes) + "\n" + final) if ctes else final
