"""Plain SQL statements of what each query returns, for checking the Spark plans.

The files in ``sql/`` state each query in its direct, unoptimised form (for
example, pairing every customer with every film of a category before the
exclusion) over the base tables registered as views under their own names.
A statement may read other statements by name; :func:`reference_sql` inlines
those as a ``WITH`` chain so every statement runs on its own. The dialect is
DuckDB's.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


@lru_cache(maxsize=None)
def _bodies() -> dict[str, str]:
    return {p.stem: p.read_text().strip().rstrip(";") for p in sorted(_SQL_DIR.glob("*.sql"))}


def available() -> list[str]:
    return sorted(_bodies())


def _deps(name: str) -> list[str]:
    body = _bodies()[name]
    words = set(re.findall(r"[A-Za-z_][A-Za-z0-9_]*", body))
    return sorted(d for d in _bodies() if d != name and d in words)


def _header(body: str) -> tuple[str, str] | None:
    """``-- over: table = stage`` on the first line: read ``stage`` wherever ``table`` is read."""
    m = re.match(r"--\s*over:\s*(\w+)\s*=\s*(\w+)\s*\n", body)
    return (m.group(1), m.group(2)) if m else None


def reference_sql(name: str) -> str:
    """A standalone statement for ``name`` with every statement it reads inlined."""
    bodies = dict(_bodies())
    swap = _header(bodies[name])
    if swap:
        table, stage = swap
        bodies[name] = bodies[name].split("\n", 1)[1]
        keep = {stage, *_closure(stage)}
        for n in bodies:
            if n not in keep and n != name:
                bodies[n] = re.sub(rf"\b{table}\b", stage, bodies[n])
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for d in _deps_in(bodies, n):
            visit(d)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{bodies[n]}\n)" for n in order[:-1]]
    body = bodies[name]
    if not ctes:
        return body
    if re.match(r"(?i)WITH\s", body):
        # The statement has its own WITH list: put the inlined ones first.
        return "WITH " + ",\n".join(ctes) + ",\n" + body[4:].lstrip()
    return "WITH " + ",\n".join(ctes) + "\n" + body


def _deps_in(bodies: dict[str, str], name: str) -> list[str]:
    words = set(re.findall(r"[A-Za-z_][A-Za-z0-9_]*", bodies[name]))
    return sorted(d for d in bodies if d != name and d in words)


def _closure(name: str) -> set[str]:
    out: set[str] = set()
    todo = [name]
    while todo:
        for d in _deps(todo.pop()):
            if d not in out:
                out.add(d)
                todo.append(d)
    return out


def all_reference_sql() -> dict[str, str]:
    return {n: reference_sql(n) for n in available()}
