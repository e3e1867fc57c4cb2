"""The relational jobs written once more as plain SQL (DuckDB dialect) over views named after
the raw tables, ``movie_catalog`` and ``title_requests``; the tests compare the Spark jobs with them.

Files may start with ``-- include: name`` lines; ``load`` puts the named fragments (common
table expressions) in front of the query, so every statement it returns is self-contained.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def load(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    includes, body = [], []
    for line in text.splitlines():
        if line.startswith("-- include:"):
            includes.append(line.split(":", 1)[1].strip())
        else:
            body.append(line)
    ctes = [(_HERE / f"{i}.sql").read_text().strip() for i in includes]
    query = "\n".join(body).strip()
    if not ctes:
        return query
    head = ",\n".join(ctes)
    if query.upper().startswith("WITH "):
        return f"WITH {head},\n{query[5:]}"
    return f"WITH {head}\n{query}"


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if not p.stem.startswith("_"))
