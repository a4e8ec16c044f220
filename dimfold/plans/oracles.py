"""Reference SQL for queries whose result plain SQL can state.

Each ``sql/<query>.sql`` file is a DuckDB query over the project tables
registered as views under their own names. Shared building blocks (the
cleaned facts, the replayed snapshots, the backfilled versions) live in
``sql/_<name>.sql`` as common table expressions; a first line
``--@include a b`` puts them, in that order, in front of the query's own
``WITH`` list. The tests run each query next to its Spark job and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")
INCLUDE = "--@include"


def _fragment(name: str) -> str:
    return (SQL_DIR / f"_{name}.sql").read_text().strip()


def assemble(text: str) -> str:
    """Expand an ``--@include`` header into a single statement."""
    lines = text.strip().splitlines()
    if not lines or not lines[0].startswith(INCLUDE):
        return text.strip()
    ctes = ",\n".join(_fragment(n) for n in lines[0][len(INCLUDE):].split())
    rest = lines[1:]
    notes = []
    while rest and rest[0].lstrip().startswith("--"):
        notes.append(rest.pop(0))
    body = "\n".join(rest).strip()
    lead = "\n".join(notes) + "\n" if notes else ""
    if body[:4].upper() == "WITH":
        return f"{lead}WITH {ctes},\n{body[4:].lstrip()}"
    return f"{lead}WITH {ctes}\n{body}"


def oracle_queries() -> dict[str, str]:
    return {p.stem: assemble(p.read_text()) for p in sorted(SQL_DIR.glob("[!_]*.sql"))}
