"""Plain-SQL statements of what the jobs compute, for checking them.

``statement(name)`` returns the file ``<name>.sql`` of this folder preceded by
the shared definitions of ``loaded_tables.sql`` and of any other definition
file it names in a leading comment line ``-- needs: a, b``. Definition files
start with the line ``-- definitions``. The statements read the raw
feeds as tables under their own names and run on DuckDB.
"""

from __future__ import annotations

from pathlib import Path

HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def _needs(text: str) -> list[str]:
    for line in text.lstrip().splitlines():
        if not line.startswith("--"):
            break
        if line.startswith("-- needs:"):
            return [n.strip() for n in line[len("-- needs:"):].split(",") if n.strip()]
    return []


def _defs(name: str, seen: list[str]) -> None:
    for dep in _needs(_read(name)):
        if dep not in seen:
            _defs(dep, seen)
            seen.append(dep)


def statement(name: str) -> str:
    body = _read(name)
    parts = ["loaded_tables"]
    _defs(name, parts)
    defs = ",\n".join(_read(p).strip().rstrip(",") for p in parts)
    return f"WITH {defs}\n{body}"


def available() -> list[str]:
    skip = {"loaded_tables"}
    out = []
    for p in sorted(HERE.glob("*.sql")):
        text = p.read_text()
        if p.stem in skip or text.lstrip().startswith("-- definitions"):
            continue
        out.append(p.stem)
    return out
