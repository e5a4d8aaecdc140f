"""Independent SQL statements of what some jobs return, for cross-checking in DuckDB.

Each statement reads the landed tables as views named after them and rebuilds
the ledger with its own SQL (landing, standardizing, de-duplicating and
purging), so a misreading in the DataFrame code does not carry over.
The statements live in ``sql/``, one file per job, plus the shared ledger prelude.

A file may start with ``-- uses: a b.step``: statement ``a`` then becomes a
step named ``a``, and the inner step ``step`` of statement ``b`` a step named
``b_step``, both usable by the file's own steps. Each is nested as its own
WITH block, so step names inside different files never collide.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"
_USES = re.compile(r"^--\s*uses:(.*)$")


def _split(text: str) -> tuple[list[str], str]:
    """(names used, body) of a statement file."""
    lines = text.rstrip().splitlines()
    m = _USES.match(lines[0]) if lines else None
    if not m:
        return [], "\n".join(lines)
    return m.group(1).split(), "\n".join(lines[1:])


def _as_step(name: str, seen: set[str]) -> str:
    """Steps (each starting with a comma) that define ``name`` and what it uses."""
    stem, _, inner = name.partition(".")
    uses, body = _split((SQL_DIR / f"{stem}.sql").read_text())
    out = "".join(_as_step(u, seen) for u in uses)
    key = name.replace(".", "_")
    if key in seen:
        return out
    seen.add(key)
    steps, final = body, ""
    last = [m.start() for m in re.finditer(r"^SELECT\b", body, re.M)]
    if last:
        steps, final = body[:last[-1]], body[last[-1]:]
    steps = steps.strip().lstrip(",").strip().rstrip(",")
    query = f"SELECT * FROM {inner}" if inner else final
    nested = f"WITH {steps}\n{query}" if steps else query
    return out + f",\n{key} AS (\n{nested}\n)"


def statement(name: str) -> str:
    """The complete DuckDB statement for job ``name``."""
    prelude = (SQL_DIR / "ledger.sql").read_text().rstrip()
    uses, body = _split((SQL_DIR / f"{name}.sql").read_text())
    seen: set[str] = set()
    used = "".join(_as_step(u, seen) for u in uses)
    return prelude + used + "\n" + body


def oracle_queries() -> dict[str, str]:
    """Map of job name to its complete DuckDB statement."""
    return {f.stem: statement(f.stem) for f in sorted(SQL_DIR.glob("*.sql")) if f.stem != "ledger"}
