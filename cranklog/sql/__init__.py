"""Plain SQL that states what jobs return, for comparing results with another
engine over the same tables.

A file whose first line reads ``-- with: a, b`` builds on the results of those
jobs and refers to them as tables.
"""

from __future__ import annotations

from pathlib import Path

FOLDER = Path(__file__).resolve().parent


def names() -> list[str]:
    """Jobs whose result is stated in SQL."""
    return sorted(p.stem for p in FOLDER.glob("*.sql"))


def reference_sql(name: str) -> str:
    """One self-contained query over the landed tables."""
    text = (FOLDER / f"{name}.sql").read_text()
    first, _, rest = text.partition("\n")
    if not first.startswith("-- with:"):
        return text
    used = [u.strip() for u in first.removeprefix("-- with:").split(",")]
    parts = ",\n".join(f"{u} AS (\n{reference_sql(u).rstrip().rstrip(';')}\n)" for u in used)
    return f"WITH {parts}\nSELECT * FROM (\n{rest}\n)"
