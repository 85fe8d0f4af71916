"""Reference SQL (DuckDB dialect) stating what some queries return, used to test them.

Each query is a ``<name>.sql`` file in the ``sql`` folder beside this module, over tables
registered as views under their own names. Files starting with an underscore hold shared named
subqueries; a query that uses one starts with ``-- uses: <fragment>`` lines.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def _fragment(name: str) -> str:
    lines = (SQL_DIR / f"_{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--"))


def reference_sql(name: str) -> str:
    """The reference query ``name``, with the shared subqueries it uses in front."""
    text = (SQL_DIR / f"{name}.sql").read_text()
    uses = []
    body = []
    for line in text.splitlines():
        if line.startswith("-- uses:"):
            uses.extend(u.strip() for u in line[len("-- uses:"):].split(","))
        else:
            body.append(line)
    query = "\n".join(body)
    if "fix_inside" in query and "fix_inside" not in uses:
        uses.insert(0, "fix_inside")
    if not uses:
        return query
    shared = ",\n".join(_fragment(u) for u in uses)
    stripped = query.lstrip()
    if stripped[:4].upper() == "WITH":
        return "WITH " + shared + ",\n" + stripped[4:].lstrip()
    return "WITH " + shared + "\n" + query


def available() -> list[str]:
    """Names of all reference queries."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))
