"""DuckDB reference queries that tests use to verify job output.

Each query is in a ``sql`` directory next to its job and favours clarity over performance.
A ``-- uses: a, b`` directive lists the shared queries that it reads as CTEs.
"""

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def statement_names() -> set[str]:
    """Return all query names. A job's reference query is named after the job."""
    return {path.stem for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expected_sql(name: str) -> str:
    """Return the named query as self-contained SQL over the standard tables."""
    return with_shared_statements(_read_statement(name))


def with_shared_statements(sql: str) -> str:
    """Prepend the shared queries that ``sql`` depends on as CTEs."""
    names = [name for line in _USES_PATTERN.findall(sql) for name in line.split(", ")]
    if not names:
        return sql
    ctes = ",\n".join(f"{name} AS (\n{expected_sql(name)})" for name in names)
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"


def _read_statement(name: str) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return path.read_text(encoding="utf-8")
