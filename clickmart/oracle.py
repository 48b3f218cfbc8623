"""Reference SQL (DuckDB dialect) for jobs whose result plain SQL can state.

``plans/sql/<job>.sql`` states a job's expected result over views named like
the input tables. A file whose first line is ``-- requires: star`` reads the
staging, dimension and fact expressions of ``plans/sql/star.sql``, which are
placed in front of it as common table expressions. The SQL is used to test
the Spark jobs on small tables; no job runs it.
"""

from __future__ import annotations

from pathlib import Path

_SQL = Path(__file__).parent / "plans" / "sql"
_STAR = "star"
_REQUIRES_STAR = "-- requires: star"


def oracle_queries() -> dict[str, str]:
    star = "\n".join(line for line in (_SQL / f"{_STAR}.sql").read_text().splitlines() if not line.startswith("--"))
    out = {}
    for path in sorted(_SQL.glob("*.sql")):
        if path.stem == _STAR:
            continue
        body = path.read_text()
        if body.startswith(_REQUIRES_STAR):
            body = "WITH " + star + "\n" + body[len(_REQUIRES_STAR):]
        out[path.stem] = body
    return out
