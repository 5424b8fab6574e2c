"""Reference implementations of the jobs in plain DuckDB SQL, used as test oracles.

The statements live in the ``sql`` folders next to the jobs. They use range joins, exact decimals
and global windows, so they are easy to review and share none of the jobs' scaling optimizations.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_statement_names() -> set[str]:
    """Return the available statement names. A job's statement has the same name as the job."""
    return set(_SQL_FILES)


def load_sql(name: str) -> str:
    """Load the named statement, ready to run against views of the input tables."""
    return inline_dependencies(_SQL_FILES[name].read_text(encoding="utf-8"))


def inline_dependencies(statement: str) -> str:
    """Prepend the statements that ``statement`` depends on as CTEs."""
    ctes: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _SQL_FILES and name not in ctes:
                body = _SQL_FILES[name].read_text(encoding="utf-8")
                collect_dependencies(body)
                ctes[name] = f"{name} AS MATERIALIZED (\n{body})"

    collect_dependencies(statement)
    if not ctes:
        return statement
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM (\n{statement})"
