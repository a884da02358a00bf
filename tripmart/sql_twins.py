"""DuckDB reference SQL that defines the expected result of each query in tests.

Each statement is stored in the `sql` folder of its query's package. It may select from the input
tables and from other statements, referenced by file name.
"""

import re
from functools import cache
from pathlib import Path


def get_sql(name: str) -> str:
    """Return the named statement with all its dependencies included as CTEs."""
    return prepend_dependencies(f"SELECT * FROM {name}")


def get_sql_with_source(name: str, source: str) -> str:
    """Return the named statement with `raw_trips` replaced by the table or statement `source`."""
    return (
        f"WITH stand_in AS ({get_sql(source)})\n"
        f"SELECT * FROM (WITH raw_trips AS (FROM stand_in) SELECT * FROM ({get_sql(name)}))"
    )


def prepend_dependencies(statement: str) -> str:
    """Prepend the named statements that `statement` depends on as CTEs, in topological order."""
    dependencies: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            if name in _load_statements() and name not in dependencies:
                collect_dependencies(_load_statements()[name])
                dependencies[name] = _load_statements()[name]

    collect_dependencies(statement)
    ctes = {**dependencies, "result": statement}
    definitions = ",\n".join(f"{name} AS (\n{sql}\n)" for name, sql in ctes.items())
    return f"WITH {definitions}\nSELECT * FROM result"


def statement_names() -> set[str]:
    """Return the names of the statements available to `get_sql`."""
    return set(_load_statements())


@cache
def _load_statements() -> dict[str, str]:
    files = Path(__file__).parent.glob("*/sql/*.sql")
    return {file.stem: file.read_text(encoding="utf-8").strip() for file in files}
